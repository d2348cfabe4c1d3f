"""Parse raw strings into numbers and timestamps. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.times import to_utc_ntz

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_TIMEZONE_PATTERN = r" ?(?:Z|UTC|[+-][0-9]{2}(?::?[0-9]{2})?)"


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign, decimal point and exponent.

    A plain Spark cast would also accept `NaN`, `inf`, `5f` and hexadecimal. Values that overflow
    a double become infinite.
    """
    return F.when(~text.rlike("[^-+.0123456789eE ]"), text).try_cast("double")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null, and normalize negative zero to zero."""
    zero_or_nan = number - number
    return F.nanvl(number + zero_or_nan, F.lit(None))


def parse_time(text: Column) -> Column:
    """Parse an ISO date-time as `timestamp_ntz`. Values with a time zone are converted to UTC."""
    text = F.trim(text)
    # Spark only parses a time zone after the seconds field, which is optional in ISO 8601.
    instant = F.regexp_replace(text, r"^(.{16})(?!:)", "$1:00").try_cast("timestamp")
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    ).when(
        text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"),
        to_utc_ntz(instant),
    )
