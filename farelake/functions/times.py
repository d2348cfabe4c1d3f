"""Arithmetic on wall-clock (`timestamp_ntz`) timestamps.

Spark converts `timestamp_ntz` through the session time zone in `date_trunc`, `timestampdiff` and
`date_format`, which shifts timestamps that fall in a daylight-saving gap. These functions do not.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


@cache
def epoch_seconds(time: str) -> Column:
    """Convert a `timestamp_ntz` column to epoch seconds, rounding down."""
    truncated = F.unix_timestamp(time)
    # `unix_timestamp` rounds fractional seconds up before 1970, so subtract the extra second.
    return truncated - F.pmod(truncated - F.second(time), F.lit(60))


@cache
def epoch_micros(time: str) -> Column:
    """Convert a `timestamp_ntz` column to epoch microseconds."""
    return F.call_function("div", F.col(time) - _epoch(), _microsecond())


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to `timestamp_ntz`; the inverse of `epoch_seconds`."""
    return _epoch() + F.expr("INTERVAL '1' SECOND") * as_column(seconds)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to `timestamp_ntz`; the inverse of `epoch_micros`."""
    return _epoch() + _microsecond() * as_column(micros)


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def format_month(time: Column | str) -> Column:
    """Format a timestamp or date as `yyyy-MM`."""
    return as_column(time).cast("date").cast("string").substr(1, 7)


def month_index(month: Column | str) -> Column:
    """Convert a `yyyy-MM` string to a sequential month index, or null if the month is invalid."""
    month = as_column(month)
    index = month.substr(1, 4).try_cast("int") * 12 + month.substr(6, 2).try_cast("int")
    return F.when(month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), index)
