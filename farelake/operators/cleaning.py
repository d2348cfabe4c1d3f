"""Raw-to-silver trip transformations: standardize, cast, derive, validate and deduplicate."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_of, quoted
from farelake.functions.parsing import finite_or_null, parse_number, parse_time
from farelake.functions.times import epoch_seconds, format_month
from farelake.operators.copies import deduplicate_trips
from farelake.schema import (
    COORDINATES,
    DROPOFF_TIME,
    HEADER_ALIASES,
    NUMERIC_COLUMNS,
    PICKUP_TIME,
    REQUIRED_COLUMNS,
    SOURCE_TYPES,
)


class MissingColumnsError(ValueError):
    """Raised when the raw layer is missing columns required to validate trips."""


@dataclass(frozen=True)
class QualityLimits:
    """Data quality thresholds for a valid trip. All bounds are inclusive."""

    latitude: tuple[float, float] = (40.40, 41.10)
    longitude: tuple[float, float] = (-74.40, -73.50)
    duration_seconds: tuple[int, int] = (1, 14_400)
    passengers: tuple[int, int] = (1, 6)


DEFAULT_LIMITS = QualityLimits()


def standardize_names(raw: DataFrame) -> DataFrame:
    """Standardize the names and order of the source columns, matching case-insensitively.

    Aliases of the same column are coalesced. Missing optional columns are filled with null, and
    extra columns are appended unchanged.
    """
    alias_to_name = {alias: name for name, alias in HEADER_ALIASES.items()}
    columns_by_name = defaultdict(list)
    for column in raw.columns:
        columns_by_name[alias_to_name.get(column.lower(), column.lower())].append(
            quoted(column)
        )

    missing = [name for name in REQUIRED_COLUMNS if name not in columns_by_name]
    if missing:
        raise MissingColumnsError(
            f"The raw rows lack required columns: {', '.join(missing)}"
        )

    source_exprs = [
        f"coalesce({', '.join(columns_by_name[name]) or 'string(NULL)'}) AS {name}"
        for name in SOURCE_TYPES
    ]
    extra_columns = [
        aliases[0]
        for name, aliases in columns_by_name.items()
        if name not in SOURCE_TYPES
    ]
    return raw.selectExpr(*source_exprs, *extra_columns)


@cache
def _parse_expressions() -> dict[str, Column]:
    """Build the expressions that parse each source column to its target type.

    Each parse deliberately appears twice in its expression, so that subexpression elimination
    evaluates it once in a separate generated method. Otherwise all sixteen share one huge method,
    which the JVM takes seconds to compile and recompiles for every new kind of malformed value.
    """
    expressions = {}
    for name in NUMERIC_COLUMNS:
        number = finite_or_null(parse_number(F.col(name).cast("string")))
        expressions[name] = number.try_cast(SOURCE_TYPES[name])
    for name in (PICKUP_TIME, DROPOFF_TIME):
        timestamp = parse_time(F.col(name).cast("string"))
        expressions[name] = F.least(timestamp, timestamp)
    return expressions


def cast_types(df: DataFrame) -> DataFrame:
    """Cast the source columns to numbers and timestamps; unparseable values become null.

    Integers are parsed as decimals and truncated, because some vendors write `1.0`.
    """
    return df.withColumns(_parse_expressions())


@cache
def raw_pickup_time() -> Column:
    """Parse only the pickup time, so raw rows can be filtered without parsing other columns."""
    return parse_time(F.col(PICKUP_TIME).cast("string"))


def parse_raw_rows(raw: DataFrame) -> DataFrame:
    """Standardize column names and types without dropping any rows."""
    return cast_types(standardize_names(raw))


@cache
def duration_seconds() -> Column:
    """Return dropoff time minus pickup time, truncating each to whole seconds first."""
    return epoch_seconds(DROPOFF_TIME) - epoch_seconds(PICKUP_TIME)


@cache
def _attribute_expressions() -> dict[str, Column]:
    minutes = F.col("trip_duration_min")
    return {
        "pickup_hour": F.hour(PICKUP_TIME),
        "pickup_dayofweek": F.dayofweek(PICKUP_TIME),
        "pickup_date": F.col(PICKUP_TIME).cast("date"),
        "avg_speed_mph": F.col("trip_distance") / F.when(minutes > 0, minutes / 60.0),
        "pickup_month": format_month(PICKUP_TIME),
    }


def derive_attributes(df: DataFrame) -> DataFrame:
    """Add duration, speed, and the hour, weekday (1 is Sunday), date and month of the pickup."""
    with_duration = df.withColumn("trip_duration_min", duration_seconds() / 60.0)
    return with_duration.withColumns(_attribute_expressions())


@cache
def quality_rules(limits: QualityLimits = DEFAULT_LIMITS) -> Mapping[str, Column]:
    """Return the predicates that a parsed row must satisfy, keyed by failure reason.

    A null fails every rule that reads it. Tolls are not checked; `fare_total_audit` reports them.
    """
    non_null_columns = (
        PICKUP_TIME,
        DROPOFF_TIME,
        "trip_distance",
        *COORDINATES,
        "total_amount",
    )
    rules = {
        "missing_value": all_of(F.isnotnull(name) for name in non_null_columns),
        "outside_area": all_of(
            F.col(f"{endpoint}_latitude").between(*limits.latitude)
            & F.col(f"{endpoint}_longitude").between(*limits.longitude)
            for endpoint in ("pickup", "dropoff")
        ),
        "distance": F.col("trip_distance") > 0,
        "duration": duration_seconds().between(*limits.duration_seconds),
        "passengers": F.col("passenger_count").between(*limits.passengers),
        "amounts": all_of(
            F.col(name) >= 0 for name in ("fare_amount", "tip_amount", "total_amount")
        ),
    }
    return {name: rule.eqNullSafe(True) for name, rule in rules.items()}


@cache
def is_valid(limits: QualityLimits = DEFAULT_LIMITS) -> Column:
    """Return a predicate that is true when a parsed row passes every quality rule."""
    return all_of(quality_rules(limits).values())


def failed_rules(limits: QualityLimits = DEFAULT_LIMITS) -> Column:
    """Return the comma-separated names of the rules a parsed row fails; empty for a valid row."""
    names = (F.when(~rule, name) for name, rule in quality_rules(limits).items())
    return F.concat_ws(",", *names).alias("failed_rules")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter parsed rows, blocking predicate pushdown to avoid parsing them again.

    The optimizer would push a plain filter below the casts and repeat a cast wherever the
    condition references its column, which makes cleaning several times slower. It cannot push a
    filter through the generator that produces its input.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )


def get_valid_rows(raw: DataFrame, limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return the parsed rows that pass every quality rule, including duplicates."""
    return filter_without_pushdown(parse_raw_rows(raw), is_valid(limits))


def clean_trips(raw: DataFrame, limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Build silver trips from raw rows. Attributes are derived last to reduce shuffle size."""
    return derive_attributes(deduplicate_trips(get_valid_rows(raw, limits)))
