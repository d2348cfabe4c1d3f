"""K-anonymization of trips by generalizing pickup times and locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import floor_div
from farelake.functions.grid import PICKUP_CELL, cell_of
from farelake.functions.times import SECONDS_PER_HOUR, epoch_seconds, from_epoch_seconds
from farelake.operators.joins import Lookup
from farelake.schema import PICKUP_TIME

MIN_GROUP_TRIPS = 5

# Levels are numbered from 1. Each is (pickup period, precision of the pickup and dropoff cells).
GENERALIZATION_LEVELS = (("hour", 2), ("day", 2), ("day", 1), ("month", 1))
SUPPRESSED_LEVEL = len(GENERALIZATION_LEVELS) + 1

_GROUP_KEYS = (
    "detail_level",
    "period_start",
    *PICKUP_CELL,
    "dropoff_lat_grid",
    "dropoff_lon_grid",
)
_PASSTHROUGH_COLUMNS = ("passenger_count", "payment_type", "total_amount")


def anonymize_trips(trips: DataFrame, min_trips: int = MIN_GROUP_TRIPS) -> DataFrame:
    """Generalize each trip to the first level where `min_trips` remaining trips share its group.

    Trips that never reach this threshold get `SUPPRESSED_LEVEL`, with a null period and cells.

    Only the finest groups can be hot keys, so they are counted separately. Coarser groups have
    fewer than `min_trips` trips per finer subgroup, which bounds the window partition size.
    """
    levels = [
        _build_group_columns(level, *spec)
        for level, spec in enumerate(GENERALIZATION_LEVELS, start=1)
    ]
    structs = (
        F.struct(*keys).alias(f"level_{level}") for level, keys in enumerate(levels, 1)
    )
    keyed = trips.select(*levels[0], *_PASSTHROUGH_COLUMNS, *structs)
    is_anonymous = F.col("group_size") >= min_trips
    group_sizes = keyed.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("group_size"))
    size_lookup = Lookup(group_sizes.filter(is_anonymous))
    joined = size_lookup.attach(keyed, _GROUP_KEYS)

    pending = joined.filter(F.isnull("group_size"))
    for level in range(2, SUPPRESSED_LEVEL):
        generalized_keys = {
            name: F.when(is_anonymous, F.col(name)).otherwise(
                F.col(f"level_{level}.{name}")
            )
            for name in _GROUP_KEYS
        }
        group_size = F.count("*").over(Window.partitionBy(*_GROUP_KEYS))
        pending = pending.withColumns(generalized_keys).withColumn(
            "group_size", group_size
        )
    masked = {
        name: F.when(is_anonymous, F.col(name)) for name in (*_GROUP_KEYS, "group_size")
    }
    pending = pending.withColumns(masked).fillna(SUPPRESSED_LEVEL, "detail_level")
    return (
        joined.filter(is_anonymous)
        .unionByName(pending)
        .select(*masked, *_PASSTHROUGH_COLUMNS)
    )


def _build_group_columns(level: int, period: str, precision: int) -> list[Column]:
    epoch_hour = floor_div(epoch_seconds(PICKUP_TIME), SECONDS_PER_HOUR)
    period_starts = {
        "hour": from_epoch_seconds(epoch_hour * SECONDS_PER_HOUR),
        "day": F.col("pickup_date"),
        "month": F.trunc("pickup_date", "month"),
    }
    return [
        F.lit(level).alias("detail_level"),
        period_starts[period].cast("timestamp_ntz").alias("period_start"),
        *cell_of("pickup", precision),
        *cell_of("dropoff", precision),
    ]
