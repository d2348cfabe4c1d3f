"""Fleet sizing by location and time, at one-second resolution.

Events are pre-aggregated per second, and windows are partitioned by day. This limits each task's
sort to about 90,000 rows per key, even for a skewed cell with a third of all trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import floor_div
from farelake.functions.grid import REGION_PRECISION, cell_from_id, cell_id_of
from farelake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
    format_month,
)
from farelake.operators.timelines import split_by_day
from farelake.schema import DROPOFF_TIME, PICKUP_TIME

_LONGEST_MONTH_SECONDS = 31 * SECONDS_PER_DAY


def _earliest_peak_time(load_col: str) -> Column:
    """Build an aggregate for the earliest time `load_col` peaks, over at most a month of rows.

    The load and `second` are packed into one number, because comparing structs would force a sort.
    """
    ordering_key = F.col(load_col) * _LONGEST_MONTH_SECONDS - F.col("second")
    return from_epoch_seconds(F.max_by("second", ordering_key))


def concurrent_trips_by_day(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per day, which is the minimum fleet size for that day.

    A trip is active over the half-open interval [pickup, dropoff). Trips that span midnight count
    on both days.
    """
    start, end = F.col("start"), F.col("end")
    days = F.sequence(
        floor_div(start, SECONDS_PER_DAY), floor_div(end - 1, SECONDS_PER_DAY)
    )
    midnight = F.col("day") * SECONDS_PER_DAY
    next_midnight = midnight + SECONDS_PER_DAY
    deltas = F.array(
        F.struct(F.greatest(start, midnight).alias("second"), F.lit(1).alias("change")),
        F.struct(
            F.least(end, next_midnight).alias("second"), F.lit(-1).alias("change")
        ),
    )
    running_window = Window.partitionBy("day").orderBy("second")
    return (
        trips.select(epoch_seconds(PICKUP_TIME), epoch_seconds(DROPOFF_TIME))
        .toDF("start", "end")
        .withColumn("day", F.explode(days))
        .select("day", F.inline(deltas))
        .groupBy("day", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("under_way", F.sum("change").over(running_window))
        .groupBy("day")
        .agg(
            F.date_from_unix_date(F.col("day").cast("int")).alias("service_date"),
            F.max("under_way").alias("peak_trips"),
            _earliest_peak_time("under_way").alias("peak_time"),
            F.sum((midnight - F.col("second")) * F.col("change")).alias(
                "occupied_seconds"
            ),
        )
        .drop("day")
    )


def busiest_window_by_region(
    trips: DataFrame,
    window_seconds: int = SECONDS_PER_HOUR,
    precision: int = REGION_PRECISION,
) -> DataFrame:
    """Find the time window with the most pickups per cell and month, for sizing taxi stands.

    A window can start at any pickup. Its load is the difference of two running totals, because a
    sliding frame would be re-aggregated for every row.
    """
    per_second = trips.groupBy(
        cell_id_of("pickup", precision).alias("cell"),
        epoch_seconds(PICKUP_TIME).alias("second"),
    ).agg(F.count("*").alias("pickups"))

    def sum_pickups_through(offset: int) -> Column:
        window = Window.partitionBy("cell", "day").orderBy("second")
        return F.sum("pickups").over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )

    load = (
        sum_pickups_through(window_seconds - 1)
        - sum_pickups_through(0)
        + F.col("pickups")
    )
    return (
        split_by_day(per_second, "second", look_ahead=window_seconds)
        .withColumn("load", load)
        .filter("is_own_day")
        .groupBy(
            F.trunc(from_epoch_seconds("second").cast("date"), "month").alias("month"),
            "cell",
        )
        .agg(
            _earliest_peak_time("load").alias("window_start"),
            F.max("load").alias("window_trips"),
        )
        .select(
            format_month("month").alias("pickup_month"),
            *cell_from_id("cell", precision, "pickup_"),
            "window_start",
            "window_trips",
        )
    )


def next_pickup_wait(
    trips: DataFrame,
    max_wait_seconds: int = SECONDS_PER_HOUR,
    precision: int = REGION_PRECISION,
) -> DataFrame:
    """Compute the mean wait from a dropoff to the next pickup in the same cell, by cell and hour.

    This is an as-of join, implemented as a descending window over each cell's pickup and dropoff
    events. Dropoffs with no pickup within `max_wait_seconds` are counted but not matched.
    """
    events = [
        F.struct(
            cell_id_of(event_type, precision).alias("cell"),
            epoch_seconds(time_col).alias("second"),
            F.lit(event_type == "pickup").alias("is_pickup"),
        )
        for event_type, time_col in (("pickup", PICKUP_TIME), ("dropoff", DROPOFF_TIME))
    ]
    per_second = (
        trips.select(F.inline(F.array(*events)))
        .groupBy("cell", "second")
        .agg(
            F.bool_or("is_pickup").alias("has_pickup"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    desc_window = Window.partitionBy("cell", "day").orderBy(F.desc("second"))
    wait = F.min(F.when(F.col("has_pickup"), F.col("second"))).over(
        desc_window
    ) - F.col("second")
    matched = F.when(F.col("wait") <= max_wait_seconds, F.col("dropoffs")).otherwise(0)
    return (
        split_by_day(per_second, "second", look_ahead=max_wait_seconds)
        .withColumn("wait", wait)
        .filter(F.col("is_own_day") & (F.col("dropoffs") > 0))
        .groupBy(
            *cell_from_id("cell", precision, "dropoff_"),
            F.hour(from_epoch_seconds("second")).alias("dropoff_hour"),
        )
        .agg(
            F.sum("dropoffs").alias("dropoff_count"),
            F.sum(matched).alias("matched_count"),
            F.try_divide(F.sum(matched * F.col("wait")), F.sum(matched)).alias(
                "avg_wait_seconds"
            ),
        )
    )
