"""Time-ordered operations that avoid sorting all of a key's events in one task.

Events are pre-aggregated per second or per time slot, so window size is bounded by the time range
regardless of how many events a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import floor_div
from farelake.functions.times import SECONDS_PER_DAY
from farelake.sources.scratch import checkpoint

# Roughly the square root of a few minutes in microseconds, so both window levels stay small.
_TICKS_PER_BUCKET = 16_384


def split_by_day(df: DataFrame, seconds_col: str, look_ahead: int) -> DataFrame:
    """Add a `day` window partition key, with each day overlapping the start of the next.

    A row within `look_ahead` seconds after midnight is duplicated into the previous day, with
    `is_own_day` false. Drop these duplicates after applying the window.
    """
    own_day = floor_div(seconds_col, SECONDS_PER_DAY)
    first_day = floor_div(F.col(seconds_col) - look_ahead, SECONDS_PER_DAY)
    return df.withColumn("day", F.explode(F.sequence(first_day, own_day))).withColumn(
        "is_own_day", F.col("day") == own_day
    )


def time_slot(time: Column | str, max_gap: int) -> Column:
    """Bucket `time` into slots whose events are all at most `max_gap` apart."""
    return floor_div(time, max(max_gap, 1))


def sessionize_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Group each key's spans into sessions, numbered in `chain_no`.

    Spans run from `first_at` to `last_at` and may overlap. A span continues a session if it starts
    at most `max_gap` after the latest preceding end time.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("first_at") - F.max("last_at").over(preceding)
    return (
        spans.withColumn("_breaks", gap > max_gap)
        .withColumn("chain_no", F.count_if("_breaks").over(window))
        .drop("_breaks")
    )


def find_nearby_events(
    events: DataFrame, query_times: DataFrame, key: str, event_id: str, tolerance: int
) -> DataFrame:
    """Find the events near each `key` and integer timestamp `at` in `query_times`.

    `in_reach` counts events within `tolerance`, as the difference of two running counts. `nearest`
    holds `at` and the lowest `id` of the previous, simultaneous and next events, each null if
    absent. Windows run within short time buckets and then over the per-bucket aggregates.
    """
    side = F.col("side").cast("long")
    offset = side * tolerance + (side > 0).cast("int")
    probes = query_times.select(key, "at", F.explode(F.lit([-1, 0, 1])).alias("side"))
    event = F.when(F.count(event_id) > 0, F.struct("at", F.min(event_id).alias("id")))
    ticks = checkpoint(
        events.select(key, "at", event_id)
        .unionByName(
            probes.withColumn("at", F.col("at") + offset), allowMissingColumns=True
        )
        .groupBy(key, "at")
        .agg(
            floor_div("at", _TICKS_PER_BUCKET).alias("stretch"),
            F.count(event_id).alias("events"),
            event.alias("first"),
            event.alias("last"),
            F.collect_set(side).alias("sides"),
        )
    )
    buckets = (
        ticks.groupBy(key, "stretch")
        .agg(F.sum("events"), F.min("first"), F.max("last"))
        .toDF(key, "stretch", "events", "first", "last")
        .select(key, "stretch", _event_context([key], "stretch").alias("far"))
    )
    earlier, later = (
        F.coalesce(f"near.{name}", f"far.{name}") for name in ("earlier", "later")
    )
    return (
        ticks.join(buckets, [key, "stretch"])
        .withColumn("near", _event_context([key, "stretch"], "at"))
        .withColumn("side", F.explode("sides"))
        .groupBy(key, (F.col("at") - offset).alias("at"))
        .agg(
            F.sum(side * (F.col("near.before") + F.col("far.before"))).alias(
                "in_reach"
            ),
            F.max(F.when(side == 0, F.array(earlier, "first", later))).alias("nearest"),
        )
    )


def _event_context(keys: Sequence[str], order: str) -> Column:
    """Return a struct of the preceding event count and the previous and next event in the group."""
    preceding, following = (
        Window.partitionBy(*keys)
        .orderBy(direction)
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (F.asc(order), F.desc(order))
    )
    return F.struct(
        F.coalesce(F.sum("events").over(preceding), F.lit(0)).alias("before"),
        F.max("last").over(preceding).alias("earlier"),
        F.min("first").over(following).alias("later"),
    )
