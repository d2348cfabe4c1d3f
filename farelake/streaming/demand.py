"""Streaming demand aggregations by time and location, whose key space grows over time.

Each micro-batch is aggregated separately and then merged into a table partitioned by `period`: a
day for time windows, and a month for busy spells (pickup sessions).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.columns import floor_div, sum_if
from farelake.functions.grid import PICKUP_CELL, REGION_PRECISION, cell_of
from farelake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch_micros,
    epoch_seconds,
    from_epoch_micros,
    from_epoch_seconds,
    format_month,
)
from farelake.operators.timelines import sessionize_spans, time_slot
from farelake.schema import PICKUP_TIME
from farelake.streaming.folding import PERIOD, merge_batch, publish_batch
from farelake.streaming.runner import AVAILABLE_NOW, Pace, read_silver_stream, start

# Output table schemas, excluding the `period` partition column.
HOURLY_DEMAND_SCHEMA = "window_start timestamp_ntz, trip_count bigint, total_revenue double, late_count bigint"
ROLLING_DEMAND_SCHEMA = (
    "window_start timestamp_ntz, pickup_lat_grid double, pickup_lon_grid double,"
    " trip_count bigint, total_revenue double"
)
BUSY_SPELLS_SCHEMA = (
    "pickup_lat_grid double, pickup_lon_grid double, spell_start timestamp_ntz,"
    " spell_end timestamp_ntz, trip_count bigint, total_revenue double"
)

# Partition for sessions near a month boundary, which a trip from another month could extend.
_MONTH_EDGES = "month_edges"


def stream_hourly_demand(
    spark: SparkSession,
    silver_dir: str,
    table_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    pace: Pace = AVAILABLE_NOW,
    allowed_delay_hours: int = 45 * 24,
) -> StreamingQuery:
    """Maintain trip counts and revenue per clock hour, separating out late-arriving trips.

    Lateness is based on a trip's ingestion timestamp rather than processing time, so replays are
    deterministic. Late trips are counted separately and written to `late_dir`.
    """
    delay = F.col("ingestion_timestamp") - F.col(PICKUP_TIME)
    is_late = delay > F.make_dt_interval(hours=F.lit(allowed_delay_hours))
    window_start = from_epoch_seconds(_slot_start(SECONDS_PER_HOUR)).alias(
        "window_start"
    )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        sums = _sum_columns("trip_count", "total_revenue", "late_count")
        return df.groupBy("window_start", PERIOD).agg(*sums)

    def process_batch(trips: DataFrame, batch_id: int) -> None:
        late_df = (
            trips.filter(is_late)
            .hint("rebalance")
            .withColumn("batch_id", F.lit(batch_id))
        )
        publish_batch(late_df, batch_id, late_dir, "batch_id")
        hourly_df = trips.groupBy(window_start).agg(
            F.count_if(~is_late).alias("trip_count"),
            sum_if(~is_late, "total_amount").alias("total_revenue"),
            F.count_if(is_late).alias("late_count"),
        )
        metrics_df = hourly_df.withColumn(PERIOD, _window_start_date())
        merge_batch(metrics_df, merge_aggregates, batch_id, table_dir, checkpoint_dir)

    return start(
        read_silver_stream(spark, silver_dir, pace), process_batch, checkpoint_dir, pace
    )


def stream_rolling_demand(
    spark: SparkSession,
    silver_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pace: Pace = AVAILABLE_NOW,
    slide_minutes: int = 15,
    slides_per_window: int = 4,
    precision: int = REGION_PRECISION,
) -> StreamingQuery:
    """Maintain trip counts and revenue per pickup cell in sliding windows (one hour by default).

    Trips are pre-aggregated per slide interval, so only the aggregates are exploded into windows.
    """
    slide_secs = slide_minutes * 60
    last_start = F.col("slide_start")
    starts = F.sequence(
        last_start - slide_secs * (slides_per_window - 1), last_start, F.lit(slide_secs)
    )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        sums = _sum_columns("trip_count", "total_revenue")
        return df.groupBy("window_start", *PICKUP_CELL, PERIOD).agg(*sums)

    def process_batch(trips: DataFrame, batch_id: int) -> None:
        metrics_df = (
            trips.groupBy(
                _slot_start(slide_secs).alias("slide_start"),
                *cell_of("pickup", precision),
            )
            .agg(
                F.count("*").alias("trip_count"),
                F.sum("total_amount").alias("total_revenue"),
            )
            .withColumn("start_second", F.explode(starts))
            .withColumn("window_start", from_epoch_seconds("start_second"))
            .select("window_start", *PICKUP_CELL, "trip_count", "total_revenue")
            .withColumn(PERIOD, _window_start_date())
        )
        merge_batch(metrics_df, merge_aggregates, batch_id, table_dir, checkpoint_dir)

    return start(
        read_silver_stream(spark, silver_dir, pace), process_batch, checkpoint_dir, pace
    )


def stream_busy_spells(
    spark: SparkSession,
    silver_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pace: Pace = AVAILABLE_NOW,
    max_gap_seconds: int = 600,
    min_trips: int = 3,
    precision: int = REGION_PRECISION,
) -> StreamingQuery:
    """Maintain busy spells: per-cell sessions of pickups at most `max_gap_seconds` apart.

    A late trip can merge two sessions, so the state in `checkpoint_dir` also retains those with
    fewer than `min_trips`. A session is partitioned by month if no trip from another month can
    extend it. The rest, a few per cell and month, share a partition that every batch reprocesses.
    """
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    state_dir = f"{checkpoint_dir}/all_spells"

    def process_batch(trips: DataFrame, batch_id: int) -> None:
        slots_df = _aggregate_pickup_slots(trips, max_gap_micros, precision)
        periods = merge_batch(
            slots_df,
            lambda spans_df: _merge_spans(spans_df, max_gap_micros),
            batch_id,
            state_dir,
            checkpoint_dir,
            shared_periods=[_MONTH_EDGES],
        )
        sessions_df = (
            spark.read.schema(slots_df.schema)
            .parquet(state_dir)
            .filter(F.col(PERIOD).isin(periods) & (F.col("trip_count") >= min_trips))
            .select(
                *PICKUP_CELL,
                from_epoch_micros("first_at").alias("spell_start"),
                from_epoch_micros("last_at").alias("spell_end"),
                "trip_count",
                "total_revenue",
                PERIOD,
            )
        )
        publish_batch(sessions_df, batch_id, table_dir, PERIOD, even_if_empty=periods)

    return start(
        read_silver_stream(spark, silver_dir, pace), process_batch, checkpoint_dir, pace
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _window_start_date() -> Column:
    return F.col("window_start").cast("date").cast("string")


def _slot_start(seconds: int) -> Column:
    return floor_div(epoch_seconds(PICKUP_TIME), seconds) * seconds


def _aggregate_pickup_slots(
    trips: DataFrame, max_gap_micros: int, precision: int
) -> DataFrame:
    """Pre-aggregate to one span per cell and time slot, reducing shuffle volume for hot cells."""
    return (
        trips.withColumn("at", epoch_micros(PICKUP_TIME))
        .groupBy(
            *cell_of("pickup", precision),
            F.col("pickup_month").alias(PERIOD),
            time_slot("at", max_gap_micros).alias("slot"),
        )
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
        )
        .drop("slot")
    )


def _merge_spans(spans_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge each cell's spans into sessions and assign each session its `period` partition."""
    earliest_month = format_month(from_epoch_micros(F.col("first_at") - max_gap_micros))
    latest_month = format_month(from_epoch_micros(F.col("last_at") + max_gap_micros))
    period = F.when(earliest_month == latest_month, latest_month).otherwise(
        _MONTH_EDGES
    )
    return (
        sessionize_spans(spans_df, PICKUP_CELL, max_gap_micros)
        .groupBy(*PICKUP_CELL, "chain_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *_sum_columns("trip_count", "total_revenue"),
        )
        .drop("chain_no")
        .withColumn(PERIOD, period)
    )
