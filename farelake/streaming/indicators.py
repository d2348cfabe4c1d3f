"""Low-cardinality streaming aggregations, keyed by month or file and held in Spark's state store.

The state holds unrounded totals, and each batch writes metrics computed from the full totals. A
replayed batch therefore writes the same values again, and rounding errors cannot accumulate.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.analytics.indicators import peak_hours, revenue_by_period, trip_totals
from farelake.audits.raw_layer import ALERT_THRESHOLD, invalid_share_per_file
from farelake.operators.cleaning import DEFAULT_LIMITS, QualityLimits
from farelake.operators.months import months_as_dates
from farelake.plans.gold import DEFAULT_GOLD_OPTIONS, GoldOptions
from farelake.sources.gold_tables import GOLD_TABLES, MONTH_PARTITION_COLUMN
from farelake.sources.storage import Storage, base_name
from farelake.streaming.folding import publish_batch
from farelake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_raw_stream,
    read_silver_stream,
    start_low_cardinality_query,
)

FILE_QUALITY_SCHEMA = (
    "source_file string, row_count bigint, invalid_count bigint, invalid_ratio double,"
    " is_alert boolean"
)

_SINGLE_FILE_NAME = "figures.parquet"


def stream_revenue(
    spark: SparkSession,
    silver_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update the gold table `revenue_by_period`, rewriting only changed months."""
    revenue_df = revenue_by_period(
        trip_totals(read_silver_stream(spark, silver_dir, pace))
    )

    def write_batch(changed_months_df: DataFrame, batch_id: int) -> None:
        output_df = GOLD_TABLES["revenue_by_period"].arranged(changed_months_df)
        publish_batch(output_df, batch_id, table_dir, MONTH_PARTITION_COLUMN)

    return start_low_cardinality_query(
        revenue_df, write_batch, checkpoint_dir, pace, "update"
    )


def stream_peak_hours(
    spark: SparkSession,
    silver_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pace: Pace = AVAILABLE_NOW,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
) -> StreamingQuery:
    """Incrementally update the gold table `peak_hours`, removing hours that leave the ranking.

    The state has one row per month with all 24 counts, so a changed month can be fully re-ranked.
    """
    hourly_counts = F.array(
        *(F.count_if(F.col("pickup_hour") == hour) for hour in range(24))
    )
    trips_df = months_as_dates(read_silver_stream(spark, silver_dir, pace))
    monthly_df = trips_df.groupBy("pickup_month").agg(hourly_counts.alias("hours"))

    def write_batch(changed_months_df: DataFrame, batch_id: int) -> None:
        hourly_df = changed_months_df.select(
            "pickup_month", F.posexplode("hours").alias("pickup_hour", "trip_count")
        )
        ranked_df = peak_hours(
            hourly_df.filter("trip_count > 0"), options.peak_hour_count
        )
        output_df = GOLD_TABLES["peak_hours"].arranged(ranked_df)
        publish_batch(output_df, batch_id, table_dir, MONTH_PARTITION_COLUMN)

    return start_low_cardinality_query(
        monthly_df, write_batch, checkpoint_dir, pace, "update"
    )


def stream_file_quality(
    spark: SparkSession,
    raw_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pace: Pace = AVAILABLE_NOW,
    threshold: float = ALERT_THRESHOLD,
    limits: QualityLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Maintain a table of each source file's invalid row ratio, flagging low-quality files."""
    metrics_df = invalid_share_per_file(
        read_raw_stream(spark, raw_dir, pace), threshold, limits
    )

    def write_batch(all_files_df: DataFrame, _: int) -> None:
        _replace_table_atomically(all_files_df, table_dir)

    return start_low_cardinality_query(
        metrics_df, write_batch, checkpoint_dir, pace, "complete"
    )


def _replace_table_atomically(df: DataFrame, table_dir: str) -> None:
    """Atomically replace a small single-file table, so readers never see it empty.

    The directory itself is overwritten only if another job wrote differently named files to it.
    """
    storage = Storage(df.sparkSession)
    existing_files = {
        base_name(file.path) for file in storage.files(table_dir, ".parquet")
    }
    can_swap = existing_files <= {_SINGLE_FILE_NAME}
    with (
        storage.temporary_folder(table_dir) if can_swap else nullcontext(table_dir)
    ) as staging_dir:
        df.repartition(1).write.parquet(staging_dir, mode="overwrite")
        (part_file,) = storage.files(staging_dir, ".parquet")
        storage.move(part_file.path, f"{table_dir}/{_SINGLE_FILE_NAME}")
