"""Replay a stream over stored trips to inspect the table it would produce.

Each function runs a stream from a new checkpoint in scratch space until it has caught up. The
input is a lake or a directory of tables, as for `farelake.reports`, and is never modified.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.schema import TRIP_KEY
from farelake.sources.gold_tables import GOLD_TABLES
from farelake.sources.layers import read_silver
from farelake.sources.scratch import create_scratch_dir
from farelake.sources.tables import get_stream_source_path
from farelake.streaming import demand, indicators, layers
from farelake.streaming.folding import PERIOD
from farelake.streaming.runner import AVAILABLE_NOW, Pace


def stream_silver_transform(
    spark: SparkSession, tables_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream the raw rows into silver and return each trip's key, duration and month."""
    silver_dir = _replay_table(
        spark, layers.stream_raw_to_silver, tables_dir, "raw_trips", pace
    )
    return read_silver(spark, silver_dir).select(
        *TRIP_KEY, "trip_duration_min", "pickup_month"
    )


def stream_quality_monitor(
    spark: SparkSession, tables_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream the raw rows and return each file's invalid row ratio."""
    table_dir = _replay_table(
        spark, indicators.stream_file_quality, tables_dir, "raw_trips", pace
    )
    return _read_stream_output(spark, table_dir, indicators.FILE_QUALITY_SCHEMA)


def stream_revenue_upsert(
    spark: SparkSession, tables_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream the stored trips and return monthly revenue."""
    table = GOLD_TABLES["revenue_by_period"]
    table_dir = _replay_table(
        spark, indicators.stream_revenue, tables_dir, "stored_trips", pace
    )
    return _read_stream_output(spark, table_dir, table.schema).select(*table.columns)


def stream_peak_hours(
    spark: SparkSession, tables_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream the stored trips and return the five busiest hours of each month."""
    table = GOLD_TABLES["peak_hours"]
    table_dir = _replay_table(
        spark, indicators.stream_peak_hours, tables_dir, "stored_trips", pace
    )
    return _read_stream_output(spark, table_dir, table.schema).select(*table.columns)


def stream_hourly_demand_late_split(
    spark: SparkSession, tables_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream the stored trips and return on-time and late trip counts per clock hour."""
    late_dir = create_scratch_dir(spark, "late-trips")
    stream = demand.stream_hourly_demand
    table_dir = _replay_table(spark, stream, tables_dir, "stored_trips", pace, late_dir)
    return _read_stream_output(spark, table_dir, demand.HOURLY_DEMAND_SCHEMA)


def stream_sliding_region_demand(
    spark: SparkSession, tables_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream the stored trips and return pickups per grid cell in sliding one-hour windows."""
    table_dir = _replay_table(
        spark, demand.stream_rolling_demand, tables_dir, "stored_trips", pace
    )
    return _read_stream_output(spark, table_dir, demand.ROLLING_DEMAND_SCHEMA)


def stream_region_busy_spells(
    spark: SparkSession, tables_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream the stored trips and return sessions of continuous demand per grid cell."""
    table_dir = _replay_table(
        spark, demand.stream_busy_spells, tables_dir, "stored_trips", pace
    )
    return _read_stream_output(spark, table_dir, demand.BUSY_SPELLS_SCHEMA)


def _replay_table(
    spark: SparkSession,
    stream: Callable[..., StreamingQuery],
    tables_dir: str,
    table: str,
    pace: Pace,
    *side_dirs: str,
) -> str:
    """Run a stream over one table until it terminates, and return its output directory."""
    source_path = get_stream_source_path(spark, tables_dir, table)
    output_dir = create_scratch_dir(spark, "replay")
    checkpoint_dir = create_scratch_dir(spark, "stream")
    stream(
        spark, source_path, output_dir, *side_dirs, checkpoint_dir, pace
    ).awaitTermination()
    return output_dir


def _read_stream_output(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_dir).drop(PERIOD)
