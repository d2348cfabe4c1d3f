"""Helpers for reading a layer as a stream and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from farelake.operators.cleaning import derive_attributes
from farelake.schema import NUMBERED_SILVER_SCHEMA, RAW_SCHEMA
from farelake.session import changed_settings

_STATE_PARTITIONS = 4

BatchWriter = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a file stream.

    Without an `interval`, such as "1 minute", the stream processes the available files and stops.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def create_file_stream_reader(
    spark: SparkSession, trigger_config: Pace
) -> DataStreamReader:
    """Create a stream reader that does not skip files because of their age."""
    return spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )


def read_raw_stream(
    spark: SparkSession, raw_dir: str, trigger_config: Pace
) -> DataFrame:
    """The standard columns of the raw layer, as a stream."""
    return (
        create_file_stream_reader(spark, trigger_config)
        .schema(RAW_SCHEMA)
        .parquet(raw_dir)
    )


def read_silver_stream(
    spark: SparkSession, silver_dir: str, trigger_config: Pace
) -> DataFrame:
    """Read silver trips as a stream. Derived columns are recomputed, so the files may omit them."""
    trips_df = (
        create_file_stream_reader(spark, trigger_config)
        .schema(NUMBERED_SILVER_SCHEMA)
        .parquet(silver_dir)
    )
    return derive_attributes(trips_df)


def start(
    df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query. `write_batch` must be idempotent: Spark replays the last batch on restart."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(checkpointLocation=f"{checkpoint_dir}/query")


def start_low_cardinality_query(
    aggregated_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    trigger_config: Pace,
    output_mode: str,
) -> StreamingQuery:
    """Start a query with few state partitions, for an aggregation by month or by file.

    Spark keeps one state store per shuffle partition and commits each in every batch. A session
    sized for trip data has thousands of them, so the query overrides the partition count.
    """
    settings = {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
    with changed_settings(aggregated_df.sparkSession, settings):
        return start(
            aggregated_df, write_batch, checkpoint_dir, trigger_config, output_mode
        )
