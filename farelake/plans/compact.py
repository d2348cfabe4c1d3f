"""Compact the small files that streaming and monthly appends leave in the silver layer."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farelake.schema import DROPOFF_TIME, PICKUP_TIME
from farelake.sources.layers import (
    get_partition_sizes,
    ensure_table_complete,
    read_silver_all_columns,
    rewrite_partitions,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# Compact a partition once it exceeds its target file count by more than this factor.
_MAX_FILE_COUNT_FACTOR = 2

# The trip key, timestamps first. It is unique, so range partitions stay balanced on any data.
_SORT_COLUMNS = (
    PICKUP_TIME,
    DROPOFF_TIME,
    "total_amount",
    "trip_distance",
    "vendor_id",
)


@dataclass(frozen=True)
class CompactionReport:
    """The rewritten months and their total file count before compaction."""

    months: list[str]
    files_merged: int


def compact_silver(
    spark: SparkSession, silver_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionReport:
    """Rewrite silver partitions that have too many small files, sorted by pickup time.

    Row contents and other partitions are unchanged. Each new file covers a contiguous time range,
    which enables data skipping on pickup time. An interrupted compaction loses no data and is
    completed by the next job that writes to silver.
    """
    ensure_table_complete(spark, silver_dir)
    target_file_count = F.ceil(F.col("byte_count") / target_file_bytes)
    fragmented = (
        get_partition_sizes(spark, silver_dir, "pickup_month")
        .filter(F.col("file_count") > target_file_count * _MAX_FILE_COUNT_FACTOR)
        .collect()
    )
    months = sorted(month.pickup_month for month in fragmented)
    if months:
        num_files = math.ceil(
            sum(month.byte_count for month in fragmented) / target_file_bytes
        )
        trips = read_silver_all_columns(spark, silver_dir, months).repartitionByRange(
            num_files, *_SORT_COLUMNS
        )
        sorted_trips = trips.sortWithinPartitions("pickup_month", PICKUP_TIME)
        rewrite_partitions(
            sorted_trips, silver_dir, "pickup_month", maxRecordsPerFile=0
        )

    report = CompactionReport(months, sum(month.file_count for month in fragmented))
    log.info("Compacted %s: %s", silver_dir, report)
    return report
