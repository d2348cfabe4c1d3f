"""Second pipeline stage: transform raw rows into validated, typed and deduplicated trips."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    QualityLimits,
    derive_attributes,
    raw_pickup_time,
    get_valid_rows,
)
from farelake.operators.copies import deduplicate_trips, drop_copies_by_day
from farelake.operators.declared import DeclaredColumns, parse_declared_columns
from farelake.operators.joins import MAX_HOT_KEYS, find_hot_keys
from farelake.schema import PICKUP_TIME
from farelake.sources.layers import read_raw, rebuilding, replace_table

log = logging.getLogger(__name__)

ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SilverReport:
    """Row counts for a silver build. `discarded_share` is None if the raw layer is empty."""

    rows_read: int
    rows_kept: int
    rows_discarded: int
    discarded_share: float | None


def build_silver(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    limits: QualityLimits = DEFAULT_LIMITS,
    declared: DeclaredColumns = (),
) -> SilverReport:
    """Rebuild the whole silver layer from the raw layer, partitioned by pickup month.

    Cleaning runs only once: the output count comes from the write and the input count from Parquet
    metadata. If the rebuild is interrupted, no other job can modify or publish the layer until a
    rebuild completes.
    """
    raw = parse_declared_columns(read_raw(spark, raw_dir), declared)
    rows_in = raw.count()
    trips = clean_trips_by_day(raw, rows_in, limits)
    with rebuilding(spark, silver_dir):
        rows_out = replace_table(trips, silver_dir, "pickup_month").rows
    report = SilverReport(
        rows_in,
        rows_out,
        rows_in - rows_out,
        (rows_in - rows_out) / rows_in if rows_in else None,
    )
    log.info("Built %s: %s", silver_dir, report)
    return report


def clean_trips_by_day(
    raw: DataFrame,
    row_count: int,
    limits: QualityLimits = DEFAULT_LIMITS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the same rows as `clean_trips`, deduplicated and clustered for writing in one shuffle.

    If `row_count` exceeds `rows_per_task`, pickup times are sampled to detect skew. Skewed days are
    split into slices, and rows with a hot timestamp (from a stuck meter) are deduplicated first.
    """
    valid = get_valid_rows(raw, limits)
    skewed_days = None
    if row_count > rows_per_task:
        time_key = F.coalesce(F.col(PICKUP_TIME).cast("string"), F.lit(""))
        pickups = raw.select(
            time_key.alias("clock"), raw_pickup_time().cast("date").alias("day")
        )
        slices = F.ceil(F.col("key_rows") / rows_per_task)
        skewed_days = find_hot_keys(pickups, ["day"], rows_per_task).withColumn(
            "slices", slices
        )

        hot_keys = find_hot_keys(pickups, ["clock"], rows_per_task).orderBy(
            F.desc("key_rows")
        )
        if hot_times := [row.clock for row in hot_keys.take(MAX_HOT_KEYS)]:
            deduped = deduplicate_trips(
                get_valid_rows(raw.filter(time_key.isin(hot_times)), limits)
            )
            valid = get_valid_rows(
                raw.filter(~time_key.isin(hot_times)), limits
            ).unionByName(deduped)
    return derive_attributes(drop_copies_by_day(valid, skewed_days))
