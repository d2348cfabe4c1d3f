"""Merge late-arriving and corrected trips into the silver layer."""

import logging
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    QualityLimits,
    derive_attributes,
    standardize_names,
    get_valid_rows,
)
from farelake.operators.copies import FIRST_DELIVERED_ORDER, deduplicate_and_join
from farelake.operators.declared import DeclaredColumns, parse_declared_columns
from farelake.operators.footprint import PickupCoverage
from farelake.operators.joins import null_safe_join
from farelake.schema import TRIP_KEY
from farelake.session import changed_settings
from farelake.sources.layers import (
    append_rows,
    cluster_by_day,
    estimate_bytes,
    get_partition_bytes,
    ensure_table_complete,
    read_raw,
    read_silver_all_columns,
    replace_table,
    rewrite_partitions,
)

log = logging.getLogger(__name__)

MAX_BROADCAST_KEYS = 500_000

_DAYS_PER_MONTH = 30

# Clean up the change log's shuffle files so they don't use disk space while silver is rewritten.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MergeReport:
    """Row counts and affected months. Insert-only months are appended to, not rewritten."""

    inserted: int
    updated: int
    rewritten_months: list[str]
    appended_months: list[str]


def find_changes(
    raw: DataFrame,
    existing: DataFrame,
    limits: QualityLimits = DEFAULT_LIMITS,
    strategy: Literal["latest_load", "first_delivered"] = "latest_load",
) -> DataFrame:
    """Return the trips in `raw` to upsert, with `merge_action` set to "inserted" or "updated".

    Valid rows are deduplicated by trip key. "latest_load" keeps the most recently ingested row,
    breaking ties by lowest payment type; "first_delivered" keeps the row a full rebuild would keep.
    That row updates an existing trip only if it was ingested strictly later or delivered strictly
    earlier, respectively, and inherits the existing `trip_id` if there is one.
    """
    if strategy == "latest_load":
        order_by = (F.desc("ingestion_timestamp"), F.asc_nulls_last("payment_type"))
        precedence = F.struct("ingestion_timestamp")
        is_update = precedence > F.col("_standing")
    else:
        order_by = FIRST_DELIVERED_ORDER
        precedence = F.struct(*FIRST_DELIVERED_ORDER)
        is_update = precedence < F.col("_standing")
    incoming = get_valid_rows(raw, limits)
    inherited_cols = (
        {"trip_id"}.intersection(existing.columns).difference(incoming.columns)
    )
    existing_keys = existing.select(
        *TRIP_KEY, *inherited_cols, precedence.alias("_standing")
    )
    return (
        derive_attributes(deduplicate_and_join(incoming, existing_keys, order_by))
        .withColumn(
            "merge_action",
            F.when(F.isnull("_standing"), "inserted").when(is_update, "updated"),
        )
        .filter(F.isnotnull("merge_action"))
        .drop("_standing")
    )


def merge_into_silver(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    changes_dir: str,
    month: str | None = None,
    limits: QualityLimits = DEFAULT_LIMITS,
    declared: DeclaredColumns = (),
) -> MergeReport:
    """Upsert valid trips from raw, optionally for one delivery month, into silver by trip key.

    Inserts and updates are written to a change log in `changes_dir`. No trips are deleted,
    unchanged partitions are not touched, and a merge interrupted at any point is safe to rerun.
    """
    ensure_table_complete(spark, silver_dir)
    raw = parse_declared_columns(read_raw(spark, raw_dir, month), declared)
    changes = find_changes(raw, read_merge_candidates(raw, silver_dir), limits)
    report = _write_change_log(changes, changes_dir)
    apply_changes(
        spark.read.schema(changes.schema).parquet(changes_dir), silver_dir, report
    )
    log.info("Merged into %s: %s", silver_dir, report)
    return report


def _write_change_log(changes: DataFrame, changes_dir: str) -> MergeReport:
    """Write the change log and collect the merge metrics in the same pass.

    The partitioned write already sorts by action. Also sorting by date enables data skipping for
    readers that filter by month.
    """
    metrics = Observation()
    ordered = cluster_by_day(changes).sortWithinPartitions(
        "merge_action", "pickup_date"
    )
    with changed_settings(changes.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        replace_table(
            ordered.observe(metrics, *_report_aggregates()), changes_dir, "merge_action"
        )
    return _build_merge_report(**metrics.get)


def read_merge_candidates(raw: DataFrame, silver_dir: str) -> DataFrame:
    """Read the silver trips that may match `raw`, pruning partitions to its pickup months.

    Filtering low-volume days by pickup time takes an extra pass over `raw`. This is only worthwhile
    if the existing keys for those days are larger than the incoming keys, as estimated from file
    sizes.
    """
    spark = raw.sparkSession
    coverage = PickupCoverage(raw)
    sizes = get_partition_bytes(spark, silver_dir, "pickup_month", coverage.months)
    low_volume_bytes = sum(
        sizes[month] * coverage.quiet_days[month] / _DAYS_PER_MONTH for month in sizes
    )
    existing = read_silver_all_columns(spark, silver_dir, coverage.months)
    low_volume_key_bytes = (
        _estimate_key_bytes(existing) * low_volume_bytes / max(sum(sizes.values()), 1)
    )
    return coverage.narrow(
        existing,
        by_time=low_volume_key_bytes > _estimate_key_bytes(standardize_names(raw)),
    )


def _estimate_key_bytes(df: DataFrame) -> int:
    return estimate_bytes(df.select(*TRIP_KEY))


def apply_changes(
    changes: DataFrame, silver_dir: str, report: MergeReport | None = None
) -> MergeReport:
    """Apply a materialized `find_changes` result to silver, writing each partition at most once.

    Pass a `report` collected during materialization to avoid an extra pass over the changes.
    """
    report = report or _build_merge_report(*changes.agg(*_report_aggregates()).first())
    rewrite_months = report.rewritten_months
    append_months = report.appended_months

    def filter_changes(months: list[str]) -> DataFrame:
        return changes.filter(F.col("pickup_month").isin(months)).drop("merge_action")

    if rewrite_months:
        existing = read_silver_all_columns(
            changes.sparkSession, silver_dir, rewrite_months
        )
        updated_keys = changes.filter("merge_action = 'updated'").select(*TRIP_KEY)
        unchanged = _exclude_keys(existing, updated_keys, report.updated)
        merged = unchanged.unionByName(
            filter_changes(rewrite_months), allowMissingColumns=True
        )
        rewrite_partitions(merged, silver_dir, "pickup_month")
    if append_months:
        append_rows(filter_changes(append_months), silver_dir, "pickup_month")
    return report


def _report_aggregates() -> list[Column]:
    """Return aggregates over the changes, aliased to the parameters of `_build_merge_report`."""
    is_update = F.col("merge_action") == "updated"
    return [
        F.count("*").alias("changed"),
        F.count_if(is_update).alias("updated"),
        F.collect_set("pickup_month").alias("months"),
        F.collect_set(F.when(is_update, F.col("pickup_month"))).alias("rewritten"),
    ]


def _build_merge_report(
    changed: int, updated: int, months: list[str], rewritten: list[str]
) -> MergeReport:
    appended = set(months).difference(rewritten)
    return MergeReport(changed - updated, updated, sorted(rewritten), sorted(appended))


def _exclude_keys(trips: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Anti-join `trips` with `keys`, ready to write. Broadcast small key sets to avoid shuffles."""
    if key_count <= MAX_BROADCAST_KEYS:
        return null_safe_join(trips, F.broadcast(keys), TRIP_KEY, "left_anti")
    return cluster_by_day(null_safe_join(trips, keys, TRIP_KEY, "left_anti"))


def with_merge_actions(silver: DataFrame, changes_dir: str) -> DataFrame:
    """Add a `merge_action` column ("inserted", "updated" or "kept") from a merge's change log."""
    schema = silver.select(*TRIP_KEY, F.lit("").alias("merge_action")).schema
    changes = (
        silver.sparkSession.read.schema(schema)
        .parquet(changes_dir)
        .select(*schema.names)
    )
    return null_safe_join(silver, changes, TRIP_KEY, "left").fillna(
        {"merge_action": "kept"}
    )
