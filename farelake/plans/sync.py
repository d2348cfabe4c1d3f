"""Sync gold with silver, regardless of which batch job or stream modified silver."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from farelake.plans.gold import DEFAULT_GOLD_OPTIONS, GoldOptions, build_gold
from farelake.sources.gold_tables import missing_tables
from farelake.sources.layers import compute_partition_versions, ensure_table_complete
from farelake.sources.ledger import VersionManifest, compute_version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """The months rebuilt in gold and the number of silver rows processed."""

    months: list[str]
    silver_rows: int


def sync_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
) -> SyncReport:
    """Rebuild the gold months whose silver files have changed since the last sync.

    Changes are detected by listing silver's files, without reading them. The listing is taken
    before the build, so concurrent streaming writes are picked up by the next sync. A full rebuild
    runs on the first sync, when the options change, or if a table is missing.
    """
    ensure_table_complete(spark, silver_dir)
    manifest = _get_sync_manifest(spark, gold_dir)
    versions = _versions(spark, silver_dir, options)
    if missing_tables(spark, gold_dir):
        manifest.clear()
    full_rebuild, row_count = manifest.is_blank, 0
    with manifest.advancing_to(versions) as months:
        if full_rebuild or months:
            month_filter = None if full_rebuild else months
            row_count = build_gold(
                spark, silver_dir, gold_dir, month_filter, options
            ).silver_rows

    report = SyncReport(months, row_count)
    log.info("Synced %s: %s", gold_dir, report)
    return report


def mark_as_synced(
    spark: SparkSession, silver_dir: str, gold_dir: str, options: GoldOptions
) -> None:
    """Record a full gold build in the sync manifest so that the next sync doesn't repeat it."""
    _get_sync_manifest(spark, gold_dir).record(_versions(spark, silver_dir, options))


def _get_sync_manifest(spark: SparkSession, gold_dir: str) -> VersionManifest:
    return VersionManifest(spark, f"{gold_dir}/_synced.json")


def _versions(
    spark: SparkSession, silver_dir: str, options: GoldOptions
) -> dict[str, str]:
    versions = compute_partition_versions(spark, silver_dir, "pickup_month")
    return {
        month: compute_version(version, options) for month, version in versions.items()
    }
