"""Incremental pipeline from the landing directory to the dashboard, processing only changes."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.file_names import delivery_month_of
from farelake.functions.times import format_month
from farelake.operators.cleaning import DEFAULT_LIMITS, QualityLimits, raw_pickup_time
from farelake.operators.declared import DeclaredColumns, parse_declared_columns
from farelake.plans.export import export_gold
from farelake.plans.gold import DEFAULT_GOLD_OPTIONS, GoldOptions
from farelake.plans.merge import apply_changes, find_changes, read_merge_candidates
from farelake.plans.restate import Deliveries
from farelake.plans.silver import build_silver
from farelake.plans.sync import sync_gold
from farelake.sources.landing import list_delivery_files, read_delivery
from farelake.sources.layers import (
    append_rows,
    cluster_by_day,
    recover_interrupted_rewrites,
    is_table_complete,
    read_raw_months,
    rewrite_partitions,
)
from farelake.sources.ledger import VersionManifest, compute_version
from farelake.sources.reach import compute_month_coverage
from farelake.sources.scratch import materialize
from farelake.sources.storage import Storage, base_name

log = logging.getLogger(__name__)

# Manifest key for the cleaning settings used to build silver. No input file has this name.
_RULES_KEY = "rules"


@dataclass(frozen=True)
class UpdateReport:
    """Loaded files, restated months, trips inserted into other months, and rebuilt gold months."""

    loaded_files: list[str]
    restated_months: list[str]
    trips_added: int
    rebuilt_months: list[str]


def get_layer_folders(lake_dir: str) -> list[str]:
    """Return the raw, silver and gold directories."""
    return [f"{lake_dir}/{layer}" for layer in ("raw", "silver", "gold")]


def get_input_manifest(spark: SparkSession, lake_dir: str) -> VersionManifest:
    """Return the manifest of versions loaded into raw and silver (see `compute_input_versions`)."""
    return VersionManifest(spark, f"{lake_dir}/_loaded.json")


def compute_input_versions(
    spark: SparkSession,
    landing_dir: str,
    limits: QualityLimits,
    declared: DeclaredColumns,
) -> dict[str, str]:
    """Compute a version per input file from its size and mtime, plus one for the cleaning rules."""
    files = list_delivery_files(spark, landing_dir)
    versions = {
        base_name(file.path): compute_version(file.size, file.modified)
        for file in files
    }
    return versions | {_RULES_KEY: compute_version(limits, *declared)}


def update_lake(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    export_dir: str,
    limits: QualityLimits = DEFAULT_LIMITS,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
    declared: DeclaredColumns = (),
) -> UpdateReport:
    """Process new and changed landing files through all layers and refresh the dashboard export.

    The export matches a full run over the latest version of every file ever loaded; rows from files
    removed from the landing directory are retained. Trips from new files are merged into silver. A
    changed file replaces its raw rows, and the pickup months of the old rows are restated. Changing
    the limits or declared columns rebuilds silver. An interrupted update is safe to rerun.
    """
    raw_dir, silver_dir, gold_dir = get_layer_folders(lake_dir)
    versions = compute_input_versions(spark, landing_dir, limits, declared)
    state_file = f"{lake_dir}/_stale_months.json"
    for layer_dir in (raw_dir, silver_dir):
        recover_interrupted_rewrites(spark, layer_dir)

    with get_input_manifest(spark, lake_dir).advancing_to(versions) as changed_keys:
        file_names = [
            name for name in changed_keys if name in versions and name != _RULES_KEY
        ]
        stale_months, inserted = (
            _delete_rows_from_files(spark, file_names, raw_dir, state_file),
            0,
        )
        if file_names:
            paths = [f"{landing_dir}/{name}" for name in file_names]
            append_rows(read_delivery(spark, paths), raw_dir, "ref_month")
        if _RULES_KEY in changed_keys or not is_table_complete(spark, silver_dir):
            stale_months, inserted = (
                [],
                build_silver(spark, raw_dir, silver_dir, limits, declared).rows_kept,
            )
        else:
            if stale_months:
                Deliveries(spark, raw_dir, declared).restate(
                    stale_months, silver_dir, limits
                )
            if file_names:
                loaded = parse_declared_columns(
                    _read_rows_from_files(spark, file_names, raw_dir), declared
                )
                inserted = _merge_other_months(stale_months, loaded, silver_dir, limits)
        Storage(spark).write_json(state_file, [])

    sync_report = sync_gold(spark, silver_dir, gold_dir, options)
    report = UpdateReport(file_names, stale_months, inserted, sync_report.months)
    export_gold(spark, gold_dir, export_dir)
    log.info("Updated %s: %s", lake_dir, report)
    return report


def _read_rows_from_files(
    spark: SparkSession, names: list[str], raw_dir: str
) -> DataFrame:
    raw = read_raw_months(spark, raw_dir, map(delivery_month_of, names))
    return raw.filter(F.col("source_file").isin(names))


def _delete_rows_from_files(
    spark: SparkSession, names: list[str], raw_dir: str, note: str
) -> list[str]:
    """Delete raw rows previously loaded from these files and return the silver months to restate.

    The months are saved to the state file at `note` first, because a rerun after an interruption
    could not derive them from rows that are already deleted.
    """
    storage = Storage(spark)
    coverage = compute_month_coverage(_read_rows_from_files(spark, names, raw_dir))
    stale_months = sorted(
        set(storage.read_json(note, default=[])).union(*coverage.values())
    )
    if coverage:
        storage.write_json(note, stale_months)
        retained = read_raw_months(spark, raw_dir, coverage).filter(
            ~F.col("source_file").isin(names)
        )
        rewrite_partitions(retained, raw_dir, "ref_month", even_if_empty=coverage)
    return stale_months


def _merge_other_months(
    months: list[str], raw: DataFrame, silver_dir: str, limits: QualityLimits
) -> int:
    """Upsert trips outside `months`, deduplicated as in a rebuild, and return the insert count."""
    raw = raw.filter(~format_month(raw_pickup_time()).isin(months))
    changes = find_changes(
        raw, read_merge_candidates(raw, silver_dir), limits, "first_delivered"
    )
    return apply_changes(materialize(cluster_by_day(changes)), silver_dir).inserted
