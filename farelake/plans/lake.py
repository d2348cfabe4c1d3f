"""Resumable end-to-end pipeline, from the landing directory to the dashboard export."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from farelake.operators.cleaning import DEFAULT_LIMITS, QualityLimits
from farelake.operators.declared import DeclaredColumns
from farelake.plans.export import export_gold
from farelake.plans.gold import DEFAULT_GOLD_OPTIONS, GoldOptions, build_gold
from farelake.plans.ingest import ingest_delivery
from farelake.plans.silver import build_silver
from farelake.plans.sync import mark_as_synced
from farelake.plans.update import (
    compute_input_versions,
    get_layer_folders,
    get_input_manifest,
)
from farelake.sources.ledger import compute_version
from farelake.sources.storage import Storage

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300.0

Stage = Callable[[], Any]


class StageFailedError(RuntimeError):
    """Raised when a stage fails twice. The run aborts, and the next run resumes at that stage."""


def run_lake(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    export_dir: str,
    limits: QualityLimits = DEFAULT_LIMITS,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
    declared: DeclaredColumns = (),
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> dict[str, dict]:
    """Build the `raw`, `silver` and `gold` layers under `lake_dir`, then export the dashboard data.

    Returns the report of each stage. If the previous run was interrupted and the input files and
    settings are unchanged, its completed stages are skipped. An incremental update after a
    successful run has no changes to process.
    """
    versions = compute_input_versions(spark, landing_dir, limits, declared)
    fingerprint = compute_version(versions, landing_dir, export_dir, options)
    stages = build_lake_stages(
        spark, landing_dir, lake_dir, export_dir, limits, options, declared
    )
    _, silver_dir, gold_dir = get_layer_folders(lake_dir)

    manifest = get_input_manifest(spark, lake_dir)
    manifest.clear()
    reports = run_stages(spark, stages, lake_dir, fingerprint, retry_delay_seconds)
    mark_as_synced(spark, silver_dir, gold_dir, options)
    manifest.record(versions)
    return reports


def build_lake_stages(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    export_dir: str,
    limits: QualityLimits = DEFAULT_LIMITS,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
    declared: DeclaredColumns = (),
) -> dict[str, Stage]:
    """Return the four stages in run order. Each overwrites its output, so it is safe to retry."""
    raw_dir, silver_dir, gold_dir = get_layer_folders(lake_dir)
    return {
        "raw": lambda: ingest_delivery(spark, landing_dir, raw_dir),
        "silver": lambda: build_silver(spark, raw_dir, silver_dir, limits, declared),
        "gold": lambda: build_gold(spark, silver_dir, gold_dir, options=options),
        "export": lambda: export_gold(spark, gold_dir, export_dir),
    }


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Stage],
    lake_dir: str,
    fingerprint: str,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> dict[str, dict]:
    """Resume an incomplete run with the same fingerprint, or run all stages if there is none.

    A stage is complete only once its report is in `_progress.json`, regardless of what it wrote.
    """
    storage = Storage(spark)
    progress_file = f"{lake_dir}/_progress.json"
    progress = storage.read_json(progress_file, default={})
    if (
        progress.get("fingerprint") != fingerprint
        or progress["reports"].keys() >= stages.keys()
    ):
        progress = {"fingerprint": fingerprint, "reports": {}}
        storage.write_json(progress_file, progress)

    for name, stage in stages.items():
        if name in progress["reports"]:
            log.info("Stage %s was finished by the run before", name)
            continue
        progress["reports"][name] = asdict(
            _run_with_retry(name, stage, retry_delay_seconds)
        )
        storage.write_json(progress_file, progress)
    return progress["reports"]


def _run_with_retry(name: str, stage: Stage, delay_seconds: float) -> Any:
    try:
        return stage()
    except Exception as error:
        log.warning(
            "Stage %s failed; retrying in %.0f seconds: %s", name, delay_seconds, error
        )
    time.sleep(delay_seconds)
    try:
        return stage()
    except Exception as error:
        raise StageFailedError(f"Stage {name} failed twice") from error
