"""Incremental loads into silver, either as a monthly backfill or as part of a gold refresh."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    QualityLimits,
    derive_attributes,
    get_valid_rows,
)
from farelake.operators.copies import deduplicate_trips, find_new_trips
from farelake.operators.day_runs import DayRangePartitioner, delivered_clock
from farelake.operators.declared import DeclaredColumns, parse_declared_columns
from farelake.operators.footprint import PickupCoverage
from farelake.plans.gold import DEFAULT_GOLD_OPTIONS, GoldOptions, build_gold
from farelake.session import changed_settings
from farelake.sources.gold_tables import GOLD_TABLES, missing_tables
from farelake.sources.layers import (
    IncompleteTableError,
    WriteResult,
    append_rows,
    cluster_by_day,
    list_delivery_months,
    is_table_complete,
    ensure_table_complete,
    read_raw,
    read_silver,
)
from farelake.sources.storage import Storage

log = logging.getLogger(__name__)

# A day range spans few months, so one open writer per month avoids an extra sort on write.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 8}


@dataclass(frozen=True)
class BackfillReport:
    """The number of trips added to silver per delivery month."""

    trips_added: dict[str, int]


@dataclass(frozen=True)
class RefreshReport:
    """The number of trips added to silver and the months rebuilt in gold."""

    trips_added: int
    months: list[str]


def append_new_trips(
    raw: DataFrame,
    silver_dir: str,
    limits: QualityLimits = DEFAULT_LIMITS,
    coverage: PickupCoverage | None = None,
) -> WriteResult:
    """Append the valid trips in `raw` whose key is not yet in silver.

    Idempotent: keys are checked against silver itself, so rerunning a completed or interrupted
    call adds no duplicates. Pass `coverage` if it has already been computed for `raw`.
    """
    spark = raw.sparkSession
    ensure_table_complete(spark, silver_dir)
    if not Storage(spark).folders(silver_dir):
        with changed_settings(spark, _CONCURRENT_WRITER_SETTINGS):
            return append_rows(
                _prepare_initial_load(raw, limits), silver_dir, "pickup_month"
            )
    existing_trips = (coverage or PickupCoverage(raw)).narrow(
        read_silver(spark, silver_dir)
    )
    new_trips = find_new_trips(get_valid_rows(raw, limits), existing_trips)
    return append_rows(
        cluster_by_day(derive_attributes(new_trips)), silver_dir, "pickup_month"
    )


def _prepare_initial_load(raw: DataFrame, limits: QualityLimits) -> DataFrame:
    """Deduplicate and cluster trips for an empty silver layer, using one shuffle for both.

    A join with existing trips can't reuse that shuffle: they may be skewed towards days on which
    the delivery has few rows.
    """
    partitioner = DayRangePartitioner(raw)
    valid_df = get_valid_rows(raw, limits)
    if partitioner.stuck_clocks:
        is_stuck = delivered_clock().isin(partitioner.stuck_clocks)
        deduplicated = deduplicate_trips(get_valid_rows(raw.filter(is_stuck), limits))
        valid_df = get_valid_rows(raw.filter(~is_stuck), limits).unionByName(
            deduplicated
        )
    clustered = cluster_by_day(partitioner.assign(valid_df), partitioner.count)
    return derive_attributes(deduplicate_trips(clustered, gathered_by=["_run"]))


def backfill_month(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    month: str,
    limits: QualityLimits = DEFAULT_LIMITS,
    declared: DeclaredColumns = (),
) -> WriteResult:
    """Append one delivery month's trips to silver, regardless of their pickup month."""
    raw = parse_declared_columns(read_raw(spark, raw_dir, month), declared)
    result = append_new_trips(raw, silver_dir, limits)
    log.info("Delivery month %s added %d trips to %s", month, result.rows, silver_dir)
    return result


def backfill_months(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    months: Sequence[str] | None = None,
    limits: QualityLimits = DEFAULT_LIMITS,
    declared: DeclaredColumns = (),
) -> BackfillReport:
    """Append delivery months to silver one at a time and in order, as a monthly schedule would.

    Each run reads only its own raw partition. Backfilling all months (the default) produces the
    same rows as a full rebuild.
    """
    added = {}
    for month in sorted(
        list_delivery_months(spark, raw_dir) if months is None else months
    ):
        added[month] = backfill_month(
            spark, raw_dir, silver_dir, month, limits, declared
        ).rows
    return BackfillReport(added)


def refresh_gold(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    gold_dir: str,
    month: str | None = None,
    limits: QualityLimits = DEFAULT_LIMITS,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
    declared: DeclaredColumns = (),
) -> RefreshReport:
    """Append new trips from all of raw or one delivery month, and rebuild the affected gold months.

    If the job fails between the two steps, a rerun would find no new trips and leave gold stale.
    The months that may change are therefore recorded in `gold_dir` first, for a rerun to rebuild.
    """
    ensure_table_complete(spark, silver_dir)
    missing = missing_tables(spark, gold_dir)
    if len(missing) < len(GOLD_TABLES) and not is_table_complete(spark, silver_dir):
        raise IncompleteTableError(
            f"{silver_dir} lacks the layer that gold was built from"
        )

    storage = Storage(spark)
    state_path = f"{gold_dir}/_stale_months.json"
    stale_months = set(storage.read_json(state_path, default=[]))

    raw = parse_declared_columns(read_raw(spark, raw_dir, month), declared)
    coverage = PickupCoverage(raw)
    storage.write_json(state_path, sorted(stale_months.union(coverage.months)))
    result = append_new_trips(raw, silver_dir, limits, coverage)

    report = RefreshReport(result.rows, sorted(stale_months.union(result.partitions)))
    if missing:
        log.warning("%s lacks tables, so it is built in full", gold_dir)
        build_gold(spark, silver_dir, gold_dir, options=options)
    elif report.months:
        build_gold(spark, silver_dir, gold_dir, report.months, options)
    storage.write_json(state_path, [])
    log.info("Refreshed %s: %s", gold_dir, report)
    return report
