"""Stage 3: aggregate the silver layer into the gold indicator tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.analytics import indicators
from farelake.functions.grid import REGION_PRECISION
from farelake.session import run_concurrently, run_actions_concurrently
from farelake.sources.csv_files import write_csv_folder
from farelake.sources.gold_tables import (
    GOLD_TABLES,
    MONTH_PARTITION_COLUMN,
    GoldTable,
    can_replace_months,
)
from farelake.sources.layers import (
    read_complete_silver,
    replace_partitions,
    replace_table,
)
from farelake.sources.scratch import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldOptions:
    """Granularity and label settings for the indicator tables."""

    grid_precision: int = REGION_PRECISION
    peak_hour_count: int = indicators.PEAK_HOUR_COUNT
    weekday_names: Mapping[int, str] = field(
        default_factory=indicators.WEEKDAY_NAMES.copy
    )
    payment_names: Mapping[int, str] = field(
        default_factory=indicators.PAYMENT_NAMES.copy
    )


DEFAULT_GOLD_OPTIONS = GoldOptions()


@dataclass(frozen=True)
class GoldReport:
    """The number of silver rows read and the names of the tables written."""

    silver_rows: int
    tables: list[str]


def build_indicator_tables(
    trips: DataFrame, options: GoldOptions = DEFAULT_GOLD_OPTIONS
) -> dict[str, DataFrame]:
    """Build all seven tables, keyed by name, in two passes over the trips without caching them.

    Each table is partitioned so that writing it produces one file per month.
    """
    return _build_summary_tables(trips, options) | _build_map_tables(trips, options)


def _build_summary_tables(
    trips: DataFrame, options: GoldOptions
) -> dict[str, DataFrame]:
    """Build the six tables derived from one small, eagerly materialized trip summary."""
    totals = indicators.trip_totals(trips)
    # Only a few thousand rows per month, so coalesce to one partition to avoid further shuffles.
    summary = checkpoint(
        indicators.aggregate_totals(totals, *indicators.SUMMARY_KEYS)
    ).coalesce(1)
    return {
        "trips_by_hour": indicators.trips_by_hour(summary),
        "trips_by_weekday": indicators.trips_by_weekday(summary, options.weekday_names),
        "revenue_by_period": indicators.revenue_by_period(summary),
        "distance_duration_stats": indicators.distance_duration_stats(summary),
        "payment_type_distribution": indicators.payment_type_distribution(
            summary, options.payment_names
        ),
        "peak_hours": indicators.peak_hours(summary, options.peak_hour_count),
    }


def _build_map_tables(trips: DataFrame, options: GoldOptions) -> dict[str, DataFrame]:
    """Build the demand map separately, as its high-cardinality grid would inflate the summary."""
    demand = indicators.demand_by_region(
        indicators.trip_totals(trips), options.grid_precision
    )
    return {"demand_by_region": demand.hint("rebalance", "pickup_month")}


def build_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    months: Sequence[str] | None = None,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
) -> GoldReport:
    """Publish the seven indicator tables, each as Parquet and as a single sorted CSV file.

    With `months`, only those partitions are read from silver and overwritten in gold. Every
    indicator is monthly, so the result matches a full rebuild. Falls back to a full rebuild if a
    gold table is missing or is not partitioned by month.
    """
    trips = read_complete_silver(spark, silver_dir)
    if months is not None and not can_replace_months(spark, gold_dir):
        log.warning(
            "%s holds no whole layer by month, so it is built in full", gold_dir
        )
        months = None
    if months is not None:
        trips = trips.filter(F.col("pickup_month").isin(list(months)))

    def publish(table: GoldTable, df: DataFrame) -> None:
        if months is None:
            replace_table(
                table.arranged(df), table.folder(gold_dir), MONTH_PARTITION_COLUMN
            )
        else:
            replace_partitions(
                table.arranged(df),
                table.folder(gold_dir),
                MONTH_PARTITION_COLUMN,
                months,
            )
        write_csv_folder(
            table.read(spark, gold_dir), table.order(), table.csv_folder(gold_dir)
        )

    def run_pass(
        build_tables: Callable[[DataFrame, GoldOptions], dict[str, DataFrame]],
    ) -> None:
        tables = build_tables(trips, options)
        run_concurrently(
            spark, lambda name: publish(GOLD_TABLES[name], tables[name]), tables
        )

    silver_rows, *_ = run_actions_concurrently(
        spark,
        trips.count,
        lambda: run_pass(_build_summary_tables),
        lambda: run_pass(_build_map_tables),
    )
    report = GoldReport(silver_rows, list(GOLD_TABLES))
    log.info("Built %s: %s", gold_dir, report)
    return report
