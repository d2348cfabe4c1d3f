"""Restate selected monthly partitions of silver from raw, leaving the others unchanged."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import format_month
from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    QualityLimits,
    clean_trips,
    raw_pickup_time,
)
from farelake.operators.declared import DeclaredColumns, parse_declared_columns
from farelake.plans.silver import clean_trips_by_day
from farelake.session import run_actions_concurrently
from farelake.sources.layers import (
    cluster_by_day,
    ensure_table_complete,
    read_raw,
    read_raw_months,
    replace_table,
    rewrite_partitions,
)
from farelake.sources.reach import get_delivery_coverage, compute_month_coverage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RestateReport:
    """Restated months, their trip count, and the count of out-of-range trips written separately."""

    months: list[str]
    trips_restated: int
    stray_trips: int


class Deliveries:
    """Raw layer access by pickup month, skipping deliveries that have no matching rows."""

    def __init__(
        self, spark: SparkSession, raw_dir: str, declared: DeclaredColumns = ()
    ):
        self._spark = spark
        self._raw_dir = raw_dir
        self._declared = declared
        self._partitions = get_delivery_coverage(spark, raw_dir)
        self.reach = self._partitions or compute_month_coverage(
            read_raw(spark, raw_dir)
        )

    def picked_up_in(
        self, months: Iterable[str], ref_months: Iterable[str]
    ) -> DataFrame:
        """Read rows picked up in `months` from the relevant delivery months in `ref_months`."""
        months = set(months)
        source_months = [
            name for name in ref_months if months.intersection(self.reach.get(name, ()))
        ]
        if self._partitions:
            raw = read_raw_months(self._spark, self._raw_dir, source_months)
        else:
            raw = read_raw(self._spark, self._raw_dir).filter(
                F.col("ref_month").isin(source_months)
            )
        filtered = raw.filter(format_month(raw_pickup_time()).isin(sorted(months)))
        return parse_declared_columns(filtered, self._declared)

    def restate(
        self, months: Sequence[str], silver_dir: str, limits: QualityLimits
    ) -> int:
        """Rebuild the given silver months from all deliveries and return the written row count."""
        row_count = sum(
            counts.get(month, 0) for counts in self.reach.values() for month in months
        )
        trips = clean_trips_by_day(
            self.picked_up_in(months, self.reach), row_count, limits
        )
        return rewrite_partitions(
            trips, silver_dir, "pickup_month", even_if_empty=months
        ).rows


def restate_months(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    stray_dir: str,
    months: Sequence[str] | None = None,
    limits: QualityLimits = DEFAULT_LIMITS,
    declared: DeclaredColumns = (),
) -> RestateReport:
    """Rebuild the silver partitions for `months` (default: all delivered months) from raw.

    Only deliveries with rows for these months are read. Because of late-arriving rows and incorrect
    clocks, the deliveries for `months` also contain a few pickups in months that were never
    delivered. Writing those would overwrite an entire existing partition with a handful of trips,
    so they go to `stray_dir` instead.
    """
    ensure_table_complete(spark, silver_dir)
    deliveries = Deliveries(spark, raw_dir, declared)
    months = sorted(set(deliveries.reach if months is None else months))
    undelivered = (
        set().union(*deliveries.reach.values()).difference(deliveries.reach, months)
    )
    out_of_range = cluster_by_day(
        clean_trips(deliveries.picked_up_in(undelivered, months), limits)
    )
    restated_count, out_of_range_count = run_actions_concurrently(
        spark,
        lambda: deliveries.restate(months, silver_dir, limits),
        lambda: replace_table(out_of_range, stray_dir, "pickup_month").rows,
    )
    report = RestateReport(months, restated_count, out_of_range_count)
    log.info("Restated %s: %s", silver_dir, report)
    return report
