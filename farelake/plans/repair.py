"""Repair rejected rows without a redelivery when the fix can be inferred from the row itself."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farelake.operators.cleaning import DEFAULT_LIMITS, QualityLimits
from farelake.operators.repairs import repair_rejected_rows
from farelake.schema import HEADER_ALIASES, SOURCE_TYPES
from farelake.sources.layers import count_by, read_raw, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairReport:
    """Repaired row counts, grouped by the columns that were corrected."""

    rows_per_repair: dict[str, int]


def repair_raw(
    spark: SparkSession,
    raw_dir: str,
    repaired_dir: str,
    month: str | None = None,
    limits: QualityLimits = DEFAULT_LIMITS,
) -> RepairReport:
    """Write repaired copies of the rejected rows that have an unambiguous correction.

    The raw layer is not modified. `repaired_dir` uses the raw layer's layout, so a refresh,
    backfill or merge can load its trips into silver, where `repaired_columns` identifies them.
    """
    repaired = repair_rejected_rows(read_raw(spark, raw_dir, month), limits)
    as_strings = repaired.withColumns(
        {name: F.col(name).cast("string") for name in SOURCE_TYPES}
    )
    as_raw = as_strings.withColumnsRenamed(HEADER_ALIASES)
    replace_table(as_raw.hint("rebalance", "ref_month"), repaired_dir, "ref_month")

    written = spark.read.schema(as_raw.schema).parquet(repaired_dir)
    report = RepairReport(count_by(written, "repaired_columns"))
    log.info("Wrote %s: %s", repaired_dir, report)
    return report
