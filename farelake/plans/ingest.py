"""Stage 1: ingest delivered CSV files into the raw layer."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farelake.schema import RAW_SCHEMA
from farelake.session import run_actions_concurrently
from farelake.sources.landing import list_delivery_files_by_month, read_delivery
from farelake.sources.layers import count_by, ensure_table_complete, replace_partitions
from farelake.sources.reach import get_delivery_coverage
from farelake.sources.storage import base_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The overwritten months and the row count per source file."""

    months: list[str]
    rows_per_file: dict[str, int]


def ingest_delivery(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    months: Sequence[str] | None = None,
) -> IngestReport:
    """Load the landing directory into the raw layer, adding only lineage columns.

    Values stay strings, so schema drift cannot make the layer unreadable. Each month found in a
    file name is overwritten with all delivered files for that month, even if they have no rows;
    other partitions are unchanged. Each file is read once. With `months`, only those months' files
    are loaded. The pickup months they cover are recorded for downstream jobs.
    """
    files_by_month = list_delivery_files_by_month(spark, landing_dir)
    months = sorted(set(months or files_by_month))
    missing_months = [month for month in months if month not in files_by_month]
    if missing_months:
        raise FileNotFoundError(
            f"No file of {', '.join(missing_months)} in {landing_dir}"
        )
    paths = [file.path for month in months for file in files_by_month[month]]
    ensure_table_complete(spark, raw_dir)
    replace_partitions(
        read_delivery(spark, paths), raw_dir, "ref_month", even_if_empty=months
    )

    loaded = (
        spark.read.schema(RAW_SCHEMA)
        .parquet(raw_dir)
        .filter(F.col("ref_month").isin(months))
    )
    counts, _ = run_actions_concurrently(
        spark,
        lambda: count_by(loaded, "source_file"),
        lambda: get_delivery_coverage(spark, raw_dir),
    )
    report = IngestReport(
        months, {name: counts.get(name, 0) for name in map(base_name, paths)}
    )
    for name, row_count in report.rows_per_file.items():
        log.info("Loaded %d rows from %s", row_count, name)
    return report
