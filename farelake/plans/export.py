"""Stage 4: export the gold layer to CSV files for the dashboard."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from farelake.session import run_concurrently
from farelake.sources.csv_files import write_csv_file
from farelake.sources.gold_tables import GOLD_TABLES, missing_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """The exported files and any missing gold tables."""

    files: list[str]
    missing_tables: list[str]


def export_gold(spark: SparkSession, gold_dir: str, export_dir: str) -> ExportReport:
    """Export each gold table as a single sorted `<table>.csv`, overwriting the previous export.

    A missing table is skipped with a warning, so the rest of the dashboard stays current.
    """
    missing = missing_tables(spark, gold_dir)
    for name in missing:
        log.warning("Skipping %s: there is no such table in %s", name, gold_dir)

    def export_table(name: str) -> str:
        table = GOLD_TABLES[name]
        return write_csv_file(
            table.read(spark, gold_dir), table.order(), export_dir, f"{name}.csv"
        )

    files = run_concurrently(
        spark, export_table, [name for name in GOLD_TABLES if name not in missing]
    )
    log.info("Exported %d tables to %s", len(files), export_dir)
    return ExportReport(files, missing)
