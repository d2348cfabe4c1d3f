"""Quarantine rejected records so that suppliers can be asked to resend them."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.audits.deliveries import malformed_lines
from farelake.audits.raw_layer import rejected_rows
from farelake.operators.cleaning import DEFAULT_LIMITS, QualityLimits
from farelake.sources.landing import read_file_lines, read_file_list
from farelake.sources.layers import count_by, read_raw

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineReport:
    """Quarantined row counts per source file. Files with no rejected rows are omitted."""

    rows_per_file: dict[str, int]


def quarantine_landing(
    spark: SparkSession, landing_dir: str, quarantine_dir: str
) -> QuarantineReport:
    """Quarantine landing file lines that don't match the header, with line number and reason."""
    files = read_file_list(spark, landing_dir)
    lines = read_file_lines(spark, landing_dir)
    return _build_quarantine_report(
        quarantine_lines(files, lines, quarantine_dir), quarantine_dir
    )


def quarantine_raw(
    spark: SparkSession,
    raw_dir: str,
    quarantine_dir: str,
    month: str | None = None,
    limits: QualityLimits = DEFAULT_LIMITS,
) -> QuarantineReport:
    """Quarantine raw rows that fail a quality rule, optionally for one delivery month."""
    raw = read_raw(spark, raw_dir, month)
    return _build_quarantine_report(
        quarantine_trips(raw, quarantine_dir, limits), quarantine_dir
    )


def quarantine_lines(
    files: DataFrame, lines: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Write the lines that don't match their file's header and return the quarantine table."""
    return _write_and_reload(malformed_lines(files, lines), quarantine_dir)


def quarantine_trips(
    raw: DataFrame, quarantine_dir: str, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Write the raw rows that fail a quality rule and return the quarantine table."""
    return _write_and_reload(rejected_rows(raw, limits), quarantine_dir)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # Rejected rows are a small fraction of each input split, so rebalance to avoid small files.
    df.hint("rebalance").write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _build_quarantine_report(quarantined: DataFrame, path: str) -> QuarantineReport:
    report = QuarantineReport(count_by(quarantined, "source_file"))
    log.info("Set aside %d rows in %s", sum(report.rows_per_file.values()), path)
    return report
