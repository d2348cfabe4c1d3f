"""Pre-ingestion checks for delivered files.

The checks take the landing folder as two tables: `files` (file_id, file_name, header) and `lines`
(file_id, line_no, line_text), which holds the lines after the header.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.csv_fields import is_blank, split_fields, unquote
from farelake.functions.file_names import delivery_month, is_delivery
from farelake.functions.parsing import parse_number
from farelake.operators.joins import Lookup
from farelake.schema import REQUIRED_COLUMNS, raw_name

# One bit flag per field type, so the types seen in a column can be combined with `bit_or`.
_INTEGER, _DECIMAL, _TIMESTAMP, _TEXT = 1, 2, 4, 8

_FULL_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
)


def rows_per_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report whether each file will be loaded and, if so, its delivery month and row count."""
    counts = lines.filter(~is_blank("line_text")).groupBy("file_id").count()
    is_loaded = is_delivery("file_name")
    return files.join(counts, "file_id", "left").select(
        F.col("file_name").alias("source_file"),
        is_loaded.alias("is_loaded"),
        F.when(is_loaded, delivery_month("file_name")).alias("ref_month"),
        F.when(is_loaded, F.coalesce("count", F.lit(0))).alias("row_count"),
    )


def malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines that repeat their file's header or have the wrong field count, with a reason."""
    headers = _filter_loaded_files(files).withColumn(
        "expected_count", F.size(split_fields("header"))
    )
    lines_with_counts = lines.filter(~is_blank("line_text")).withColumn(
        "field_count", F.size(split_fields("line_text"))
    )
    reason = (
        F.when(F.col("line_text") == F.col("header"), "repeated_header")
        .when(F.col("field_count") < F.col("expected_count"), "too_few_fields")
        .when(F.col("field_count") > F.col("expected_count"), "too_many_fields")
    )
    return (
        Lookup(headers)
        .attach(lines_with_counts, ["file_id"])
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .select(
            "source_file",
            "line_no",
            "line_text",
            "field_count",
            "expected_count",
            "reason",
        )
    )


def schema_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report the header name, position and inferred type of each loaded file's columns.

    Missing required columns are also listed. `type_drifts` flags columns whose inferred type
    differs between files.
    """
    required = [raw_name(name) for name in REQUIRED_COLUMNS]
    loaded = _filter_loaded_files(files)
    join_keys = ["file_id", "source_file", "column_name"]
    actual = (
        _explode_fields(loaded, "header")
        .withColumn("column_name", F.lower("field"))
        .groupBy(*join_keys)
        .agg(
            F.min_by("field", "column_position").alias("header_name"),
            F.min("column_position").alias("column_position"),
        )
    )
    expected = loaded.withColumn("column_name", F.explode(F.lit(required))).select(
        *join_keys
    )
    inferred_types = (
        _explode_fields(lines, "line_text")
        .groupBy("file_id", "column_position")
        .agg(
            _type_name(F.bit_or(_infer_type_flag(F.trim("field")))).alias(
                "inferred_type"
            )
        )
    )
    window = Window.partitionBy("column_name")
    has_drift = F.min("inferred_type").over(window) != F.max("inferred_type").over(
        window
    )
    return (
        actual.join(expected, join_keys, "full")
        .join(inferred_types, ["file_id", "column_position"], "left")
        .select(
            "source_file",
            "column_name",
            "header_name",
            "column_position",
            F.col("column_name").isin(required).alias("is_required"),
            "inferred_type",
            has_drift.eqNullSafe(True).alias("type_drifts"),
        )
    )


def _filter_loaded_files(files: DataFrame) -> DataFrame:
    return files.filter(is_delivery("file_name")).withColumnRenamed(
        "file_name", "source_file"
    )


def _explode_fields(df: DataFrame, column: str) -> DataFrame:
    exploded = df.select(
        "*", F.posexplode(split_fields(column)).alias("column_position", "field")
    )
    return exploded.withColumns(
        {
            "column_position": F.col("column_position") + 1,
            "field": unquote(F.col("field")),
        }
    )


def _infer_type_flag(field: Column) -> Column:
    is_timestamp = field.rlike(_FULL_TIMESTAMP) & F.isnotnull(
        field.try_cast("timestamp_ntz")
    )
    return (
        F.when(field == "", 0)
        .when(field.rlike(r"^[+-]?[0-9]++\z"), _INTEGER)
        .when(F.isnotnull(parse_number(field)) | (field == "NaN"), _DECIMAL)
        .when(is_timestamp, _TIMESTAMP)
        .otherwise(_TEXT)
    )


def _type_name(type_flags: Column) -> Column:
    return (
        F.when(type_flags == _INTEGER, "integer")
        .when(type_flags.isin(_DECIMAL, _INTEGER | _DECIMAL), "double")
        .when(type_flags == _TIMESTAMP, "timestamp")
        .when(type_flags != 0, "string")
    )
