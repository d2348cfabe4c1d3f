"""Read the input tables for reports.

A tables directory contains one `<table>.parquet` per table. A lake root works too: its `landing`,
`raw` and `silver` directories serve as fallbacks for the corresponding tables.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from farelake.functions.file_names import delivery_month
from farelake.functions.times import format_month
from farelake.schema import (
    LINEAGE_TYPES,
    PICKUP_TIME,
    RAW_SCHEMA,
    SOURCE_TYPES,
    build_schema,
)
from farelake.sources.landing import read_file_lines, read_file_list
from farelake.sources.layers import read_numbered_silver, read_raw
from farelake.sources.storage import Storage, escape_glob_path

_ID, _TEXT = LongType(), StringType()
_VERTICES_TYPE = ArrayType(build_schema({"lon": DoubleType(), "lat": DoubleType()}))

TABLE_SCHEMAS = {
    "trip_files": build_schema({"file_id": _ID, "file_name": _TEXT, "header": _TEXT}),
    "trip_file_lines": build_schema(
        {"file_id": _ID, "line_no": _ID, "line_text": _TEXT}
    ),
    "raw_trips": RAW_SCHEMA,
    "stored_trips": build_schema({"trip_id": _ID} | SOURCE_TYPES | LINEAGE_TYPES),
    "city_zones": build_schema(
        {
            "zone_id": _ID,
            "zone_name": _TEXT,
            "district": _TEXT,
            "boundary": _VERTICES_TYPE,
        }
    ),
    "code_labels": build_schema(
        {"code_set": _TEXT, "code": IntegerType(), "locale": _TEXT, "label_text": _TEXT}
    ),
}


class SomeMonths(NamedTuple):
    """A tables directory filtered to trips picked up and files delivered in `months`."""

    folder: str
    months: Sequence[str]


TableSource = str | SomeMonths


class _LakeFallback(NamedTuple):
    folder: str
    read: Callable[[SparkSession, str], DataFrame]


_LAKE_FALLBACKS = {
    "trip_files": _LakeFallback("landing", read_file_list),
    "trip_file_lines": _LakeFallback("landing", read_file_lines),
    "raw_trips": _LakeFallback("raw", read_raw),
    "stored_trips": _LakeFallback("silver", read_numbered_silver),
}


def read_table(spark: SparkSession, source: TableSource, name: str) -> DataFrame:
    """Read a table from its Parquet file, falling back to the corresponding lake directory."""
    if isinstance(source, SomeMonths):
        return _filter_by_months(
            read_table(spark, source.folder, name), name, source.months
        )
    layer_dir = _find_lake_dir(spark, source, name)
    if layer_dir:
        return _LAKE_FALLBACKS[name].read(spark, layer_dir)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def _filter_by_months(df: DataFrame, name: str, months: Sequence[str]) -> DataFrame:
    """Filter a table to `months`, with partition pruning on a lake's raw and silver layers."""
    is_partitioned = "pickup_month" in df.columns
    month_exprs = {
        "trip_files": delivery_month("file_name"),
        "raw_trips": F.col("ref_month"),
        "stored_trips": (
            F.col("pickup_month") if is_partitioned else format_month(PICKUP_TIME)
        ),
    }
    return (
        df.filter(month_exprs[name].isin(list(months))) if name in month_exprs else df
    )


def get_stream_source_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Return the path for reading a table as a streaming file source."""
    # Streaming file sources reject a single file path but accept a glob matching only that file.
    table_glob = f"{escape_glob_path(tables_dir)}/{{{name}.parquet}}"
    return _find_lake_dir(spark, tables_dir, name) or table_glob


def _find_lake_dir(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    storage = Storage(spark)
    if name not in _LAKE_FALLBACKS or storage.exists(f"{tables_dir}/{name}.parquet"):
        return None
    layer_dir = f"{tables_dir}/{_LAKE_FALLBACKS[name].folder}"
    return layer_dir if storage.exists(layer_dir) else None
