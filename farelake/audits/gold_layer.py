"""Audits of the tables published to the gold layer."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.csv_fields import split_fields
from farelake.functions.grid import PICKUP_CELL
from farelake.sources.gold_tables import GOLD_TABLES, GoldTable, missing_tables
from farelake.sources.layers import IncompleteTableError

# Keys that identify a row within a month. Each table has at most one of the group codes.
_GROUP_CODES = ("pickup_hour", "pickup_dayofweek", "payment_type")
_ROW_KEY = ("table_name", "pickup_month", "group_code", *PICKUP_CELL)


def published_counts(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Return monthly row counts for each gold table and its CSV export, with total trips.

    In a consistent layer both row counts match, and `trip_total` is the same across the five
    tables that count every trip.
    """
    dfs = []
    for name, table in GOLD_TABLES.items():
        sources = table.read(spark, gold_dir), table.read_csv(
            spark, table.csv_folder(gold_dir)
        )
        trips = (
            F.col("trip_count")
            if "trip_count" in table.columns
            else F.lit(None).cast("long")
        )
        dfs += [
            df.select(
                F.lit(name).alias("table_name"),
                "pickup_month",
                F.lit(is_csv).alias("is_csv"),
                trips.alias("trips"),
            )
            for df, is_csv in zip(sources, (False, True), strict=True)
        ]
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("table_name", "pickup_month")
        .agg(
            F.count_if(~F.col("is_csv")).alias("row_count"),
            F.count_if("is_csv").alias("csv_row_count"),
            F.sum(F.when(~F.col("is_csv"), F.col("trips"))).alias("trip_total"),
        )
    )


def read_exported_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the keys, trip count and `line_no` of each exported line, for checking sort order.

    `group_code` is the line's hour, weekday or payment type. Each file is numbered by a single
    task, just as it was written by one; its size is bounded by the calendar and the grid.
    """
    file_window = Window.partitionBy("file_name").orderBy("split", "position")
    lines = (
        spark.read.text(export_dir, pathGlobFilter="*.csv")
        .select(
            "_metadata.file_name",
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            split_fields("value").alias("fields"),
        )
        .withColumn("line_no", F.row_number().over(file_window) - 1)
        .withColumn("header", F.first("fields").over(file_window))
    )

    def parse_field(name: str, data_type: str) -> Column:
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return field.try_cast(data_type).alias(name)

    codes = (parse_field(name, "int") for name in _GROUP_CODES)
    return lines.filter("line_no > 0").select(
        "file_name",
        F.col("line_no").cast("long"),
        parse_field("pickup_month", "string"),
        F.coalesce(*codes).alias("group_code"),
        parse_field("pickup_lat_grid", "double"),
        parse_field("pickup_lon_grid", "double"),
        parse_field("trip_count", "long"),
    )


def read_stored_rows(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Read the keys and trip count of each row as physically stored in the Parquet files.

    No values are inferred from partition directories. `row_no` starts at 1 in each file.
    """

    def read_table(table: GoldTable) -> DataFrame:
        reader = spark.read.schema(table.schema)
        table_name, *key_cols = _row_key_columns(table)
        return reader.parquet(table.folder(gold_dir), recursiveFileLookup=True).select(
            table_name,
            F.substring_index("_metadata.file_path", f"/{table.name}/", -1).alias(
                "file_name"
            ),
            (F.col("_metadata.row_index") + 1).alias("row_no"),
            *key_cols,
            _column_or_null(table, ["trip_count"], "bigint").alias("trip_count"),
        )

    return reduce(DataFrame.union, map(read_table, GOLD_TABLES.values()))


def revised_figures(
    spark: SparkSession, old_gold_dir: str, new_gold_dir: str
) -> DataFrame:
    """Return each measure that differs between two gold versions, with its old and new value.

    A measure is any numeric non-key column, including ranks. Its row is marked `added`, `removed`
    or `changed`; the measures of a missing row are null. Neither folder is modified.
    """
    for folder in (old_gold_dir, new_gold_dir):
        if missing := missing_tables(spark, folder):
            raise IncompleteTableError(f"{folder} lacks {', '.join(missing)}")

    def read_measures(table: GoldTable, folder: str, is_new: bool) -> DataFrame:
        measures = (
            F.struct(
                F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")
            )
            for name, data_type in table.columns.items()
            if data_type != "string" and name not in (*_GROUP_CODES, *PICKUP_CELL)
        )
        version_flag = F.lit(is_new).alias("is_new")
        df = table.read(spark, folder)
        return df.select(
            *_row_key_columns(table), F.inline(F.array(*measures)), version_flag
        )

    measure_dfs = (
        read_measures(table, folder, is_new)
        for table in GOLD_TABLES.values()
        for folder, is_new in ((old_gold_dir, False), (new_gold_dir, True))
    )
    is_new = F.col("is_new")
    change = (
        F.when(F.every(is_new), "added")
        .when(F.every(~is_new), "removed")
        .otherwise("changed")
    )
    return (
        reduce(DataFrame.union, measure_dfs)
        .groupBy(*_ROW_KEY, "measure")
        .agg(
            F.max(F.when(~is_new, F.col("value"))).alias("old_value"),
            F.max(F.when(is_new, F.col("value"))).alias("new_value"),
            change.alias("change"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def _row_key_columns(table: GoldTable) -> list[Column]:
    group_code = _column_or_null(table, _GROUP_CODES, "int")
    cell_cols = (_column_or_null(table, [name], "double") for name in PICKUP_CELL)
    key_cols = F.lit(table.name), F.col("pickup_month"), group_code, *cell_cols
    return [column.alias(name) for column, name in zip(key_cols, _ROW_KEY, strict=True)]


def _column_or_null(table: GoldTable, names: Sequence[str], dtype: str) -> Column:
    return F.coalesce(
        *(name for name in names if name in table.columns), F.lit(None).cast(dtype)
    )
