"""Publish silver as a star schema: a trip fact table, a date dimension and three code dimensions.

Dimension keys are derived deterministically from natural keys, so building the fact table needs no
lookup join and keys are stable across runs.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import format_month
from farelake.schema import TOTAL_AMOUNT_COMPONENTS
from farelake.session import run_concurrently
from farelake.sources.layers import cluster_by_day, read_complete_silver, replace_table
from farelake.sources.scratch import checkpoint
from farelake.sources.tables import TABLE_SCHEMAS

log = logging.getLogger(__name__)

FACT_TABLE = "fact_trips"
CODE_DIMENSIONS = ("vendor_id", "ratecode_id", "payment_type")
DIMENSIONS = ("pickup_date", *CODE_DIMENSIONS)

# Key of the unknown member, used for null codes. It cannot collide with any 32-bit code.
NULL_CODE_KEY = 2**32

_AMOUNT_COLUMNS = (*TOTAL_AMOUNT_COMPONENTS, "total_amount")
_MEASURES = ("passenger_count", "trip_distance", "trip_duration_min", *_AMOUNT_COLUMNS)


@dataclass(frozen=True)
class StarReport:
    """Row counts for the fact table and each dimension table."""

    facts: int
    members: dict[str, int]


def build_star(
    spark: SparkSession,
    silver_dir: str,
    labels_path: str,
    star_dir: str,
    locale: str = "en",
) -> StarReport:
    """Publish silver as `fact_trips`, partitioned by month, and a `dim_<name>` table per dimension.

    `labels_path` is a Parquet table with columns `code_set`, `code`, `locale` and `label_text`.
    """
    labels = spark.read.schema(TABLE_SCHEMAS["code_labels"]).parquet(labels_path)
    return write_star(read_complete_silver(spark, silver_dir), labels, star_dir, locale)


def write_star(
    trips: DataFrame, labels: DataFrame, star_dir: str, locale: str = "en"
) -> StarReport:
    """Overwrite all five tables. Each `<name>_key` foreign key matches exactly one `member_key`.

    The date dimension covers whole months. Each code dimension contains the codes in use, the codes
    labeled in `locale`, and a member for null.
    """
    spark = trips.sparkSession
    foreign_keys = {
        f"{name}_key": _member_key(name, F.col(name)) for name in DIMENSIONS
    }
    facts = cluster_by_day(trips).withColumns(foreign_keys)
    facts = facts.select(*foreign_keys, "pickup_hour", *_MEASURES, "pickup_month")
    write_result = replace_table(facts, f"{star_dir}/{FACT_TABLE}", "pickup_month")

    totals = checkpoint(_aggregate_facts_by_member(spark, star_dir))
    tables = {"pickup_date": _build_date_dimension(spark, write_result.partitions)}
    tables |= {
        name: _build_code_dimension(name, totals, labels, locale)
        for name in CODE_DIMENSIONS
    }

    def write_dimension(name: str) -> int:
        tables[name].hint("rebalance").write.parquet(
            f"{star_dir}/dim_{name}", mode="overwrite"
        )
        return _read_dimension(spark, star_dir, name).count()

    member_counts = dict(
        zip(tables, run_concurrently(spark, write_dimension, tables), strict=True)
    )
    report = StarReport(write_result.rows, member_counts)
    log.info("Built %s: %s", star_dir, report)
    return report


def compute_member_totals(spark: SparkSession, star_dir: str) -> DataFrame:
    """Return the trip count and revenue for every dimension member, including unused members."""
    members = (
        _read_dimension(spark, star_dir, name).select(
            F.lit(name).alias("dimension_name"),
            F.col(name).cast("string").alias("member"),
            "member_key",
            "label",
        )
        for name in DIMENSIONS
    )
    members = reduce(DataFrame.union, members)
    join_keys = ["dimension_name", "member_key"]
    totals = members.join(
        _aggregate_facts_by_member(spark, star_dir), join_keys, "left"
    )
    metric_cols = ["trip_count", "total_revenue"]
    return totals.select(*members.columns, *metric_cols).fillna(0, metric_cols)


def _member_key(dimension: str, value: Column) -> Column:
    """Derive a dimension key: yyyyMMdd for a date, otherwise the code (`NULL_CODE_KEY` if null)."""
    if dimension == "pickup_date":
        return (F.year(value) * 10_000 + F.month(value) * 100 + F.day(value)).cast(
            "long"
        )
    return F.coalesce(value.cast("long"), F.lit(NULL_CODE_KEY))


def _build_date_dimension(spark: SparkSession, months: list[str]) -> DataFrame:
    first_days = F.explode(
        F.lit([f"{month}-01" for month in months]).cast("array<date>")
    )
    offsets = F.explode(F.sequence(F.lit(0), F.day(F.last_day("first_day")) - 1))
    day = F.date_add("first_day", "offset")
    return (
        spark.range(1)
        .withColumn("first_day", first_days)
        .withColumn("offset", offsets)
        .select(
            _member_key("pickup_date", day).alias("member_key"),
            day.alias("pickup_date"),
            F.year(day).alias("year"),
            F.month(day).alias("month"),
            F.dayofweek(day).alias("weekday"),
            format_month(day).alias("pickup_month"),
        )
    )


def _build_code_dimension(
    name: str, totals: DataFrame, labels: DataFrame, locale: str
) -> DataFrame:
    dim_labels = labels.filter(
        (F.col("code_set") == name) & (F.col("locale") == locale)
    )
    labeled = dim_labels.select(
        _member_key(name, F.col("code")).alias("member_key"), "label_text"
    )
    fact_keys = totals.filter(F.col("dimension_name") == name).select("member_key")
    keys = fact_keys.union(totals.sparkSession.range(NULL_CODE_KEY, NULL_CODE_KEY + 1))
    return (
        labeled.unionByName(keys, allowMissingColumns=True)
        .groupBy("member_key", F.col("member_key").try_cast("int").alias(name))
        .agg(F.min("label_text").alias("label"))
    )


def _read_dimension(spark: SparkSession, star_dir: str, name: str) -> DataFrame:
    data_type = "int" if name in CODE_DIMENSIONS else "date"
    schema = f"member_key long, {name} {data_type}, label string"
    return spark.read.schema(schema).parquet(f"{star_dir}/dim_{name}")


def _aggregate_facts_by_member(spark: SparkSession, star_dir: str) -> DataFrame:
    """Sum trips and revenue per member, pre-aggregating by all four keys to unpivot fewer rows."""
    keys = [f"{name}_key" for name in DIMENSIONS]
    schema = ", ".join([*(f"{key} long" for key in keys), "total_amount double"])
    return (
        spark.read.schema(schema)
        .parquet(f"{star_dir}/{FACT_TABLE}")
        .groupBy(*keys)
        .agg(F.count("*"), F.sum("total_amount"))
        .toDF(*DIMENSIONS, "trips", "revenue")
        .unpivot(["trips", "revenue"], list(DIMENSIONS), "dimension_name", "member_key")
        .groupBy("dimension_name", "member_key")
        .agg(
            F.sum("trips").alias("trip_count"), F.sum("revenue").alias("total_revenue")
        )
    )
