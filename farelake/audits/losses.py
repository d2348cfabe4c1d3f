"""Account for rows and revenue dropped between the raw layer and the revenue report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import sum_if
from farelake.functions.times import format_month
from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    QualityLimits,
    failed_rules,
    filter_without_pushdown,
    is_valid,
    parse_raw_rows,
)
from farelake.operators.copies import FIRST_DELIVERED_ORDER
from farelake.schema import PICKUP_TIME, TRIP_KEY

# Silver's deduplication order. The same file may have been loaded more than once.
_LOAD_ORDER = (*FIRST_DELIVERED_ORDER, "ingestion_timestamp")


def row_outcomes_by_file(
    raw: DataFrame, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count each file's rows by outcome, to distinguish faulty deliveries from redundant ones.

    A row is invalid, resent (duplicates a trip from an earlier file), repeated (duplicates a trip
    in the same load) or kept. The four counts sum to `rows_read`. Duplicates are counted per load
    before the shuffle, so the window receives one row per trip and load.
    """
    valid = F.col("valid")
    is_first = F.col("load_no") == 1
    key_if_valid = [F.when(valid, F.col(name)).alias(name) for name in TRIP_KEY]
    load_window = Window.partitionBy("valid", *TRIP_KEY).orderBy(*_LOAD_ORDER)
    loads = (
        parse_raw_rows(raw)
        .withColumn("valid", is_valid(limits))
        .groupBy("valid", *key_if_valid, *_LOAD_ORDER)
        .agg(F.count("*").alias("copies"))
        .withColumn("load_no", F.row_number().over(load_window))
    )
    kept_count = F.count_if(valid & is_first)
    return loads.groupBy("source_file").agg(
        F.sum("copies").alias("rows_read"),
        sum_if(~valid, "copies").alias("rows_invalid"),
        sum_if(valid & ~is_first, "copies").alias("rows_resent"),
        (sum_if(valid & is_first, "copies") - kept_count).alias("rows_repeated"),
        kept_count.alias("rows_kept"),
        (kept_count / F.sum("copies")).alias("kept_share"),
    )


def rule_overlap(raw: DataFrame, limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Aggregate rejected rows and their stated revenue by delivery month and set of failed rules.

    Rows that fail exactly one rule could be recovered by relaxing that rule.
    """
    checked = parse_raw_rows(raw).select(
        "ref_month", "total_amount", failed_rules(limits)
    )
    return (
        filter_without_pushdown(checked, F.col("failed_rules") != "")
        .groupBy("ref_month", "failed_rules")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("total_amount").alias("stated_revenue"),
        )
    )


def net_revenue(raw: DataFrame, limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return revenue per pickup month, before and after excluding refunded trips.

    Cleaning drops a refund for its negative total but keeps the charge, so the gold layer shows
    `gross_revenue`. A trip is refunded if any raw row has the same key with the total negated.
    """
    total = F.col("total_amount")
    is_refunded = F.col("is_refunded")
    key_without_amount = [name for name in TRIP_KEY if name != "total_amount"]
    trips = (
        parse_raw_rows(raw)
        .withColumn("valid", is_valid(limits))
        .groupBy(*key_without_amount, F.abs(total).alias("charged"))
        .agg(
            F.bool_or("valid").alias("is_trip"),
            F.bool_or(total < 0).alias("is_refunded"),
        )
        .filter("is_trip")
    )
    return trips.groupBy(format_month(PICKUP_TIME).alias("pickup_month")).agg(
        F.count("*").alias("trip_count"),
        F.count_if(is_refunded).alias("refunded_trips"),
        F.sum("charged").alias("gross_revenue"),
        sum_if(is_refunded, "charged").alias("refunded_revenue"),
        sum_if(~is_refunded, "charged").alias("net_revenue"),
    )
