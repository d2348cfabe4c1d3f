"""Raw layer audits covering the effects of cleaning and the data issues it would mask."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import all_of, any_of, fingerprint, sum_if
from farelake.functions.csv_fields import is_blank
from farelake.functions.parsing import finite_or_null, parse_number, parse_time
from farelake.functions.times import month_index, format_month
from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    QualityLimits,
    failed_rules,
    filter_without_pushdown,
    is_valid,
    quality_rules,
    parse_raw_rows,
    get_valid_rows,
)
from farelake.schema import (
    DROPOFF_TIME,
    NUMERIC_COLUMNS,
    PICKUP_TIME,
    TRIP_DETAIL_COLUMNS,
    TRIP_KEY,
    raw_name,
)

ALERT_THRESHOLD = 0.08


def quality_report(raw: DataFrame, limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return a one-row summary of rows read, kept and discarded, with failure counts per rule.

    A row counts under every rule it fails. All metrics take one pass and one shuffle of the trip
    keys: valid rows are grouped by key, and invalid rows only by the rules they fail.
    """
    failures = {f"fail_{name}": ~rule for name, rule in quality_rules(limits).items()}
    groups = (
        parse_raw_rows(raw)
        .withColumns(failures)
        .withColumn("valid", ~any_of(map(F.col, failures)))
        .groupBy(
            "valid",
            *failures,
            *(F.when(F.col("valid"), F.col(name)) for name in TRIP_KEY),
        )
        .agg(F.count("*").alias("copies"))
    )
    totals = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
        sum_if(F.col("valid"), "copies").alias("rows_valid"),
        F.count_if("valid").alias("rows_kept"),
        *(sum_if(F.col(name), "copies").alias(name) for name in failures),
    )
    discarded_count = F.col("rows_read") - F.col("rows_kept")
    return totals.select(
        "rows_read",
        "rows_valid",
        "rows_kept",
        discarded_count.alias("rows_discarded"),
        F.try_divide(discarded_count, "rows_read").alias("discard_ratio"),
        *failures,
    )


def rejected_rows(raw: DataFrame, limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return the unparsed rows that fail a quality rule, with the rule names in `failed_rules`."""
    parsed = parse_raw_rows(raw.withColumn("_received", F.struct("*")))
    checked = parsed.select("_received.*", failed_rules(limits))
    return filter_without_pushdown(checked, F.col("failed_rules") != "")


def invalid_share_per_file(
    raw: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    limits: QualityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each file's invalid row ratio, with an alert flag if it exceeds `threshold`."""
    ratio = F.col("invalid_count") / F.col("row_count")
    return (
        parse_raw_rows(raw)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_valid(limits)).alias("invalid_count"),
        )
        .withColumns({"invalid_ratio": ratio, "is_alert": ratio > threshold})
    )


def duplicate_groups(
    raw: DataFrame, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return trip keys with multiple valid rows, flagging conflicts in non-key numeric columns.

    Duplicates conflict if the min and max fingerprints of those columns differ. This keeps the
    shuffled rows narrow and needs only a fixed-size aggregation buffer.
    """
    return (
        get_valid_rows(raw, limits)
        .withColumn("details", fingerprint(*TRIP_DETAIL_COLUMNS))
        .groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("copy_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
            (F.min("details") != F.max("details")).alias("has_conflict"),
        )
        .filter("copy_count > 1")
    )


def pickup_month_offsets(raw: DataFrame) -> DataFrame:
    """Count each file's rows by pickup month, with the offset from the month in the file name."""
    counts = (
        raw.select(
            "source_file", "ref_month", parse_time(F.col(PICKUP_TIME)).alias("pickup")
        )
        .groupBy(
            "source_file", "ref_month", format_month("pickup").alias("pickup_month")
        )
        .agg(F.count("*").alias("row_count"))
    )
    file_row_count = F.sum("row_count").over(Window.partitionBy("source_file"))
    return counts.withColumns(
        {
            "file_share": F.col("row_count") / file_row_count,
            "month_offset": month_index("pickup_month") - month_index("ref_month"),
        }
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each numeric column by month: missing, unparseable and distinct counts, and range."""
    columns = [raw_name(name) for name in NUMERIC_COLUMNS]
    value_counts = (
        raw.unpivot("ref_month", columns, "column_name", "text")
        .withColumn("number", parse_number(F.col("text")))
        .groupBy(
            "ref_month",
            "column_name",
            (F.isnull("text") | is_blank("text")).alias("is_missing"),
            finite_or_null(F.col("number")).alias("value"),
        )
        .agg(F.count("*").alias("copies"))
    )
    is_unparseable = ~F.col("is_missing") & F.isnull("value")
    return value_counts.groupBy("ref_month", "column_name").agg(
        F.sum("copies").alias("row_count"),
        sum_if(F.col("is_missing"), "copies").alias("missing_count"),
        sum_if(is_unparseable, "copies").alias("unreadable_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def match_refunds(raw: DataFrame) -> DataFrame:
    """Return each distinct refund (a row with a negative total) and its matching charge count.

    Cleaning drops the refund but keeps the charge, so matched refunds indicate overstated revenue.
    Grouping by the absolute total counts refunds and charges together, without a self-join.
    """
    total = F.col("total_amount")
    key_without_amount = [name for name in TRIP_KEY if name != "total_amount"]
    has_timestamps = all_of(F.isnotnull(name) for name in (PICKUP_TIME, DROPOFF_TIME))
    return (
        filter_without_pushdown(parse_raw_rows(raw), has_timestamps)
        .groupBy(*key_without_amount, (-F.abs(total)).alias("total_amount"))
        .agg(
            F.count_if(total < 0).alias("refund_rows"),
            F.count_if(total > 0).alias("charge_rows"),
        )
        .filter("refund_rows > 0")
        .withColumn("is_matched", F.col("charge_rows") > 0)
    )


def reconcile_layers(
    raw: DataFrame, trips: DataFrame, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count, by pickup month, the trips found only in raw, only in silver or in both.

    A trip in both is `conflicting` if none of its valid raw rows matches the silver values. The
    layers are unioned and grouped rather than joined, so duplicates collapse before the shuffle.
    """
    columns = [*TRIP_KEY, fingerprint(*TRIP_DETAIL_COLUMNS).alias("details")]
    combined = get_valid_rows(raw, limits).select(*columns, F.lit(True).alias("is_raw"))
    combined = combined.unionByName(
        trips.select(*columns, F.lit(False).alias("is_raw"))
    )
    in_raw = F.col("in_raw")
    in_silver = F.col("in_stored")
    key_status = (
        combined.groupBy(*TRIP_KEY, "details")
        .agg(
            F.bool_or("is_raw").alias("in_raw"),
            F.bool_or(~F.col("is_raw")).alias("in_stored"),
        )
        .groupBy(*TRIP_KEY)
        .agg(
            F.bool_or(in_raw & in_silver).alias("agrees"),
            F.bool_or(in_raw).alias("in_raw"),
            F.bool_or(in_silver).alias("in_stored"),
        )
    )
    return key_status.groupBy(format_month(PICKUP_TIME).alias("pickup_month")).agg(
        F.count_if(~in_silver).alias("only_raw"),
        F.count_if(~in_raw).alias("only_stored"),
        F.count_if(in_raw & in_silver).alias("in_both"),
        F.count_if(in_raw & in_silver & ~F.col("agrees")).alias("conflicting"),
    )
