"""Exact ranks and quantiles within groups of any size.

A window over a group, like Spark's exact `percentile`, puts the whole group into one task. Here
each group is split into range buckets instead. The first pass counts the rows per bucket to get
each bucket's offset. The second shuffles only the required buckets and sorts them independently.
A bucket with too many distinct values for one task is split again.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import any_of
from farelake.operators.joins import Lookup, null_safe_join
from farelake.sources.scratch import checkpoint

VALUES_PER_TASK = 500_000

_BUCKETS_PER_DOUBLING = 128
_LEAST_DOUBLE_EXPONENT = -1075
_HASH_BUCKET_BITS = 14
_PARTS_PER_BUCKET = 1024


def _build_bucket_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count, row offset and group size for each `_bucket` of each group."""
    group_window = Window.partitionBy(*keys)
    running_count = F.sum("_bucket_rows").over(group_window.orderBy("_bucket"))
    return (
        df.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_bucket_rows"))
        .withColumns(
            {
                "_rows_before": running_count - F.col("_bucket_rows"),
                "group_rows": F.sum("_bucket_rows").over(group_window),
            }
        )
    )


def _magnitude_bucket(value: Column) -> Column:
    """Map a value to an order-preserving logarithmic bucket, about 0.5% wide at any scale."""
    exponent = F.log2(F.abs(value)) - _LEAST_DOUBLE_EXPONENT
    return F.coalesce(
        F.floor(F.signum(value) * exponent * _BUCKETS_PER_DOUBLING), F.lit(0)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per group with `group_rows` and a column for each named quantile of `value`.

    Quantile p lies at zero-based position p * (n - 1) of the n sorted values. Between two values
    it is interpolated linearly, or takes the higher one if `interpolate` is false. Nulls are
    ignored. Equal values are counted before the shuffle, so a frequent value does not cause skew.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.filter(F.isnotnull(value)).withColumn(
        "_bucket", _magnitude_bucket(F.col(value))
    )
    positions = {name: (F.col("group_rows") - 1) * p for name, p in quantiles.items()}

    start = F.col("_rows_before")
    size = F.col("_bucket_rows")
    has_quantile = any_of(
        (pos > start - 1) & (pos < start + size) for pos in positions.values()
    )
    targets = Lookup(_build_bucket_histogram(bucketed, keys).filter(has_quantile))
    frequency = F.count("*").alias("_copies")
    value_counts = (
        targets.narrow(bucketed, bucket_keys)
        .groupBy(*bucket_keys, value)
        .agg(frequency)
    )
    value_counts = null_safe_join(value_counts, targets.table, bucket_keys)
    if not targets.table.filter(size > values_per_task).isEmpty():
        value_counts = _split_full_buckets(
            value_counts, keys, value, has_quantile, values_per_task
        )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(value)
    ranked = value_counts.withColumn(
        "_rows_through", start + F.sum("_copies").over(bucket_window)
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_rows_through") > position, F.col(value)))

    def compute_quantile(position: Column) -> Column:
        low = get_value_at(F.floor(position))
        high = get_value_at(F.ceil(position))
        return (
            low + (high - low) * (position - F.floor(position)) if interpolate else high
        )

    return ranked.groupBy(*keys, "group_rows").agg(
        *(
            compute_quantile(position).alias(name)
            for name, position in positions.items()
        )
    )


def _split_full_buckets(
    tallies: DataFrame, keys: Sequence[str], value: str, is_wanted: Column, limit: int
) -> DataFrame:
    """Split buckets into equal-width sub-buckets until none exceeds `limit` distinct values.

    Only sub-buckets matching `is_wanted` are kept.
    """
    bucket_keys = [*keys, "_bucket"]
    sub_keys = [*keys, "_bucket", "_part"]
    num_distinct = F.count("*").alias("key_rows")
    num_rows = F.sum("_copies").alias("_bucket_rows")
    bounds = F.min(value).alias("_least"), F.max(value).alias("_most")
    scaled_value = F.try_divide(
        F.col(value) - F.col("_least"), F.col("_most") - F.col("_least")
    )
    end_offset = F.sum("_bucket_rows").over(
        Window.partitionBy(*bucket_keys).orderBy("_part")
    )
    while True:
        tallies = checkpoint(tallies)
        bucket_stats = Lookup(tallies.groupBy(*bucket_keys).agg(num_distinct, *bounds))
        if bucket_stats.table.filter(F.col("key_rows") > limit).isEmpty():
            return tallies
        split_df = bucket_stats.match(tallies, bucket_keys, value)
        split_df = split_df.withColumn(
            "_part", F.floor(scaled_value * _PARTS_PER_BUCKET)
        )
        sub_buckets = Lookup(
            split_df.groupBy(*sub_keys, "_rows_before", "group_rows")
            .agg(num_distinct, num_rows)
            .withColumn(
                "_rows_before",
                F.col("_rows_before") + end_offset - F.col("_bucket_rows"),
            )
            .filter(is_wanted)
        )
        matched = sub_buckets.match(
            split_df.select(*sub_keys, value, "_copies"), sub_keys, value
        )
        tallies = matched.withColumn("_bucket", F.col("_rows_before")).drop(
            "_part", "key_rows"
        )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], row_id: str, sample_size: Column, seed: int
) -> DataFrame:
    """Sample each group without replacement, adding a one-based `draw_no` and `group_rows`.

    `sample_size` may refer to `group_rows`. The rows with the lowest hashes of `row_id` are
    selected, so the sample depends on the seed but not on input order or partitioning.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), row_id)).withColumn(
        "_bucket", F.shiftright("_lot", 64 - _HASH_BUCKET_BITS)
    )
    bucket_keys = [*keys, "_bucket"]
    targets = Lookup(
        _build_bucket_histogram(hashed, keys).filter(
            F.col("_rows_before") < sample_size
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("_lot", row_id)
    return (
        null_safe_join(targets.narrow(hashed, bucket_keys), targets.table, bucket_keys)
        .withColumn(
            "draw_no", F.col("_rows_before") + F.row_number().over(bucket_window)
        )
        .filter(F.col("draw_no") <= sample_size)
        .select(*df.columns, "draw_no", "group_rows")
    )
