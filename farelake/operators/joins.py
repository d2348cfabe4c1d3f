"""Broadcast and salted joins that handle data skew from hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import all_of, quoted
from farelake.sources.scratch import checkpoint, measured_checkpoint

BROADCAST_SETTING = "spark.farelake.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_HOT_KEYS = 10_000
ROWS_PER_SPLIT = 100_000

# Splitting a key beyond the cluster's parallelism would only replicate the other side more.
_MAX_SPLITS = 50_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)))


class Lookup:
    """A lookup table with one row per key, for joining to a much larger DataFrame.

    `table` is checkpointed and measured once. If it fits in `max_broadcast_bytes` (by default the
    session's `BROADCAST_SETTING`), it is broadcast to avoid shuffling the large side. Otherwise
    both sides are shuffled and hot keys are salted.
    """

    def __init__(self, table: DataFrame, max_broadcast_bytes: int | None = None):
        if max_broadcast_bytes is None:
            max_broadcast_bytes = get_broadcast_limit(table.sparkSession)
        row_bytes = F.octet_length(F.to_json(F.struct(*map(quoted, table.columns))))
        self.table, metrics = measured_checkpoint(table, bytes=F.sum(row_bytes))
        self.is_empty = metrics.bytes is None
        self._is_small = (metrics.bytes or 0) <= max_broadcast_bytes

    def narrow(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter `df` before a shuffle with a null-safe semi join on the table's keys.

        If the table is too large to broadcast, this would save nothing, so `df` is returned as is.
        """
        if not self._is_small:
            return df
        return null_safe_join(
            df, F.broadcast(self.table.select(*keys)), keys, "left_semi"
        )

    def match(self, df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
        """Perform a null-safe inner join. The table's `key_rows` must hold each key's row count."""
        if self._is_small:
            return null_safe_join(df, F.broadcast(self.table), keys)
        return salted_join(df, self.table, keys, self.table, row_id)

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column_mapping: Mapping[str, str] | None = None,
        rows_per_split: int = ROWS_PER_SPLIT,
    ) -> DataFrame:
        """Left-join the table to `df`. If given, `column_mapping` selects and renames its columns.

        If the table is too large to broadcast, hot keys are detected by sampling `df`. Only their
        lookup rows are replicated, once for every `rows_per_split` rows.
        """
        table = self.table
        if column_mapping:
            table = table.select(*column_mapping).toDF(*column_mapping.values())
        if self._is_small:
            return df.join(F.broadcast(table), list(keys), "left")
        key_sizes = find_hot_keys(df.select(*keys), keys, rows_per_split)
        salted, replicated = _add_salt(
            df, table, keys, key_sizes, F.spark_partition_id(), rows_per_split
        )
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], "left").drop(
            "_salt"
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return the keys whose row count (`key_rows`), estimated by sampling, is at least `min_rows`.

    Intended for partitioning decisions. The result is checkpointed so that all consumers see the
    same estimates.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    estimated_rows = (F.count("*") / fraction).alias("key_rows")
    key_sizes = df.sample(fraction, seed=0).groupBy(*keys).agg(estimated_rows)
    return checkpoint(key_sizes.filter(F.col("key_rows") >= min_rows))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_sizes: DataFrame,
    row_id: str,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Perform a null-safe inner join, salting the hot keys of `left` to spread them across tasks.

    `key_sizes` holds the join keys and their row counts in `key_rows`. Rows with a hot key are
    salted by a hash of `row_id`, and only the matching rows of `right` are replicated. To bound
    the broadcast size, only the `MAX_HOT_KEYS` largest keys are salted; any remaining hot key is
    joined as usual and holds less than 1 / `MAX_HOT_KEYS` of the rows.
    """
    salted, replicated = _add_salt(
        left, right, keys, key_sizes, F.xxhash64(row_id), rows_per_split
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def _add_salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_sizes: DataFrame,
    salt_source: Column,
    rows_per_split: int,
) -> tuple[DataFrame, DataFrame]:
    """Add one `_salt` to each `left` row, and replicate `right` rows for each salt of their key."""
    splits_needed = F.least(
        F.ceil(F.col("key_rows") / rows_per_split), F.lit(_MAX_SPLITS)
    )
    hot_keys = F.broadcast(
        key_sizes.filter(F.col("key_rows") > rows_per_split)
        .orderBy(F.desc("key_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, splits_needed.alias("_splits"))
    )
    num_splits = F.coalesce("_splits", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_splits = null_safe_join(df, hot_keys, keys, "left")
        return with_splits.withColumn("_salt", salt).drop("_splits")

    all_salts = F.explode(F.sequence(F.lit(0), num_splits - 1))
    return with_salt(left, F.pmod(salt_source, num_splits)), with_salt(right, all_salts)
