"""Range-partition a delivery into evenly sized runs of consecutive pickup days."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import fingerprint, floor_div, quoted
from farelake.operators.cleaning import raw_pickup_time, standardize_names
from farelake.operators.joins import MAX_HOT_KEYS, Lookup
from farelake.schema import PICKUP_TIME, TRIP_KEY
from farelake.sources.scratch import measured_checkpoint

# Range sizes are estimates, so each targets half a shuffle partition, clamped to these bounds.
_RANGES_PER_PARTITION = 2
MIN_ROWS_PER_RUN = 50_000
MAX_ROWS_PER_RUN = 500_000

# Expected sample size for the smallest range. Keeps range sizes within a few percent of each other.
_SAMPLED_ROWS_PER_RUN = 500

# A pickup time that fills this fraction of a range is treated as a hot key from a stuck meter.
_SKEW_THRESHOLD = 0.1


class DayRangePartitioner:
    """Splits a delivery into `count` balanced ranges, based on a sample of its pickup times.

    The sample only affects which task processes a trip. Hash partitioning by day would give some
    tasks several times the average load. Duplicates of a trip always share a range, so rows whose
    `delivered_clock` is in `stuck_clocks` should be deduplicated first.
    """

    def __init__(self, raw: DataFrame):
        fraction = min(1.0, _SAMPLED_ROWS_PER_RUN / MIN_ROWS_PER_RUN)
        sample = standardize_names(raw).sample(fraction, seed=0)
        estimated_rows = F.ceil(F.count("*") / fraction).alias("rows")
        time_counts = sample.groupBy(delivered_clock().alias(PICKUP_TIME)).agg(
            estimated_rows
        )
        time_counts, metrics = measured_checkpoint(time_counts, total=F.sum("rows"))

        total_rows = metrics.total or 1
        num_partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_rows = math.ceil(total_rows / (num_partitions * _RANGES_PER_PARTITION))
        self._rows_per_run = min(max(target_rows, MIN_ROWS_PER_RUN), MAX_ROWS_PER_RUN)
        self.count = math.ceil(total_rows / self._rows_per_run)

        with_day = time_counts.withColumn(
            "_run_day", raw_pickup_time().cast("date")
        ).dropna()
        hot_keys = with_day.filter(
            F.col("rows") >= self._rows_per_run * _SKEW_THRESHOLD
        )
        top_hot_keys = hot_keys.orderBy(F.desc("rows")).take(MAX_HOT_KEYS)
        self.stuck_clocks = [row[PICKUP_TIME] for row in top_hot_keys]

        daily_counts = with_day.groupBy("_run_day").agg(
            F.sum("rows").alias("_day_rows")
        )
        # There is only one row per day, so this single-partition window stays small.
        day_window = Window.partitionBy(F.isnull("_run_day")).orderBy("_run_day")
        preceding_rows = F.sum("_day_rows").over(day_window) - F.col("_day_rows")
        self._days = Lookup(daily_counts.withColumn("_earlier_rows", preceding_rows))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a range ID `_run` in [0, `count`) to parsed rows. Duplicates get the same ID.

        A day that spans several ranges is split by a hash of the trip key. Low-volume days that
        are missing from the sample fall back to one range per month.
        """
        day = F.col(PICKUP_TIME).cast("date")
        row_offset = F.col("_earlier_rows") + F.pmod(
            fingerprint(*TRIP_KEY), "_day_rows"
        )
        fallback_id = F.pmod(F.xxhash64(F.trunc(day, "month")), F.lit(self.count))
        range_id = F.coalesce(
            floor_div(row_offset, self._rows_per_run), fallback_id
        ).cast("int")
        with_day_stats = self._days.attach(df.withColumn("_run_day", day), ["_run_day"])
        return with_day_stats.select(*map(quoted, df.columns), range_id.alias("_run"))


def delivered_clock() -> Column:
    """Return the pickup time of a raw row as an unparsed string."""
    return F.col(PICKUP_TIME).cast("string")
