"""Prune a large silver layer to the trips that a delivery might duplicate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.times import format_month
from farelake.operators.cleaning import raw_pickup_time, standardize_names
from farelake.operators.joins import Lookup
from farelake.schema import PICKUP_TIME

MAX_BROADCAST_TIMES = 1_000_000


class PickupCoverage:
    """The pickup `months`, days and times in a delivery. Only the pickup time is read and parsed.

    Most rows fall within one month, but a few late-arriving rows touch nearly every historical
    day. Matching on date alone would therefore shuffle the whole layer's keys for each delivery.
    `quiet_days` maps each month to the number of low-volume days that `narrow` matches by time.
    """

    def __init__(self, raw: DataFrame, max_broadcast_times: int = MAX_BROADCAST_TIMES):
        pickup_times = standardize_names(raw).select(
            raw_pickup_time().alias(PICKUP_TIME)
        )
        self._times = pickup_times.withColumn(
            "pickup_date", F.col(PICKUP_TIME).cast("date")
        )
        # There is only one row per day, so this single-partition window stays small.
        count_window = Window.partitionBy(F.isnull("pickup_date")).orderBy(
            "count", "pickup_date"
        )
        is_high_volume = F.sum("count").over(count_window) > max_broadcast_times
        daily_counts = self._times.groupBy("pickup_date").count()
        # Drop unparseable times last, since filtering the input rows would parse them again.
        self._days = Lookup(
            daily_counts.select(
                "pickup_date", is_high_volume.alias("_is_busy")
            ).dropna()
        )
        by_month = self._days.table.groupBy(format_month("pickup_date"))
        self.quiet_days = dict(by_month.agg(F.count_if(~F.col("_is_busy"))).collect())
        self.months = sorted(self.quiet_days)

    def narrow(self, silver: DataFrame, by_time: bool = True) -> DataFrame:
        """Return the stored trips that the delivery might duplicate. Other months are pruned.

        The lowest-volume days, totalling at most `max_broadcast_times` delivered rows, are matched
        on exact pickup time. The remaining days are matched on date alone. If `by_time` is false,
        all days are matched on date and the delivery is not read again.
        """
        candidates = silver.filter(F.col("pickup_month").isin(self.months))
        candidates = self._days.attach(candidates, ["pickup_date"])
        if not by_time:
            return candidates.filter(F.isnotnull("_is_busy")).drop("_is_busy")
        low_volume_rows = self._days.attach(self._times, ["pickup_date"]).filter(
            "NOT _is_busy"
        )
        pickup_times = low_volume_rows.select(PICKUP_TIME).distinct()
        broadcast_times = F.broadcast(
            pickup_times.withColumn("_is_delivered", F.lit(True))
        )
        return (
            candidates.join(broadcast_times, PICKUP_TIME, "left")
            .filter("_is_delivered OR _is_busy")
            .drop("_is_delivered", "_is_busy")
        )
