"""Demand and revenue time series, gap-filled for days and hours with no trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TREND_DAYS = 7


def _dense_daily_totals(trips: DataFrame) -> DataFrame:
    """Return zero-filled daily `trip_count` and `revenue` for every `month` that has a pickup."""
    metrics = F.struct(
        F.count("*").alias("trip_count"), F.sum("total_amount").alias("revenue")
    )
    months = (
        trips.groupBy("pickup_date")
        .agg(metrics.alias("figures"))
        .groupBy(F.trunc("pickup_date", "month").alias("month"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("pickup_date", "figures"))
            ).alias("days")
        )
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.dayofmonth(F.last_day("month")) - 1))
    day_metrics = F.try_element_at("days", F.col("pickup_date"))
    return (
        months.withColumn("offset", day_offset)
        .withColumn("pickup_date", F.date_add("month", "offset"))
        .select(
            "month",
            "pickup_date",
            F.coalesce(day_metrics["trip_count"], F.lit(0)).alias("trip_count"),
            F.coalesce(day_metrics["revenue"], F.lit(0.0)).alias("revenue"),
        )
    )


def daily_revenue_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trips and revenue, with month-to-date revenue and a 7-day moving average.

    The average includes days from the previous month only if that month has trips.
    """
    # Replicate each month's last days into the next month's partition for its moving average.
    overlap_month = F.trunc(F.date_add("pickup_date", _TREND_DAYS - 1), "month")
    daily = _dense_daily_totals(trips).withColumn(
        "used_in", F.explode(F.array_distinct(F.array("month", overlap_month)))
    )
    window = Window.partitionBy("used_in").orderBy(F.unix_date("pickup_date"))
    return (
        daily.withColumn(
            "mean", F.avg("revenue").over(window.rangeBetween(1 - _TREND_DAYS, 0))
        )
        .filter(F.col("used_in") == F.col("month"))
        .select(
            "pickup_date",
            "trip_count",
            "revenue",
            F.sum("revenue").over(window).alias("month_to_date_revenue"),
            F.col("mean").alias("avg_revenue_7d"),
        )
    )


def anomaly_days(trips: DataFrame, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Flag days whose trip count deviates from the month's weekday median, e.g. storms or fairs."""
    baseline = F.median("trip_count").over(
        Window.partitionBy("month", F.dayofweek("pickup_date"))
    )
    ratio = F.try_divide("trip_count", "usual_trips")
    status = (
        F.when(ratio < low, "low")
        .when(ratio > high, "high")
        .when(ratio >= low, "normal")
    )
    return (
        _dense_daily_totals(trips)
        .select("pickup_date", "trip_count", baseline.alias("usual_trips"))
        .withColumns({"demand_ratio": ratio, "status": status})
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Compute average demand and mean total amount for each of the 168 hours of the week.

    Demand is normalized by each weekday's number of distinct dates with trips, so a weekday that
    occurs five times in a month doesn't look busier than one that occurs four times.
    """
    is_first_hour = F.col("pickup_hour") == F.min("pickup_hour").over(
        Window.partitionBy("pickup_date")
    )
    observed = (
        trips.groupBy("pickup_date", "pickup_dayofweek", "pickup_hour")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("opens_day", is_first_hour)
    )
    week_spine = trips.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("pickup_dayofweek"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"),
        F.lit(0).alias("trips"),
    )
    return (
        observed.unionByName(week_spine, allowMissingColumns=True)
        .repartition("pickup_dayofweek")
        .groupBy("pickup_dayofweek", "pickup_hour")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("revenue").alias("revenue"),
            F.count_if("opens_day").alias("days_opened"),
        )
        .withColumn(
            "day_count",
            F.sum("days_opened").over(Window.partitionBy("pickup_dayofweek")),
        )
        .select(
            "pickup_dayofweek",
            "pickup_hour",
            "trip_count",
            "day_count",
            F.try_divide("trip_count", "day_count").alias("avg_trips_per_day"),
            F.try_divide("revenue", "trip_count").alias("avg_total_amount"),
        )
    )
