"""Reports on revenue growth, revenue subtotals and tipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.months import monthly

CARD_PAYMENT = 1

# Lower bounds of the distance bands for `tip_rate_by_distance`, in miles.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)

_LAG_MONTHS = {"prior_month": 1, "prior_year": 12}


def filter_tip_eligible_trips(trips: DataFrame) -> DataFrame:
    """Keep card-paid trips with a positive fare. Meters don't record cash tips."""
    return trips.filter(
        (F.col("payment_type") == CARD_PAYMENT) & (F.col("fare_amount") > 0)
    )


@monthly
def revenue_growth(trips: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios for trip count and revenue.

    A ratio is null if the comparison month has no trips; there is no fallback to an older month.
    """

    def get_lagged(name: str, lag: int) -> Column:
        return F.max(F.when(F.col("months_back") == lag, F.col(name)))

    ratios = [
        F.try_divide(get_lagged(name, 0), get_lagged(name, lag)).alias(
            f"{label}_vs_{period}"
        )
        for period, lag in _LAG_MONTHS.items()
        for label, name in (("trips", "trip_count"), ("revenue", "total_revenue"))
    ]
    monthly_totals = trips.groupBy("pickup_month").agg(
        F.count("*").alias("trip_count"), F.sum("total_amount").alias("total_revenue")
    )
    return (
        monthly_totals.withColumn(
            "months_back", F.explode(F.lit([0, *_LAG_MONTHS.values()]))
        )
        .groupBy(F.add_months("pickup_month", "months_back").alias("compared_in"))
        .agg(
            *(get_lagged(name, 0).alias(name) for name in monthly_totals.columns),
            *ratios,
        )
        .filter(F.isnotnull("pickup_month"))
        .drop("compared_in")
    )


@monthly
def revenue_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trip count, revenue and mean tip over month, vendor and payment type.

    `subtotal_level` is a bitmask of rolled-up dimensions: 4 = month, 2 = vendor, 1 = payment type.
    Trips are pre-aggregated to the finest grain, because the cube expands each row eight times.
    """
    dimensions = ("pickup_month", "vendor_id", "payment_type")
    pre_aggregated = trips.groupBy(*dimensions).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )
    subtotals = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("subtotal_level"),
        F.sum("trips").alias("trip_count"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("tips") / F.sum("trips")).alias("avg_tip"),
    )
    return subtotals.select(
        "subtotal_level", *dimensions, "trip_count", "total_revenue", "avg_tip"
    )


def tip_rate_by_distance(
    trips: DataFrame, bands: tuple[int, ...] = DISTANCE_BANDS
) -> DataFrame:
    """Compute tip frequency, rate and mean for card payments, by distance band and hour of day."""
    band = F.coalesce(
        *(
            F.when(F.col("trip_distance") >= miles, miles)
            for miles in sorted(bands, reverse=True)
        )
    )
    return (
        filter_tip_eligible_trips(trips)
        .groupBy(band.alias("band_from_miles"), "pickup_hour")
        .agg(
            F.count("*").alias("trip_count"),
            (F.count_if(F.col("tip_amount") > 0) / F.count("*")).alias("tipped_share"),
            (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
            F.avg("tip_amount").alias("avg_tip"),
        )
    )
