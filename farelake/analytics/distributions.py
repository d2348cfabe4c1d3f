"""Exact percentiles and stratified sampling of trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import floor_div
from farelake.functions.grid import REGION_PRECISION, cell_from_id, cell_id_of
from farelake.operators.months import monthly
from farelake.operators.ranking import sample_per_group, exact_quantiles

DEFAULT_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_ALL_HOURS = -1


@monthly
def trip_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact monthly p50, p90 and p99 of distance, total amount, duration and speed."""
    measures = ["trip_distance", "total_amount", "trip_duration_min", "avg_speed_mph"]
    values = trips.unpivot("pickup_month", measures, "measure", "value")
    quantiles = exact_quantiles(
        values, ["pickup_month", "measure"], "value", DEFAULT_PERCENTILES
    )
    return quantiles.withColumnRenamed("group_rows", "trip_count")


def congestion_by_region(
    trips: DataFrame, precision: int = REGION_PRECISION
) -> DataFrame:
    """Compare the median speed per pickup cell and hour with the cell's all-day median.

    A `speed_ratio` below 1 means that traffic is slower than usual for that cell.
    """
    speeds = trips.select(
        cell_id_of("pickup", precision).alias("cell"),
        F.explode(F.array("pickup_hour", F.lit(_ALL_HOURS))).alias("pickup_hour"),
        "avg_speed_mph",
    )
    medians = exact_quantiles(
        speeds, ["cell", "pickup_hour"], "avg_speed_mph", {"median": 0.5}
    )
    is_all_hours = F.col("pickup_hour") == _ALL_HOURS
    cell_median = F.max(F.when(is_all_hours, F.col("median"))).over(
        Window.partitionBy("cell")
    )
    return (
        medians.withColumn("cell_median", cell_median)
        .filter(~is_all_hours)
        .select(
            *cell_from_id("cell", precision, "pickup_"),
            "pickup_hour",
            F.col("group_rows").alias("trip_count"),
            F.col("median").alias("median_speed_mph"),
            F.col("cell_median").alias("cell_median_speed_mph"),
            F.try_divide("median", "cell_median").alias("speed_ratio"),
        )
    )


@monthly
def stratified_sample(trips: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Return a deterministic, weighted sample of 1 in `one_in` trips per month and payment type.

    Sample sizes are rounded up to retain rare payment types. The weights sum to the trip count.
    """
    keys = ["pickup_month", "payment_type"]
    stratum_size = F.col("group_rows")
    sample_size = floor_div(stratum_size + (one_in - 1), one_in)
    sampled = sample_per_group(
        trips.select(*keys, "trip_id"), keys, "trip_id", sample_size, seed
    )
    return sampled.select(
        *keys,
        F.col("draw_no").alias("sample_no"),
        "trip_id",
        stratum_size.alias("stratum_size"),
        (stratum_size / sample_size).alias("weight"),
    )
