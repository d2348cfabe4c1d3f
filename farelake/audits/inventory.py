"""Summaries of layer contents, for validation after a load or refresh."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.sources.layers import get_partition_sizes, read_silver


def raw_inventory(raw: DataFrame, reloaded_months: Sequence[str] = ()) -> DataFrame:
    """Count rows per delivery month and file, flagging the months replaced by the last load."""
    return (
        raw.groupBy("ref_month", "source_file")
        .agg(F.count("*").alias("row_count"))
        .withColumn("reloaded", F.col("ref_month").isin(list(reloaded_months)))
    )


def silver_inventory(
    trips: DataFrame, refreshed_months: Sequence[str] = ()
) -> DataFrame:
    """Return trip count and revenue per pickup month, flagging months rewritten by the last job."""
    return (
        trips.groupBy("pickup_month")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
        )
        .withColumn("refreshed", F.col("pickup_month").isin(list(refreshed_months)))
    )


def silver_files(
    spark: SparkSession, silver_dir: str, refreshed_months: Sequence[str] = ()
) -> DataFrame:
    """Return `silver_inventory` for a stored layer, with the file count of each month partition."""
    inventory = silver_inventory(read_silver(spark, silver_dir), refreshed_months)
    file_counts = get_partition_sizes(spark, silver_dir, "pickup_month").drop(
        "byte_count"
    )
    return inventory.join(file_counts, "pickup_month")


def delivery_contributions(trips: DataFrame) -> DataFrame:
    """Return the trips and revenue each delivery month added to each pickup month in silver."""
    return trips.groupBy("ref_month", "pickup_month").agg(
        F.count("*").alias("trips_added"), F.sum("total_amount").alias("revenue_added")
    )
