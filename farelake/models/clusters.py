"""Pickup regions from k-means clustering of coordinates, as an alternative to the fixed grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.geo import KM_PER_DEGREE_EAST, KM_PER_DEGREE_NORTH
from farelake.operators.kmeans import k_means


def cluster_pickups(
    trips: DataFrame, num_clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Return each pickup cluster's centroid, trip count and squared error in square kilometres."""
    points = trips.select(
        (F.col("pickup_longitude") * KM_PER_DEGREE_EAST).alias("x"),
        (F.col("pickup_latitude") * KM_PER_DEGREE_NORTH).alias("y"),
    )
    return k_means(points, num_clusters, seed).select(
        "cluster_id",
        (F.col("centre_y") / KM_PER_DEGREE_NORTH).alias("center_latitude"),
        (F.col("centre_x") / KM_PER_DEGREE_EAST).alias("center_longitude"),
        F.col("points").alias("trip_count"),
        "squared_error",
    )
