"""Approximate aggregations using fixed-size sketches with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.analytics.distributions import DEFAULT_PERCENTILES
from farelake.functions.grid import (
    REGION_PRECISION,
    STREET_PRECISION,
    cell_from_id,
    cell_id_of,
    cell_of,
)
from farelake.operators.months import monthly
from farelake.sources.layers import replace_partitions

# 2 ** 14 registers give a standard error of 0.8 percent in at most 16 KiB per sketch.
_REGISTER_BITS = 14
_SUMMARY_SCHEMA = "trip_count bigint, routes binary, pickup_month string"


@monthly
def ticket_quantiles(
    trips: DataFrame, rank_error: float = 0.0002, precision: int = REGION_PRECISION
) -> DataFrame:
    """Estimate median and tail `total_amount` per pickup cell and month, within `rank_error`."""
    sketch = F.percentile_approx(
        "total_amount", list(DEFAULT_PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        trips.groupBy("pickup_month", *cell_of("pickup", precision))
        .agg(F.count("*").alias("trip_count"), sketch.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", i) for i, name in enumerate(DEFAULT_PERCENTILES)}
        )
        .drop("quantiles")
    )


@monthly
def route_summaries(trips: DataFrame, precision: int = STREET_PRECISION) -> DataFrame:
    """Return each month's trip count and a HyperLogLog sketch of its `routes`."""
    route = F.xxhash64(
        cell_id_of("pickup", precision), cell_id_of("dropoff", precision)
    )
    # A separate route column uses codegen; inside the sketch aggregate it would be interpreted.
    sketch = F.hll_sketch_agg("route", _REGISTER_BITS)
    return (
        trips.withColumn("route", route)
        .groupBy("pickup_month")
        .agg(F.count("*").alias("trip_count"), sketch.alias("routes"))
    )


def store_route_summaries(
    trips: DataFrame, summaries_dir: str, precision: int = STREET_PRECISION
) -> None:
    """Overwrite the summary partition of each month in `trips`, leaving other months unchanged."""
    replace_partitions(route_summaries(trips, precision), summaries_dir, "pickup_month")


def read_route_summaries(spark: SparkSession, summaries_dir: str) -> DataFrame:
    """Read the stored summaries. Filter them by `pickup_month` to count routes over any months."""
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(summaries_dir)


def distinct_routes(summaries: DataFrame) -> DataFrame:
    """Estimate the number of distinct routes per month and overall (period `all`)."""
    per_month = summaries.select(
        F.col("pickup_month").alias("period"),
        "trip_count",
        F.hll_sketch_estimate("routes").alias("distinct_routes"),
    )
    overall = summaries.select(
        F.lit("all"),
        F.coalesce(F.sum("trip_count"), F.lit(0)),
        F.hll_sketch_estimate(F.hll_union_agg("routes")),
    )
    return per_month.union(overall)


def frequent_routes(
    trips: DataFrame, min_share: float = 0.002, precision: int = REGION_PRECISION
) -> DataFrame:
    """Return routes with at least `min_share` of all trips. Memory use depends only on that share.

    A frequent-items sketch yields at most 2 / `min_share` candidates and misses no heavy hitters.
    A second pass counts just the candidates, so the reported counts are exact.
    """
    origin = cell_id_of("pickup", precision)
    destination = cell_id_of("dropoff", precision)
    routes = trips.select(
        origin.alias("origin"), destination.alias("destination")
    ).withColumn("route", F.xxhash64("origin", "destination"))
    frequent_items = routes.freqItems(["route"], min_share / 2)
    candidates = frequent_items.select(F.explode("route_freqItems").alias("route"))
    total_trips = trips.count()
    return (
        routes.join(F.broadcast(candidates), "route", "left_semi")
        .groupBy("origin", "destination")
        .agg(F.count("*").alias("estimated_trips"))
        .filter(F.col("estimated_trips") / max(total_trips, 1) >= min_share)
        .select(
            *cell_from_id("origin", precision, "pickup_"),
            *cell_from_id("destination", precision, "dropoff_"),
            "estimated_trips",
            F.lit(total_trips).cast("long").alias("total_trips"),
        )
    )
