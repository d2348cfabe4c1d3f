"""Origin-destination flows between grid cells, and graph analytics on the trip network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.grid import (
    PICKUP_CELL,
    REGION_PRECISION,
    cell_from_id,
    cell_id,
    cell_id_of,
    cell_of,
)
from farelake.operators.cleaning import duration_seconds
from farelake.operators.communities import find_communities
from farelake.operators.graphs import page_rank, shortest_paths
from farelake.operators.months import monthly
from farelake.operators.ranking import exact_quantiles
from farelake.schema import DROPOFF_TIME, PICKUP_TIME


@monthly
def origin_destination_flows(
    trips: DataFrame, precision: int = REGION_PRECISION
) -> DataFrame:
    """Build the monthly origin-destination matrix with mean duration, amount and origin share."""
    flows = trips.groupBy(
        "pickup_month", *cell_of("pickup", precision), *cell_of("dropoff", precision)
    ).agg(
        F.count("*").alias("trip_count"),
        F.avg("trip_duration_min").alias("avg_trip_duration_min"),
        F.avg("total_amount").alias("avg_total_amount"),
    )
    origin_trips = F.sum("trip_count").over(
        Window.partitionBy("pickup_month", *PICKUP_CELL)
    )
    return flows.withColumn("origin_share", F.col("trip_count") / origin_trips)


def region_net_flow(trips: DataFrame, precision: int = REGION_PRECISION) -> DataFrame:
    """Compute dropoffs minus pickups per cell and hour of day, to show cab surplus or shortage."""
    events = [
        F.struct(
            cell_id_of(event_type, precision).alias("cell"),
            F.hour(time_col).alias("hour_of_day"),
            F.lit(event_type == "pickup").alias("is_pickup"),
        )
        for event_type, time_col in (("pickup", PICKUP_TIME), ("dropoff", DROPOFF_TIME))
    ]
    counts = (
        trips.select(F.inline(F.array(*events)))
        .groupBy("cell", "hour_of_day")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    inflow = F.col("dropoffs") - F.col("pickups")
    running_window = Window.partitionBy("cell").orderBy("hour_of_day")
    return counts.select(
        *cell_from_id("cell", precision),
        "hour_of_day",
        "pickups",
        "dropoffs",
        inflow.alias("net_inflow"),
        F.sum(inflow).over(running_window).alias("running_inflow"),
    )


def _with_route(trips: DataFrame, precision: int) -> DataFrame:
    return trips.withColumns(
        {
            "source": cell_id_of("pickup", precision),
            "target": cell_id_of("dropoff", precision),
        }
    )


def _count_trips_per_route(trips: DataFrame, precision: int) -> DataFrame:
    routes = _with_route(trips, precision).groupBy("source", "target")
    return routes.agg(F.count("*").alias("weight"))


def region_flow_rank(
    trips: DataFrame, iterations: int = 20, precision: int = REGION_PRECISION
) -> DataFrame:
    """Compute each cell's PageRank centrality in the trip network, weighted by trip count."""
    ranks = page_rank(_count_trips_per_route(trips, precision), iterations)
    return ranks.select(
        *cell_from_id("node", precision), F.col("score").alias("flow_rank")
    )


def travel_time_from_hub(
    trips: DataFrame, min_trips: int = 2, precision: int = REGION_PRECISION
) -> DataFrame:
    """Compute the shortest travel time from the busiest pickup cell to every reachable cell.

    Edges are routes with at least `min_trips` trips, weighted by median duration.
    """
    routes = _with_route(trips, precision).withColumn("seconds", duration_seconds())
    hub = routes.groupBy("source").count().orderBy(F.desc("count"), "source").limit(1)
    medians = exact_quantiles(
        routes.filter("source != target"),
        ["source", "target"],
        "seconds",
        {"cost": 0.5},
        interpolate=False,
    )
    edges = medians.filter(F.col("group_rows") >= min_trips)
    return shortest_paths(edges, hub.select(F.col("source").alias("node"))).select(
        *cell_from_id("node", precision),
        F.col("distance").alias("travel_seconds"),
        F.col("hops").alias("link_count"),
    )


def flow_communities(
    trips: DataFrame, seed: int = 0, precision: int = REGION_PRECISION
) -> DataFrame:
    """Cluster cells into service areas so that most trips start and end in the same area.

    Community detection is initialized from the next coarser grid and can only improve on it.
    """
    edges = _count_trips_per_route(trips, precision).filter("source != target")
    parent_cell = cell_id(*cell_from_id("node", precision), precision - 1)
    return find_communities(edges, parent_cell, seed).select(
        *cell_from_id("node", precision),
        F.col("degree").alias("trip_ends"),
        F.col("community").alias("community_id"),
    )
