"""Demand and flows by named city zone, which the grid only approximates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.cleaning import DEFAULT_LIMITS
from farelake.operators.joins import Lookup
from farelake.operators.months import monthly
from farelake.operators.polygons import ZoneIndex, choose_tiles_per_side


def with_zones(trips: DataFrame, zones: DataFrame, *endpoints: str) -> DataFrame:
    """Add `<end>_zone_id` for `pickup`, `dropoff` or both; null if no zone contains the point."""
    tiles_per_side = choose_tiles_per_side(trips.count())
    index = ZoneIndex(
        zones, DEFAULT_LIMITS.latitude, DEFAULT_LIMITS.longitude, tiles_per_side
    )
    for end in endpoints:
        trips = index.locate(
            trips, f"{end}_latitude", f"{end}_longitude", f"{end}_zone_id"
        )
    return trips


@monthly
def demand_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count and average total amount per month and pickup zone.

    Pickups outside all zones have a null zone.
    """
    demand = (
        with_zones(trips, zones, "pickup")
        .groupBy("pickup_month", F.col("pickup_zone_id").alias("zone_id"))
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("total_amount").alias("avg_total_amount"),
        )
    )
    return demand.join(zones, "zone_id", "left").select(
        "pickup_month",
        "zone_id",
        "zone_name",
        "district",
        "trip_count",
        "avg_total_amount",
    )


@monthly
def district_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the monthly origin-destination matrix by district, with mean duration and revenue.

    An endpoint outside all zones, or in a zone without a district, has a null district.
    """
    districts = Lookup(zones.select("zone_id", "district"))
    enriched = with_zones(trips, zones, "pickup", "dropoff")
    for end in ("pickup", "dropoff"):
        renames = {"zone_id": f"{end}_zone_id", "district": f"{end}_district"}
        enriched = districts.attach(enriched, [f"{end}_zone_id"], renames)
    return enriched.groupBy("pickup_month", "pickup_district", "dropoff_district").agg(
        F.count("*").alias("trip_count"),
        F.avg("trip_duration_min").alias("avg_trip_duration_min"),
        F.sum("total_amount").alias("total_revenue"),
    )
