"""Pickup demand maps and rankings by grid cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.analytics.indicators import (
    PEAK_HOUR_COUNT,
    demand_by,
    rank_hours,
    trip_totals,
)
from farelake.functions.columns import sum_if
from farelake.functions.grid import (
    PICKUP_CELL,
    REGION_PRECISION,
    STREET_PRECISION,
    cell_of,
    grid_index,
    index_degrees,
)
from farelake.operators.components import label_connected_components
from farelake.operators.joins import Lookup
from farelake.operators.months import monthly
from farelake.sources.scratch import measured_checkpoint


@monthly
def top_cells(
    trips: DataFrame, count: int = 20, precision: int = REGION_PRECISION
) -> DataFrame:
    """Return the `count` busiest (month, pickup cell) pairs with their share of monthly trips."""
    order = [F.desc("trip_count"), "pickup_month", *PICKUP_CELL]
    month_trips = F.sum("trip_count").over(Window.partitionBy("pickup_month"))
    busiest = (
        trips.groupBy("pickup_month", *cell_of("pickup", precision))
        .agg(F.count("*").alias("trip_count"))
        .withColumn("month_share", F.col("trip_count") / month_trips)
        .orderBy(*order)
        .limit(count)
    )
    return busiest.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "*"
    )


def demand_by_grid_level(
    trips: DataFrame, precisions: tuple[int, ...] = (1, 2, 3)
) -> DataFrame:
    """Compute monthly pickup demand at several grid precisions in one scan, for a zoomable map.

    Each level rounds the original coordinates; double rounding would put trips in the wrong cell.
    """
    levels = [
        F.struct(
            F.lit(precision).alias("grid_precision"), *cell_of("pickup", precision)
        )
        for precision in precisions
    ]
    totals = trip_totals(trips).select("*", F.inline(F.array(*levels)))
    return demand_by(totals, "grid_precision", *PICKUP_CELL).select(
        "grid_precision", "pickup_month", *PICKUP_CELL, "trip_count", "avg_total_amount"
    )


@monthly
def peak_hours_by_region(
    trips: DataFrame, count: int = PEAK_HOUR_COUNT, precision: int = REGION_PRECISION
) -> DataFrame:
    """Return the `count` busiest hours per pickup cell and month, with their share of its trips."""
    group_keys = ("pickup_month", *PICKUP_CELL)
    hourly = trips.groupBy(
        "pickup_month", *cell_of("pickup", precision), "pickup_hour"
    ).agg(F.count("*").alias("trip_count"))
    share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy(*group_keys)
    )
    return (
        rank_hours(hourly.withColumn("cell_share", share), *group_keys)
        .filter(F.col("rank") <= count)
        .select(*group_keys, "rank", "pickup_hour", "trip_count", "cell_share")
    )


def _count_pickups_per_cell(trips: DataFrame, precision: int) -> DataFrame:
    return trips.groupBy(
        grid_index("pickup_latitude", precision).alias("row"),
        grid_index("pickup_longitude", precision).alias("column"),
    ).agg(F.count("*").alias("trip_count"))


def heatmap(trips: DataFrame, precision: int = STREET_PRECISION) -> DataFrame:
    """Return pickup counts per cell, both raw and smoothed with a 3x3 binomial kernel."""
    row_offset = F.col("north")
    col_offset = F.col("east")
    pickups = F.col("trip_count")
    weight = (2 - F.abs(row_offset)) * (2 - F.abs(col_offset))
    return (
        _count_pickups_per_cell(trips, precision)
        .withColumn("north", F.explode(F.lit([-1, 0, 1])))
        .withColumn("east", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            index_degrees(F.col("row") + row_offset, precision).alias("lat_grid"),
            index_degrees(F.col("column") + col_offset, precision).alias("lon_grid"),
        )
        .agg(
            sum_if((row_offset == 0) & (col_offset == 0), pickups).alias("trip_count"),
            (F.sum(pickups * weight) / 16).alias("smoothed_count"),
        )
    )


def hotspot_regions(trips: DataFrame, precision: int = STREET_PRECISION) -> DataFrame:
    """Group adjacent cells with above-average pickup counts into connected regions.

    Each region is identified by its cell with the lowest latitude, then the lowest longitude.
    """
    cells, stats = measured_checkpoint(
        _count_pickups_per_cell(trips, precision),
        pickups=F.sum("trip_count"),
        cells=F.count("*"),
    )
    busy = cells.filter(
        F.col("trip_count") > (stats.pickups // stats.cells if stats.cells else 0)
    )
    labelled = label_connected_components(busy)
    region_keys = ["region_row", "region_column"]
    region_sizes = labelled.groupBy(*region_keys).agg(
        F.count("*").alias("region_cells"), F.sum("trip_count").alias("region_trips")
    )
    joined = Lookup(region_sizes).attach(labelled, region_keys)
    return joined.select(
        index_degrees("row", precision).alias("lat_grid"),
        index_degrees("column", precision).alias("lon_grid"),
        "trip_count",
        index_degrees("region_row", precision).alias("region_lat"),
        index_degrees("region_column", precision).alias("region_lon"),
        "region_cells",
        "region_trips",
    )
