"""A latitude/longitude grid used to approximate regions.

A cell is a pair of coordinates rounded half away from zero to `precision` decimals. Two
decimals give cells of about a kilometre; three give cells of about a street block.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import as_column, floor_div
from farelake.functions.rounding import to_scaled_integer

REGION_PRECISION = 2
STREET_PRECISION = 3

PICKUP_CELL = ("pickup_lat_grid", "pickup_lon_grid")


def grid_index(degrees: Column | str, precision: int) -> Column:
    """Return the grid row or column index of a coordinate. Adjacent cells differ by one."""
    return to_scaled_integer(degrees, precision).cast("long")


def index_degrees(index: Column | str, precision: int) -> Column:
    """Return the coordinate at the centre of a grid row or column."""
    return as_column(index) / 10.0**precision


def grid_degrees(degrees: Column | str, precision: int) -> Column:
    """Snap a coordinate to the grid."""
    return index_degrees(to_scaled_integer(degrees, precision), precision)


@cache
def cell_of(end: str, precision: int) -> tuple[Column, Column]:
    """Return `<end>_lat_grid` and `<end>_lon_grid`, where `end` is `pickup` or `dropoff`."""
    return (
        grid_degrees(f"{end}_latitude", precision).alias(f"{end}_lat_grid"),
        grid_degrees(f"{end}_longitude", precision).alias(f"{end}_lon_grid"),
    )


def _half_row_width(precision: int) -> int:
    return 180 * 10**precision + 1


def cell_id(latitude: Column | str, longitude: Column | str, precision: int) -> Column:
    """Encode a point's cell as an integer id. Ids are ordered by latitude, then longitude."""
    half_width = _half_row_width(precision)
    row_offset = grid_index(latitude, precision) * (2 * half_width)
    return row_offset + grid_index(longitude, precision) + half_width


@cache
def cell_id_of(end: str, precision: int) -> Column:
    """Return the cell id of a trip's `pickup` or `dropoff` location."""
    return cell_id(f"{end}_latitude", f"{end}_longitude", precision)


@cache
def cell_from_id(cell: str, precision: int, prefix: str = "") -> tuple[Column, Column]:
    """Decode the cell id in column `cell` into `<prefix>lat_grid` and `<prefix>lon_grid`."""
    half_width = _half_row_width(precision)
    lat_index = floor_div(cell, 2 * half_width)
    lon_index = F.pmod(F.col(cell), F.lit(2 * half_width)) - half_width
    return (
        index_degrees(lat_index, precision).alias(f"{prefix}lat_grid"),
        index_degrees(lon_index, precision).alias(f"{prefix}lon_grid"),
    )
