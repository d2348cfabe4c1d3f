"""Point-in-polygon zone lookup using an equi-join on tiles instead of testing every polygon."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import Lookup

TILES_PER_SIDE = 128

_POINTS_PER_TILE = 100
_FEWEST_TILES_PER_SIDE = 64
_MOST_TILES_PER_SIDE = 512


def choose_tiles_per_side(point_count: int) -> int:
    """Choose the grid resolution: finer tiles cost more to build but leave fewer edges to test."""
    target = math.isqrt(point_count // _POINTS_PER_TILE)
    return min(max(target, _FEWEST_TILES_PER_SIDE), _MOST_TILES_PER_SIDE)


class ZoneIndex:
    """A spatial index of zone edges by grid tile.

    Uses ray casting: a point is inside a zone if an eastward ray from it crosses an odd number of
    the zone's edges. Only edges that touch the point's tile need testing. East of the tile's
    column the boundary forms polylines, each crossed an odd number of times if exactly one of its
    endpoints lies north of the point. It is therefore enough to count the *exits* north of the
    point: the eastern endpoints of edges that leave the column. Exit parity for the other tiles
    is precomputed.

    `zones` has a `zone_id` and a `boundary`, an array of `lon` and `lat` vertices. A boundary that
    is null, has a null coordinate or has fewer than three vertices contains no points. Border
    tiles extend outwards indefinitely, so points and zones outside the grid are supported.
    """

    def __init__(
        self,
        zones: DataFrame,
        latitudes: tuple[float, float],
        longitudes: tuple[float, float],
        tiles_per_side: int = TILES_PER_SIDE,
    ):
        self._latitudes = latitudes
        self._longitudes = longitudes
        self._tiles_per_side = tiles_per_side
        self._tiles = Lookup(self._file_edges(_extract_edges(zones)))

    def locate(
        self, points: DataFrame, lat_col: str, lon_col: str, output_col: str
    ) -> DataFrame:
        """Add `output_col` with the lowest id of any zone containing the point, or null."""
        y, x = F.col(lat_col), F.col(lon_col)

        def flips_parity(edge: Column) -> Column:
            x_offset = F.try_divide(
                (edge.x2 - edge.x1) * (y - edge.y1), edge.y2 - edge.y1
            )
            is_crossed = ((edge.y1 > y) != (edge.y2 > y)) & (x < edge.x1 + x_offset)
            return is_crossed != (edge.exits & (edge.y2 > y))

        def contains_point(zone: Column) -> Column:
            return F.size(F.filter(zone.edges, flips_parity)) % 2 != zone.odd_exits

        tiled = points.withColumns({"_row": self._row(y), "_column": self._column(x)})
        matched_zone = F.array_min(F.filter("_zones", contains_point)["zone_id"])
        return (
            self._tiles.attach(tiled, ["_row", "_column"])
            .withColumn(output_col, F.least("_covering_zone", matched_zone))
            .drop("_row", "_column", "_covering_zone", "_zones")
        )

    def _row(self, latitude: Column) -> Column:
        return self._tile(latitude, *self._latitudes)

    def _column(self, longitude: Column) -> Column:
        return self._tile(longitude, *self._longitudes)

    def _tile(self, value: Column, low: float, high: float) -> Column:
        index = F.floor((value - low) * (self._tiles_per_side / (high - low)))
        return F.greatest(
            F.lit(0), F.least(F.lit(self._tiles_per_side - 1), index)
        ).cast("int")

    def _file_edges(self, edges: DataFrame) -> DataFrame:
        extents = {
            "west": self._column(F.col("x1")),
            "east": self._column(F.col("x2")),
            "south": self._row(F.least("y1", "y2")),
            "north": self._row(F.greatest("y1", "y2")),
        }
        # A grid column has an even number of exit edges. From the row of each odd-numbered one up
        # to the row of the next, an odd number of exit edges lies entirely to the north.
        edge_window = Window.partitionBy("_column", "zone_id", "exits").orderBy("south")
        is_odd_exit = F.col("exits") & (F.row_number().over(edge_window) % 2 == 1)
        edge = F.when(
            F.col("_row") <= F.col("north"), F.struct("x1", "y1", "x2", "y2", "exits")
        )
        # A zone with no edges in a tile covers either all of the tile or none of it.
        has_edges = F.size("edges") > 0
        covers_tile = ~has_edges & (F.col("odd_exits") == 1)
        candidate_zone = F.when(has_edges, F.struct("zone_id", "odd_exits", "edges"))
        return (
            edges.withColumns(extents)
            .withColumn("_column", F.explode(F.sequence("west", "east")))
            .withColumn("exits", F.col("_column") < F.col("east"))
            .repartition("_column")
            .withColumn(
                "odd_through",
                F.when(is_odd_exit, F.lead("south").over(edge_window) - 1),
            )
            .withColumn(
                "_row",
                F.explode(F.sequence("south", F.greatest("north", "odd_through"))),
            )
            .groupBy("_row", "_column", "zone_id")
            .agg(
                F.count_if(F.col("_row") <= F.col("odd_through")).alias("odd_exits"),
                F.collect_list(edge).alias("edges"),
            )
            .groupBy("_row", "_column")
            .agg(
                F.min(F.when(covers_tile, F.col("zone_id"))).alias("_covering_zone"),
                F.when(F.bool_or(has_edges), F.collect_list(candidate_zone)).alias(
                    "_zones"
                ),
            )
        )


def _extract_edges(zones: DataFrame) -> DataFrame:
    """Return one row per polygon edge, oriented from west (`x1`, `y1`) to east (`x2`, `y2`)."""
    vertices = F.col("boundary")
    has_coords = F.forall(vertices, lambda v: F.isnotnull(v.lon) & F.isnotnull(v.lat))

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = F.get(vertices, (index + 1) % F.size(vertices))
        endpoints = [
            F.struct(v.lon.alias("x"), v.lat.alias("y")) for v in (vertex, next_vertex)
        ]
        return F.struct(
            F.least(*endpoints).alias("west"), F.greatest(*endpoints).alias("east")
        )

    return (
        zones.filter((F.size(vertices) >= 3) & has_coords)
        .select("zone_id", F.inline(F.transform(vertices, build_edge)))
        .select("zone_id", "west.*", "east.*")
        .toDF("zone_id", "x1", "y1", "x2", "y2")
    )
