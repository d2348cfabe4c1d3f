"""Test the zone index against a brute-force point-in-polygon check."""

import random

import pytest

from farelake.operators.polygons import ZoneIndex
from tests.support import table, values


def is_inside(x, y, vertices):
    crossings = 0
    for (x1, y1), (x2, y2) in zip(vertices, vertices[1:] + vertices[:1], strict=True):
        crossings += (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return crossings % 2 == 1


@pytest.mark.parametrize("tiles_per_side", [1, 8, 50])
def test_locate_returns_lowest_containing_zone_id(spark, tiles_per_side):
    """Cover self-intersecting, overlapping and out-of-bounds zones, and vertices on tile borders."""
    rng = random.Random(tiles_per_side)
    polygons = {
        zone_id: [
            (rng.randint(-4, 20) / 16, rng.randint(-4, 20) / 16)
            for _ in range(vertex_count)
        ]
        for zone_id, vertex_count in enumerate([3, 4, 5, 9, 30])
    }
    zones = [
        {"zone_id": zone_id, "boundary": [{"lon": x, "lat": y} for x, y in vertices]}
        for zone_id, vertices in polygons.items()
    ]
    points = [(rng.uniform(-0.3, 1.3), rng.uniform(-0.3, 1.3)) for _ in range(3_000)]
    expected = [
        (
            x,
            y,
            next(
                (
                    zone_id
                    for zone_id, vertices in polygons.items()
                    if is_inside(x, y, vertices)
                ),
                None,
            ),
        )
        for x, y in sorted(points)
    ]
    index = ZoneIndex(table(spark, "city_zones", zones), (0, 1), (0, 1), tiles_per_side)
    points_df = spark.createDataFrame(points, "x double, y double")
    assert values(index.locate(points_df, "y", "x", "zone_id")) == expected
