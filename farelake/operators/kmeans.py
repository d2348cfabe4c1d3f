"""K-means clustering of a DataFrame of points with coordinates `x` and `y`."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.scratch import checkpoint

_HISTOGRAM_SIDE = 64
_SEEDINGS = 8
_SEEDING_STEPS = 12

# Stop once updating the centres would reduce the squared error by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.005

Point = tuple[float, float]


def k_means(points: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Return one row per `cluster_id` with `centre_x`, `centre_y`, `points` and `squared_error`.

    No cluster is empty, and there are fewer than `k` only if there are fewer distinct points.
    Each iteration is one pass over the points that shuffles `k` rows per task.
    """
    centres = _initialize_centres(points, k, seed)
    while True:
        assigned = _assign_clusters(points, centres)
        clusters = checkpoint(
            assigned.groupBy("cluster_id", "centre_x", "centre_y").agg(
                F.count("*").alias("points"),
                F.sum("error").alias("squared_error"),
                F.avg(F.col("x") - F.col("centre_x")).alias("shift_x"),
                F.avg(F.col("y") - F.col("centre_y")).alias("shift_y"),
            )
        )
        stats = sorted(clusters.collect())
        total_error = sum(row.squared_error for row in stats)
        error_reduction = sum(
            row.points * (row.shift_x**2 + row.shift_y**2) for row in stats
        )
        num_missing = k - len(stats) if total_error > 0 else 0
        is_complete = len(stats) == len(centres) and not num_missing
        if not stats or (
            is_complete and error_reduction <= _CONVERGENCE_TOLERANCE * total_error
        ):
            return clusters.drop("shift_x", "shift_y")

        centres = [
            (row.centre_x + row.shift_x, row.centre_y + row.shift_y) for row in stats
        ]
        if num_missing:
            candidates = (
                assigned.filter("error > 0").select("error", "x", "y").distinct()
            )
            farthest = candidates.orderBy(F.desc("error"), "x", "y").take(num_missing)
            centres += [(x, y) for _, x, y in farthest]


def _assign_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add each point's nearest centre and squared distance to it, breaking ties by lowest id."""
    xs, ys = (list(axis) for axis in zip(*centres, strict=True))
    offsets = ((F.col("x") - x, F.col("y") - y) for x, y in centres)
    errors = F.array(*(dx * dx + dy * dy for dx, dy in offsets))
    nearest = (F.array_position("errors", F.array_min("errors")) - 1).cast("int")
    return (
        points.withColumn("errors", errors)
        .select(
            "x", "y", F.array_min("errors").alias("error"), nearest.alias("cluster_id")
        )
        .withColumn("centre_x", F.get(F.lit(xs), "cluster_id"))
        .withColumn("centre_y", F.get(F.lit(ys), "cluster_id"))
    )


def _initialize_centres(points: DataFrame, k: int, seed: int) -> list[Point]:
    """Choose initial centres from the best of several k-means++ runs on a histogram of the points.

    The number of bins is bounded regardless of input size. A good initialization leaves only a
    few passes over the full dataset.
    """
    min_x, max_x, min_y, max_y = points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()
    if min_x is None:
        return [(0.0, 0.0)]
    bin_width = max(max_x - min_x, max_y - min_y) / _HISTOGRAM_SIDE or 1.0
    bins = points.groupBy(
        F.floor((F.col("x") - min_x) / bin_width),
        F.floor((F.col("y") - min_y) / bin_width),
    )
    histogram = np.array(
        sorted(bins.agg(F.avg("x"), F.avg("y"), F.count("*")).collect())
    )
    coords = histogram[:, 2:4]
    weights = histogram[:, 4]
    rng = np.random.default_rng(seed)
    candidates = [_seed_centres(coords, weights, k, rng) for _ in range(_SEEDINGS)]
    best = min(
        candidates,
        key=lambda centres: weights @ _squared_distances(coords, centres).min(axis=1),
    )
    return [(x, y) for x, y in best.tolist()]


def _squared_distances(coords: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (coords[:, :1] - centres[:, 0]) ** 2 + (coords[:, 1:] - centres[:, 1]) ** 2


def _seed_centres(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres, scores = coords[:0], weights
    while len(centres) < k and scores.sum() > 0:
        centres = np.vstack([centres, rng.choice(coords, p=scores / scores.sum())])
        scores = weights * _squared_distances(coords, centres).min(axis=1)
    for _ in range(_SEEDING_STEPS):
        labels = _squared_distances(coords, centres).argmin(axis=1)
        for label in np.unique(labels):
            mask = labels == label
            centres[label] = np.average(coords[mask], axis=0, weights=weights[mask])
    return centres
