"""Connected-component labelling for grid cells."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import floor_div
from farelake.sources.scratch import checkpoint

# (row, column) offsets for four of the eight neighbours; the rest are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_connected_components(cells: DataFrame, tile_growth: int = 32) -> DataFrame:
    """Add `region_row` and `region_column`, the minimum cell of each connected component.

    `cells` must have distinct (`row`, `column`) pairs; adjacency is 8-connected. Components are
    merged within small tiles first, then across tile borders within progressively larger tiles.
    The number of passes is therefore logarithmic in the grid extent, regardless of the longest
    path, and each task sees only the components that meet at the inner borders of one tile.
    """
    bound_exprs = (
        agg_func(axis) for axis in ("row", "column") for agg_func in (F.min, F.max)
    )
    min_row, max_row, min_col, max_col = (
        bound or 0 for bound in cells.agg(*bound_exprs).first()
    )
    width = max_col - min_col + 1
    labelled = cells.withColumns(
        {"_y": F.col("row") - min_row, "_x": F.col("column") - min_col}
    )
    labelled = labelled.withColumn("_label", F.col("_y") * width + F.col("_x"))

    tile_size = 1
    while tile_size <= max(max_row - min_row, max_col - min_col):
        label_mapping = _merge_within_tiles(
            _find_border_edges(labelled, tile_size, tile_size * tile_growth)
        )
        relabelled = labelled.join(label_mapping, "_label", "left")
        labelled = checkpoint(
            relabelled.withColumn("_label", F.coalesce("merged", "_label")).drop(
                "merged"
            )
        )
        tile_size *= tile_growth

    return labelled.select(
        *cells.columns,
        (floor_div("_label", width) + min_row).alias("region_row"),
        (F.col("_label") % width + min_col).alias("region_column"),
    )


def _find_border_edges(
    labelled: DataFrame, inner_size: int, outer_size: int
) -> DataFrame:
    """Return the label pairs that are adjacent across inner tiles within the same outer tile."""

    def tile_key(y: str, x: str, size: int) -> Column:
        return F.struct(floor_div(y, size).alias("y"), floor_div(x, size).alias("x"))

    def is_same_tile(size: int) -> Column:
        return tile_key("_y", "_x", size) == tile_key("next_y", "next_x", size)

    neighbours = [
        F.struct((F.col("_y") + dy).alias("next_y"), (F.col("_x") + dx).alias("next_x"))
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    labels = labelled.select("_y", "_x", "_label")
    return (
        labels.select("*", F.inline(F.array(*neighbours)))
        .filter(is_same_tile(outer_size) & ~is_same_tile(inner_size))
        .join(labels.toDF("next_y", "next_x", "next_label"), ["next_y", "next_x"])
        .select(tile_key("_y", "_x", outer_size).alias("tile"), "_label", "next_label")
        .select("tile.*", "_label", "next_label")
        .distinct()
    )


def _merge_within_tiles(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def merge_labels(tile_edges: pd.DataFrame) -> pd.DataFrame:
        parents = {}

        def find_root(label: int) -> int:
            while parents.setdefault(label, label) != label:
                parents[label] = parents[parents[label]]
                label = parents[label]
            return label

        for source, target in zip(
            tile_edges["_label"], tile_edges["next_label"], strict=True
        ):
            min_root, max_root = sorted((find_root(source), find_root(target)))
            parents[max_root] = min_root
        return pd.DataFrame(
            {"_label": list(parents), "merged": [find_root(key) for key in parents]}
        )

    return edges.groupBy("y", "x").applyInPandas(
        merge_labels, "_label long, merged long"
    )
