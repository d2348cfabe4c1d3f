"""Multi-dimensional proximity joins, implemented as equi-joins on a block key.

Each axis is divided into blocks. A row belongs to one block and probes every block within its
search radius. Large blocks mean more comparisons; small ones mean more replicated rows to shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import find_hot_keys, salted_join

# Widen the radius slightly so that rounding cannot drop a row exactly on the boundary.
_RADIUS_MARGIN = 1.000001

_BLOCK_SIZES = (2.0, 4.0, 8.0, 16.0, 32.0)
_ESTIMATE_SAMPLE_ROWS = 30_000

# Shuffling and sorting a row takes about as long as this many comparisons.
_COMPARISONS_PER_SHUFFLE = 300


@dataclass(frozen=True)
class Axis:
    """A numeric column with its search radius (`reach`) and that radius's typical size (`unit`)."""

    name: str
    reach: Column
    unit: float

    def block(self, size: float, direction: int = 0) -> Column:
        """Return a row's block index, or the farthest in its radius for `direction` -1 or 1."""
        position = F.col(self.name)
        if direction:
            position += self.reach * (direction * _RADIUS_MARGIN)
        return F.floor(position / (self.unit * size))


def choose_block_size(
    df: DataFrame,
    axes: Sequence[Axis],
    row_count: int,
    max_comparisons: float = math.inf,
) -> float:
    """Return the block size, in axis units, with the lowest estimated join cost.

    Rows per block are estimated from a sample. `max_comparisons` caps the cost of a probe, for
    callers that handle dense blocks separately. The block size affects performance only.
    """
    fraction = min(1.0, _ESTIMATE_SAMPLE_ROWS / max(row_count, 1))
    block_keys = F.array(*(_block_key(axes, size) for size in _BLOCK_SIZES))
    scaled_limit = F.lit(max_comparisons * fraction)
    sampled_pairs = dict(
        df.sample(fraction, seed=0)
        .select(F.posexplode(block_keys).alias("choice", "block"))
        .groupBy("choice", "block")
        .count()
        .groupBy("choice")
        .agg(F.sum(F.col("count") * F.least(F.col("count") - 1, scaled_limit)))
        .collect()
    )

    def estimate_cost(size_index: int) -> float:
        probes_per_row = (1 + 2 / _BLOCK_SIZES[size_index]) ** len(axes)
        pairs = sampled_pairs.get(size_index, 0) / fraction**2
        return probes_per_row * (row_count * _COMPARISONS_PER_SHUFFLE + pairs)

    return _BLOCK_SIZES[min(range(len(_BLOCK_SIZES)), key=estimate_cost)]


def assign_blocks(
    df: DataFrame,
    other_df: DataFrame,
    axes: Sequence[Axis],
    columns: Mapping[str, Column],
    block_size: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and candidate sides of the join, both keyed by `block`.

    Rows of `df` are replicated to every block within their radius; rows of `other_df` get only
    their own block. Both sides include `columns`, prefixed with `other_` on the candidate side.
    """
    exploded = df.withColumns(columns)
    for axis in axes:
        block_range = F.sequence(axis.block(block_size, -1), axis.block(block_size, 1))
        exploded = exploded.withColumn(f"{axis.name}_block", F.explode(block_range))
    probe_key = F.xxhash64(*(f"{axis.name}_block" for axis in axes))
    probes = exploded.select(probe_key.alias("block"), *columns)
    candidates = other_df.select(
        _block_key(axes, block_size).alias("block"),
        *(value.alias(f"other_{name}") for name, value in columns.items()),
    )
    return probes, candidates


def join_neighbour_candidates(
    probes: DataFrame, candidates: DataFrame, row_id: str, rows_per_task: int
) -> DataFrame:
    """Join each probe row to all candidates within its radius, plus some beyond it.

    Filter and aggregate the result immediately to avoid shuffling the pairs. A block with more
    than `rows_per_task` probe rows is salted across several tasks.
    """
    hot_keys = find_hot_keys(probes, ["block"], rows_per_task)
    return salted_join(
        probes, candidates, ["block"], hot_keys, row_id, rows_per_task
    ).drop("block")


def _block_key(axes: Sequence[Axis], size: float) -> Column:
    return F.xxhash64(*(axis.block(size) for axis in axes))
