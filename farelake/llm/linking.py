"""Connected components within groups under a pairwise test, without materializing the pairs.

A task compares two members only if they aren't connected yet, and emits one edge per member.

A group that is too large for one task is split into blocks. The group's pivots, a few members
sampled by hash, are replicated to every block, and the members connected to the largest cluster of
pivots form the group's core. Pairs within the core need no test, so a large cluster of near
duplicates takes linear time. All other members, the outliers, are then compared against every
block so that no connection is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import run_offsets
from farelake.llm.frames import materialize_with_metrics
from farelake.llm.tasks import Columns, map_buckets, num_tasks_for
from farelake.operators.joins import Lookup

BLOCK_MEMBERS = 1024

_BLOCK_BYTES = 2**21
_TASK_BYTES = 2**24
_NUM_PIVOTS = 16
_MEMBERS_PER_PIVOT = 4

# A test takes a member's index and candidate indices, and returns a mask of the matching candidates.
Test = Callable[[int, np.ndarray], np.ndarray]
TestFactory = Callable[[list[bytes]], Test]


def find_spanning_edges(
    members: DataFrame, make_test: TestFactory, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return (`node`, `other`) edges that form the same components as each group's matching pairs.

    `members` has distinct pairs of `group` and `node`, and the binary `traits` that the test reads.
    Block size is capped at roughly `block_members`, and at one task's share of all members.
    """
    spark = members.sparkSession
    row_bytes = F.octet_length("traits")
    members, metrics = materialize_with_metrics(
        members, members=F.count("*"), bytes=F.sum(row_bytes)
    )
    members_per_task = metrics.members // num_tasks_for(
        spark, metrics.bytes, _TASK_BYTES
    )
    block_members = min(
        block_members, max(members_per_task, _NUM_PIVOTS * _MEMBERS_PER_PIVOT)
    )
    blocks_by_bytes = F.sum(F.least(row_bytes / _BLOCK_BYTES, F.lit(1)))
    num_blocks = F.ceil(F.greatest(F.count("*") / block_members, blocks_by_bytes))
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        num_blocks.alias("blocks"),
    )
    members = (
        Lookup(group_sizes.filter("blocks > 1"))
        .attach(members, ["group"])
        .fillna(1, "blocks")
    )

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("group", "node", F.lit(count_col)), F.col(count_col))

    def all_buckets(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def run_solver(
        rows: DataFrame, key_cols: list[str], total_bytes: int | None, solver: Callable
    ) -> DataFrame:
        # Blocks with the same key get consecutive tile ids, which spreads them across tasks.
        tile = F.shiftright(F.xxhash64(*key_cols), 1) + F.col("block")
        tiles = rows.select("group", tile.alias("tile"), "node", "leads", "traits")
        link_tiles = partial(_link_tiles, make_test=make_test, solver=solver)
        schema = "group long, node long, other long, straggles boolean"
        num_tasks = num_tasks_for(spark, total_bytes, _TASK_BYTES)
        return map_buckets(tiles, F.col("tile"), num_tasks, link_tiles, schema)

    num_pivots = F.least(
        F.floor(F.col("size") / F.col("blocks") / _MEMBERS_PER_PIVOT),
        F.lit(_NUM_PIVOTS),
    )
    is_pivot = (F.col("blocks") > 1) & (
        (hash_bucket("size") < num_pivots) | F.expr("node = first")
    )
    block_ids = F.when(is_pivot, all_buckets("blocks")).otherwise(
        F.array(hash_bucket("blocks"))
    )
    block_rows = members.withColumn("leads", is_pivot).withColumn(
        "block", F.explode(block_ids)
    )
    block_results, block_metrics = materialize_with_metrics(
        run_solver(block_rows, ["group"], metrics.bytes, _link_within_block),
        stragglers=F.count_if("straggles"),
    )
    edges = block_results.filter("node != other").select("node", "other")
    if not block_metrics.stragglers:
        return edges

    outlier_keys = block_results.filter("straggles").select("group", "node")
    outliers = members.join(outlier_keys, ["group", "node"], "left_semi")
    outlier_block_counts = Lookup(
        outliers.groupBy("group").agg(num_blocks.alias("parties"))
    )
    probes = outlier_block_counts.attach(outliers, ["group"]).withColumn(
        "block", F.explode(all_buckets("blocks"))
    )
    candidates = outlier_block_counts.attach(members, ["group"]).withColumn(
        "party", F.explode(all_buckets("parties"))
    )
    cross_block_rows, metrics = materialize_with_metrics(
        probes.withColumns(
            {"party": hash_bucket("parties"), "leads": F.lit(True)}
        ).unionByName(
            candidates.withColumns(
                {"block": hash_bucket("blocks"), "leads": F.lit(False)}
            )
        ),
        bytes=F.sum(row_bytes),
    )
    cross_block_edges = run_solver(
        cross_block_rows, ["group", "party"], metrics.bytes, _link_across_blocks
    )
    return edges.unionByName(cross_block_edges.select("node", "other"))


def _link_tiles(
    rows: pa.RecordBatch, make_test: TestFactory, solver: Callable
) -> Iterator[Columns]:
    """Link each tile's members to their component roots. Pivots or probes (`leads`) sort first."""
    rows = rows.sort_by(
        [("tile", "ascending"), ("leads", "descending"), ("node", "ascending")]
    )
    nodes = rows["node"].to_numpy()
    features = rows["traits"].to_pylist()
    is_leading = rows["leads"].to_pylist()
    roots = np.empty_like(nodes)
    is_outlier = np.zeros(len(nodes), bool)
    for start, end in pairwise(run_offsets(rows["tile"].to_numpy()).tolist()):
        labels = np.arange(end - start)
        is_outlier[start:end] = solver(
            labels, sum(is_leading[start:end]), make_test(features[start:end])
        )
        roots[start:end] = nodes[start + labels]
    should_emit = (roots != nodes) | is_outlier
    yield [
        column[should_emit]
        for column in (rows["group"].to_numpy(), nodes, roots, is_outlier)
    ]


def _link_within_block(parts: np.ndarray, guides: int, test: Test) -> np.ndarray | bool:
    """Merge all matching members, and flag those outside the core of a multi-block group.

    The core is chosen from the pivots (the first `guides` members) alone, so all blocks agree on it.
    """
    _merge_components(parts[:guides], range(guides), test)
    core_root = np.bincount(parts[:guides], minlength=1).argmax()
    _merge_components(parts, range(len(parts)), test)
    return guides > 0 and parts != parts[core_root]


def _link_across_blocks(parts: np.ndarray, visitors: int, test: Test) -> bool:
    _merge_components(parts, range(visitors), test, first_partner=visitors)
    return False


def _merge_components(
    parts: np.ndarray, members: Iterable[int], test: Test, first_partner: int = 0
) -> None:
    """Merge each member's component with those of its later matches, relabelling `parts` in place."""
    for member in members:
        start = max(member + 1, first_partner)
        candidates = start + np.flatnonzero(parts[start:] != parts[member])
        if candidates.size:
            should_merge = np.zeros(len(parts), bool)
            should_merge[parts[candidates[test(member, candidates)]]] = True
            parts[should_merge[parts]] = parts[member]
