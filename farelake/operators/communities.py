"""Community detection using a parallel Louvain method to maximize modularity."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.iteration import checkpoint_by_key, iterative
from farelake.sources.scratch import measured_checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _CommunityAssignment:
    """A scored assignment: each `node` with its `degree`, `community` and `preferred` community."""

    members: DataFrame
    modularity: float
    restless_nodes: int


@iterative
def find_communities(
    links: DataFrame, start: Column, seed: int = 0, min_gain: float = 0.002
) -> DataFrame:
    """Return the `community` and `degree` of each `node`, treating weighted links as undirected.

    `start` gives each node's initial community. Individual nodes and then whole communities are
    reassigned while modularity improves by at least `min_gain`. A step that lowers modularity is
    discarded, so the result is no worse than the initial assignment or a single community.
    """
    reversed_links = links.select("target", "source", "weight")
    undirected = links.select("source", "target", "weight").union(reversed_links)
    edges = _aggregate_edges(
        undirected.union(undirected.select("source", "source", F.lit(0)))
    )
    (total,) = edges.agg(F.sum("weight")).first()
    members = _get_node_degrees(edges).withColumn("community", start)
    if not total:
        return members

    best = _move_nodes(edges, members, total, seed, min_gain)
    members = best.members
    modularity = best.modularity
    while True:
        edges = _contract_graph(edges, best.members)
        singletons = _get_node_degrees(edges).withColumn("community", F.col("node"))
        best = _move_nodes(edges, singletons, total, seed, min_gain)
        community_mapping = best.members.select("node", "community").toDF(
            "community", "merged"
        )
        members = members.join(community_mapping, "community").select(
            "node", "degree", F.col("merged").alias("community")
        )
        gain = best.modularity - modularity
        modularity = best.modularity
        if gain < min_gain:
            break
    return (
        members
        if modularity >= 0
        else members.withColumn("community", F.lit(0).cast("long"))
    )


def _aggregate_edges(edges: DataFrame) -> DataFrame:
    """Sum the weights of duplicate edges and add the source node's `degree`.

    Every node is expected to have a self-loop, possibly of weight 0.
    """
    edge_weights = edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )
    degree = F.sum("weight").over(Window.partitionBy("source"))
    return checkpoint_by_key(edge_weights.withColumn("degree", degree), "target")


def _get_node_degrees(edges: DataFrame) -> DataFrame:
    return edges.filter("source = target").select(
        F.col("target").alias("node"), "degree"
    )


def _contract_graph(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Collapse each community into a single node. Its internal edges become a self-loop."""
    for endpoint in ("source", "target"):
        edges = edges.join(
            members.select(F.col("node").alias(endpoint), "community"), endpoint
        )
        edges = edges.drop(endpoint).withColumnRenamed("community", endpoint)
    return _aggregate_edges(edges)


def _move_nodes(
    edges: DataFrame, members: DataFrame, total: int, seed: int, min_gain: float
) -> _CommunityAssignment:
    """Move nodes to their preferred communities until modularity stops improving.

    Simultaneous moves by neighbours can cancel out, so each step moves a random 75% of the
    candidate nodes, and the search only gives up after two consecutive steps below `min_gain`.
    """
    best = _evaluate_communities(edges, members, total)
    step = stalled_steps = 0
    while best.restless_nodes and stalled_steps < 2:
        step += 1
        should_move = F.pmod(F.xxhash64(F.lit(seed), F.lit(step), "node"), F.lit(4)) > 0
        community = F.when(should_move, F.col("preferred")).otherwise(
            F.col("community")
        )
        trial = _evaluate_communities(
            edges, best.members.withColumn("community", community), total
        )
        stalled_steps = (
            stalled_steps + 1 if trial.modularity < best.modularity + min_gain else 0
        )
        best = max(best, trial, key=lambda assignment: assignment.modularity)
    return best


def _evaluate_communities(
    edges: DataFrame, members: DataFrame, total: int
) -> _CommunityAssignment:
    """Compute an assignment's modularity and each node's preferred community in one pass.

    A node's current community comes from its self-loop, so `members` is joined only once. A second
    join would square Spark's size estimate at every step. Checkpoints preserve that estimate, so
    computing plan statistics would eventually take longer than the job itself.
    """
    volume = F.sum("degree").over(Window.partitionBy("community"))
    target_members = members.select("node", "community", volume).toDF(
        "target", "option", "volume"
    )
    candidates = (
        edges.join(target_members, "target")
        .groupBy(F.col("source").alias("node"), "degree", "option", "volume")
        .agg(
            F.expr("bool_or(source = target) AS stays"),
            F.expr("sum(if(source = target, 0, weight)) AS tie"),
            F.expr("sum(weight) AS weight"),
        )
    )
    expected_weight = F.expr("volume - if(stays, degree, 0)") * (
        F.col("degree") / total
    )
    node_stats = (
        candidates.withColumn("fit", F.col("tie") - expected_weight)
        .groupBy("node", "degree")
        .agg(
            F.expr("max(option) FILTER (WHERE stays) AS community"),
            F.expr("max(struct(fit, stays, option)).option AS preferred"),
            F.expr("max(weight) FILTER (WHERE stays) AS inside"),
            F.expr("max(volume) FILTER (WHERE stays) AS volume"),
        )
    )
    # Integer arithmetic keeps the modularity, and therefore the search, independent of row order.
    scored_members, metrics = measured_checkpoint(
        node_stats,
        inside=F.sum("inside"),
        by_chance=F.sum(F.col("degree").cast("decimal(18,0)") * F.col("volume")),
        restless=F.count_if(F.col("preferred") != F.col("community")),
    )
    modularity = (metrics.inside * total - int(metrics.by_chance)) / total**2
    log.debug(
        "Modularity %.4f; %d nodes would rather move", modularity, metrics.restless
    )
    return _CommunityAssignment(scored_members, modularity, metrics.restless)
