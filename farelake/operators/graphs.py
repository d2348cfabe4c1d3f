"""PageRank and shortest paths on a table of directed links from `source` to `target`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.iteration import checkpoint_by_key, iterative
from farelake.sources.scratch import checkpoint, measured_checkpoint

# Virtual node representing all dangling nodes (those with no outgoing links).
_DANGLING_SINK_ID = -(2**63)
_STEPS_PER_CHECKPOINT = 5


@iterative
def page_rank(links: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` of each `node` over `iterations` steps.

    Scores start out uniform and sum to 1. Each node distributes its score across its outgoing
    links in proportion to `weight`; dangling nodes distribute theirs uniformly to all nodes.
    """
    endpoints = F.array(
        F.struct(F.col("source").alias("node"), F.lit(False).alias("is_dead_end")),
        F.struct(F.col("target").alias("node"), F.lit(True).alias("is_dead_end")),
    )
    is_dangling = F.bool_and("is_dead_end").alias("is_dead_end")
    nodes, counts = measured_checkpoint(
        links.select(F.inline(endpoints)).groupBy("node").agg(is_dangling),
        nodes=F.count("*"),
        dead_ends=F.count_if("is_dead_end"),
    )
    uniform_prob = 1 / max(counts.nodes, 1)

    transitions = checkpoint_by_key(
        _build_transitions(links, nodes, uniform_prob, damping), "source"
    )
    sink_score = links.sparkSession.range(1).select(
        F.lit(_DANGLING_SINK_ID), F.lit(counts.dead_ends * uniform_prob)
    )
    scores = nodes.select("node", F.lit(uniform_prob).alias("score")).union(sink_score)
    new_score = F.sum(F.col("score") * F.col("share") * damping + F.col("jump"))
    for step in range(1, iterations + 1):
        contributions = transitions.join(
            scores.withColumnRenamed("node", "source"), "source"
        )
        scores = contributions.groupBy("target").agg(new_score).toDF("node", "score")
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores.filter(F.col("node") != _DANGLING_SINK_ID)


def _build_transitions(
    links: DataFrame, nodes: DataFrame, uniform_prob: float, damping: float
) -> DataFrame:
    """Return links with a transition probability (`share`) and a constant teleport term (`jump`).

    Redistributing the scores of dangling nodes would need a global aggregation in every iteration.
    Instead, a virtual sink receives a copy of every contribution to a dangling node and links to
    all nodes. Each iteration is then a single join and sum.
    """
    probability = F.col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    graph_links = links.select(
        "source", "target", probability.alias("share"), F.lit(0.0).alias("jump")
    )
    sink_id = F.lit(_DANGLING_SINK_ID)
    from_sink = nodes.select(
        sink_id, "node", F.lit(uniform_prob), F.lit((1 - damping) * uniform_prob)
    )
    transitions = graph_links.union(from_sink)
    dangling_nodes = nodes.filter("is_dead_end").select(F.col("node").alias("target"))
    to_sink = transitions.join(dangling_nodes, "target", "left_semi").withColumn(
        "target", sink_id
    )
    sink_self_loop = links.sparkSession.range(1).select(
        sink_id, sink_id, F.lit(0.0), F.lit(0.0)
    )
    return transitions.unionByName(to_sink).union(sink_self_loop)


@iterative
def shortest_paths(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the minimum total `cost` (`distance`) from any origin `node` to each reachable node.

    `hops` is the fewest links among the minimum-cost paths. Costs must be non-negative. Each
    iteration extends only the paths improved by the previous one, until none improves.
    """
    links = checkpoint_by_key(
        links.selectExpr("source AS node", "target", "cost"), "node"
    )
    paths = origins.selectExpr(
        "node", "0L AS distance", "0 AS hops", "true AS improved"
    )
    shortest_path = F.min(F.struct("distance", "hops", "improved")).alias("path")
    while True:
        best_paths = paths.groupBy("node").agg(shortest_path).select("node", "path.*")
        best_paths, metrics = measured_checkpoint(
            best_paths, improved=F.count_if("improved")
        )
        if not metrics.improved:
            return best_paths.drop("improved")
        frontier_links = best_paths.filter("improved").join(links, "node")
        paths = best_paths.withColumn("improved", F.lit(False)).union(
            frontier_links.selectExpr(
                "target", "distance + cost", "hops + 1", "improved"
            )
        )
