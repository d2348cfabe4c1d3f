"""Connected components for graphs of any size, using iterative edge contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import hash_rows
from farelake.llm.frames import store, materialize_with_metrics
from farelake.llm.tasks import Columns, map_buckets, num_partitions_for
from farelake.operators.joins import Lookup

LINKS_PER_TASK = 1_000_000


def label_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each `node` with a `label`, the id of a representative of its connected component.

    `links` is an edge list with columns `node` and `other`. Edges are hash-partitioned evenly, even
    for high-degree nodes. Each task contracts its local components to roots chosen by random
    priority. When a node gets several roots, they are linked, and this smaller graph is labelled
    recursively. The random priorities shrink chains by a roughly constant fraction each round.
    """
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    links, stats = materialize_with_metrics(
        links.select(*endpoints).distinct(), links=F.count("*")
    )
    num_partitions = num_partitions_for(stats.links, links_per_task)
    contract = partial(_contract_edges, seed=seed)
    schema = "node long, label long, lot long"
    roots = map_buckets(
        links, F.xxhash64("node", "other"), num_partitions, contract, schema
    )
    if num_partitions == 1:
        return store(roots.drop("lot"))

    root = F.min_by("label", "lot").alias("root")
    all_roots = F.collect_set("label").alias("roots")
    parents = store(roots.groupBy("node").agg(root, all_roots))
    root_links = parents.select(
        F.col("root").alias("node"), F.explode("roots").alias("other")
    )
    labels = Lookup(
        label_components(root_links.filter("node != other"), links_per_task, seed + 1)
    )
    labelled = labels.attach(
        parents.drop("roots"), ["root"], {"node": "root", "label": "label"}
    )
    return store(labelled.select("node", F.coalesce("label", "root").alias("label")))


def _contract_edges(links: pa.RecordBatch, seed: int) -> Iterator[Columns]:
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    priorities = hash_rows(endpoints, np.full_like(endpoints, seed)).view(np.int64)
    priorities, indices, inverse = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    roots = np.arange(len(priorities))
    edges = inverse.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    nodes = endpoints[indices]
    yield nodes, nodes[roots], priorities[roots]
