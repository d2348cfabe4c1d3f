"""Tests comparing Hamming joins, components and near-duplicate clusters with brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from farelake.llm.components import label_components
from farelake.llm.hamming import SignatureScheme, find_hamming_edges
from farelake.llm.linking import find_spanning_edges
from farelake.llm.near_duplicates import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    documents,
    with_conflicting_columns,
    disable_broadcast_joins,
    generate_words,
)
from tests.support import values


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_max_distance_always_share_a_bucket(errors):
    scheme = SignatureScheme(6, 5, errors)
    rng = np.random.default_rng(0)
    signature = rng.integers(0, 2**16, scheme.length).astype("<u2")

    def shares_a_bucket(changed_positions):
        modified = signature.copy()
        modified[changed_positions] += 1
        original_keys, modified_keys = scheme.keys(
            [signature.tobytes(), modified.tobytes()]
        )
        return bool(set(original_keys) & set(modified_keys))

    spread_positions = [chunk * 5 + i for chunk in range(6) for i in range(errors + 1)]
    assert len(spread_positions) == scheme.max_distance + 1 and not shares_a_bucket(
        spread_positions
    )
    assert all(
        shares_a_bucket(list(subset))
        for subset in combinations(spread_positions, scheme.max_distance)
    )
    assert all(
        shares_a_bucket(rng.permutation(30)[: scheme.max_distance]) for _ in range(500)
    )


def test_signature_distance_distribution_matches_independent_hashes():
    scheme = SignatureScheme()
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (4000, 50), np.uint64)
    left_signatures, right_signatures = (
        np.frombuffer(b"".join(scheme.sign(list(sets))), "<u2").reshape(4000, -1)
        for sets in (unions[:, :45], unions[:, 5:])
    )
    distances = (left_signatures != right_signatures).sum(axis=1)
    assert distances.mean() == pytest.approx(20, abs=0.3)
    assert distances.std() == pytest.approx(4, abs=0.2)
    assert distances.max() <= scheme.max_distance


def test_hamming_join_components_match_brute_force(spark):
    scheme = SignatureScheme(chunks=2, chunk_length=5, chunk_errors=1, bits=2)
    symbols = (
        np.random.default_rng(1).integers(0, 4, (300, scheme.length)).astype("<u2")
    )
    rows = [(node, signature.tobytes()) for node, signature in enumerate(symbols)]
    close_pairs = [
        (src, dst)
        for src, dst in combinations(range(300), 2)
        if (symbols[src] != symbols[dst]).sum() <= scheme.max_distance
    ]
    signatures = spark.createDataFrame(rows, "node long, signature binary")
    assert len(find_connected_components(close_pairs)) > 20
    assert find_connected_components(
        find_hamming_edges(signatures, scheme).collect()
    ) == find_connected_components(close_pairs)


def make_proximity_matcher(max_distance):
    """Return a matcher that links nodes whose numeric `traits` differ by at most `max_distance`."""

    def make_predicate(traits):
        numbers = np.array(list(map(int, traits)))
        return (
            lambda index, candidates: np.abs(numbers[candidates] - numbers[index])
            <= max_distance
        )

    return make_predicate


def create_single_group_df(spark, node_ids):
    rows = [(0, node_id, b"%d" % node_id) for node_id in node_ids]
    return spark.createDataFrame(rows, "group long, node long, traits binary")


def test_splitting_a_group_into_blocks_preserves_connectivity(spark):
    node_ids = random.Random(0).sample(range(500), 300)
    edges = find_spanning_edges(
        create_single_group_df(spark, node_ids),
        make_proximity_matcher(2),
        block_members=25,
    )
    expected = [
        (src, dst) for src, dst in combinations(node_ids, 2) if abs(src - dst) <= 2
    ]
    assert find_connected_components(edges.collect()) == find_connected_components(
        expected
    )


def test_large_duplicate_group_yields_about_one_edge_per_node(spark):
    edges = find_spanning_edges(
        create_single_group_df(spark, range(3000)),
        make_proximity_matcher(3000),
        block_members=200,
    )
    assert edges.count() < 3400
    assert values(label_components(edges).groupBy("label").count(), "count") == [3000]


def test_labels_chain_star_and_pair_components_across_tasks(spark):
    edges = [(i, i + 1) for i in range(-150, 150)] + [
        (2**62, 1000 + i) for i in range(200)
    ]
    edges += [(2000 + i, 3000 + i) for i in range(40)] * 2
    labels = label_components(
        spark.createDataFrame(edges, "node long, other long"), 120
    ).collect()
    assert len(labels) == 582 and len({label for _, label in labels}) == 42
    assert find_connected_components(labels) == find_connected_components(edges)


@pytest.mark.parametrize("size", [2, 5])
def test_clusters_match_brute_force_near_threshold(spark, size):
    rng = random.Random(size)
    texts = [generate_words(seed, 30 * size) for seed in range(4)]
    while len(texts) < 250:
        variant = list(rng.choice(texts[:40]))
        for _ in range(rng.randrange(6)):
            variant[rng.randrange(len(variant))] = f"edit{rng.randrange(50)}"
        texts.append(variant)
    shingles = [
        {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        for words in texts
    ]
    edges = [
        (src, dst)
        for src, dst in combinations(range(250), 2)
        if 5 * len(shingles[src] & shingles[dst])
        >= 4 * len(shingles[src] | shingles[dst])
    ]
    component_ids = {i: i for i in range(250)} | {
        i: min(nodes) for nodes in find_connected_components(edges) for i in nodes
    }
    assert 20 < len(set(component_ids.values())) < 150

    with disable_broadcast_joins(spark):
        clusters = cluster_near_duplicates(
            documents(spark, texts), SimilarityConfig(size, block_members=20)
        )
        expected = [
            (i, len(shingles[i]), component_ids[i], component_ids[i] == i)
            for i in range(250)
        ]
        assert values(clusters) == expected


def test_similarity_threshold_is_inclusive(spark):
    words = generate_words(0, 104)
    clusters = cluster_near_duplicates(
        documents(spark, [words, words[:84], words[21:]])
    )
    assert values(clusters) == [(0, 100, 0, True), (1, 80, 0, False), (2, 79, 2, True)]


def test_clustering_and_deduplication_handle_edge_cases(spark):
    long_doc = generate_words(1, 200_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "Two  words"),
        (4, "two\twords"),
        (None, "TWO WORDS"),
    ]
    rows += [(5, "twice"), (5, "twice"), (5, "other"), (None, "no id")]
    rows += [
        (6, long_doc),
        (7, long_doc[:-1000]),
        (8, long_doc[:100_000] + generate_words(2, 100_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "component_id")
    assert values(cluster_near_duplicates(docs), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 3, False),
        *((doc_id, doc_id, True) for doc_id in (1, 2, 3)),
        (4, 3, False),
        *((doc_id, doc_id, True) for doc_id in (5, 5, 5, 6)),
        (7, 6, False),
        (8, 8, True),
    ]
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [None, 1, 2, 3, 5, 5, 6, 8]
    assert_preserves_conflicting_columns(deduplicated_df.drop("text").collect())
