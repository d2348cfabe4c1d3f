"""Near-duplicate document clustering using MinHash signatures and a Hamming join.

1. All documents with the same set of shingles are collapsed into one node.
2. The Hamming join puts nodes with close signatures into candidate groups.
3. Within a group, pairs with close signatures are verified against their full shingle sets. Only
   the texts of these nodes are read a second time.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    find_duplicate_indices,
    run_offsets,
)
from farelake.llm.components import label_components
from farelake.llm.frames import (
    temp_column_name,
    select_id_and_text,
    store,
    version_key,
    with_struct_fields,
    join_results,
)
from farelake.llm.hamming import SignatureScheme, find_hamming_edges
from farelake.llm.linking import BLOCK_MEMBERS, Test, find_spanning_edges
from farelake.llm.tasks import Columns, make_text_udf
from farelake.llm.words import TokenizedTexts
from farelake.operators.joins import Lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingles is at least `threshold`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace, with A to Z
    lowercased; a text with fewer words is one shingle. A lower threshold needs a `scheme` with a
    larger distance. `block_members` only affects how the work is partitioned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    scheme: SignatureScheme = SignatureScheme()
    block_members: int = BLOCK_MEMBERS

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0, up to 1"
            )

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        texts = [text.lower() for text in texts]
        hashes, _, counts = TokenizedTexts.of(texts).windows(self.shingle_words)
        sets = []
        for text, (start, end) in zip(
            texts, pairwise(lengths_to_offsets(counts).tolist()), strict=True
        ):
            if start < end:
                sorted_hashes = np.sort(hashes[start:end])
                sets.append(
                    sorted_hashes[
                        np.concatenate(
                            [[True], sorted_hashes[1:] != sorted_hashes[:-1]]
                        )
                    ]
                )
            else:
                normalized = b" ".join(text.split())
                sets.append(
                    np.array(
                        [xxhash.xxh3_64_intdigest(normalized)] if normalized else [],
                        np.uint64,
                    )
                )
        return sets

    def sketch(self, texts: list[bytes]) -> Columns:
        """Return the size, 128-bit digest and signature of each text's shingle set."""
        sets = self.shingle_sets(texts)
        return (
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            self.scheme.sign(sets),
        )

    def traits(self, texts: list[bytes]) -> Columns:
        """Serialize each text's signature followed by its full shingle set."""
        sets = self.shingle_sets(texts)
        pairs = zip(self.scheme.sign(sets), sets, strict=True)
        return [
            [
                signature + shingles.astype("<u8").tobytes()
                for signature, shingles in pairs
            ]
        ]

    def confirmation(self, features: list[bytes]) -> Test:
        """Build a test that signatures are close and Jaccard similarity meets the threshold."""
        is_close = self.scheme.closeness(
            [payload[: self.scheme.size] for payload in features]
        )
        sets = [
            np.frombuffer(payload, "<u8", offset=self.scheme.size)
            for payload in features
        ]
        sizes = np.array(list(map(len, sets)))
        bitmaps = _build_shared_shingle_bitmaps(np.concatenate(sets), sizes)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )

        def is_near_duplicate(index: int, candidates: np.ndarray) -> np.ndarray:
            is_match = is_close(index, candidates)
            close_indices = candidates[is_match]
            intersection_sizes = np.bitwise_count(
                bitmaps[close_indices] & bitmaps[index]
            ).sum(axis=1, dtype=np.int64)
            union_sizes = sizes[close_indices] + sizes[index] - intersection_sizes
            is_match[is_match] = (
                intersection_sizes * denominator >= union_sizes * numerator
            )
            return is_match

        return is_near_duplicate


def _build_shared_shingle_bitmaps(
    shingles: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build one bitmap row per set, with a bit for each shingle that occurs in multiple sets."""
    shared_indices = find_duplicate_indices(shingles)
    set_counts = np.diff(run_offsets(shingles[shared_indices]))
    bit_indices = segment_ids(set_counts)
    bitmaps = np.zeros((len(sizes), len(set_counts) // 64 + 1), np.uint64)
    flat_indices = segment_ids(sizes)[shared_indices] * bitmaps.shape[1] + (
        bit_indices >> 6
    )
    np.add.at(bitmaps.ravel(), flat_indices, 1 << (bit_indices & 63).view(np.uint64))
    return bitmaps


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and whether it is `kept`.

    The component id is the smallest `doc_id` in the connected component, and that document is kept.
    Texts are compared in full regardless of length; a null text or one with no words matches
    nothing. Rows that share an id are each evaluated on their own text. A row with a null id is
    matched like any other, and kept only if no row in its cluster has an id.
    """
    return _assign_clusters(docs, config).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `cluster_near_duplicates` cluster: any one with the smallest id."""
    join_key = version_key()
    clustered = (
        _assign_clusters(docs, config)
        .dropna(subset="label")
        .select(*join_key, "label", "kept")
    )
    temp_col = temp_column_name()
    annotated = join_results(
        docs,
        clustered.distinct(),
        join_key,
        lambda matched: F.struct(matched.alias(temp_col)),
    )
    representatives = annotated.filter(F.col(temp_col).kept).dropDuplicates([temp_col])
    return annotated.filter(F.isnull(temp_col)).union(representatives).drop(temp_col)


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return cluster assignments with each row's version key and a `label` for multi-row clusters."""
    join_key = version_key()
    texts = select_id_and_text(docs).withColumns(join_key)
    sketch_udf = make_text_udf(
        config.sketch, "n_shingles long, digest binary, signature binary"
    )
    sketches = store(with_struct_fields(texts, sketch_udf("text")).drop("text"))
    nodes = store(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "signature")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            *(F.first(name).alias(name) for name in join_key),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    candidate_groups = label_components(
        find_hamming_edges(nodes, config.scheme, config.block_members)
    )
    candidate_nodes = nodes.join(
        candidate_groups.withColumnRenamed("label", "group"), "node"
    )
    candidate_lookup = Lookup(candidate_nodes.select(*join_key, "node", "group"))
    candidate_texts = (
        candidate_lookup.attach(texts, list(join_key))
        .dropna(subset="node")
        .dropDuplicates(["node"])
    )
    features_udf = make_text_udf(config.traits, "traits binary")
    members = with_struct_fields(candidate_texts, features_udf("text")).select(
        "group", "node", "traits"
    )
    edges = find_spanning_edges(members, config.confirmation, config.block_members)

    clustered_nodes = store(
        nodes.join(label_components(edges), "node", "left")
        .filter("label IS NOT NULL OR copies > 1")
        .select("digest", "first_id", F.coalesce("label", "node").alias("label"))
    )
    representatives = Lookup(
        clustered_nodes.groupBy("label").agg(F.min("first_id").alias("leader"))
    )
    clusters = Lookup(
        representatives.attach(clustered_nodes.drop("first_id"), ["label"])
    )
    component_id = F.coalesce("leader", "doc_id")
    return clusters.attach(sketches.drop("signature"), ["digest"]).withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )
