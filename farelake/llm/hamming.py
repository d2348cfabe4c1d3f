"""A multi-index Hamming join of b-bit MinHash signatures.

Each signature is split into chunks. If two signatures have more than `chunk_errors` mismatches in
every chunk, their Hamming distance is at least `chunks * (chunk_errors + 1)`. Any closer pair must
therefore have a chunk with at most `chunk_errors` mismatches. Each chunk is indexed once for every
way of masking that many positions, so such a pair is guaranteed to share a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import lengths_to_offsets, hash_integers
from farelake.llm.linking import BLOCK_MEMBERS, Test, find_spanning_edges
from farelake.llm.tasks import Columns, map_batches, hash_repartition, num_tasks_for
from farelake.operators.joins import Lookup

_SYMBOL_DTYPE = np.dtype("<u2")
_SIGNATURES_PER_TASK = 10_000


@dataclass(frozen=True)
class SignatureScheme:
    """Signatures of `chunks * chunk_length` MinHash values, each truncated to its lowest `bits`.

    The default has 100 positions and finds all pairs within Hamming distance 39. The probability of
    exceeding that distance is 4 in a million at Jaccard similarity 0.8, and 1 in a billion at 0.85.
    """

    chunks: int = 20
    chunk_length: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (0 <= self.chunk_errors < self.chunk_length and 1 <= self.bits <= 16):
            raise ValueError(
                "A chunk must be longer than its errors, and a place has 1 to 16 bits"
            )

    @property
    def length(self) -> int:
        """The number of positions in a signature."""
        return self.chunks * self.chunk_length

    @property
    def size(self) -> int:
        """The number of bytes in a signature."""
        return self.length * _SYMBOL_DTYPE.itemsize

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which a pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def sign(self, hash_sets: list[np.ndarray]) -> list[bytes]:
        """Compute the signature of each set of 64-bit hashes. Empty sets get all zeros."""
        sizes = np.array([len(hash_set) for hash_set in hash_sets])
        non_empty = np.flatnonzero(sizes)
        hashes = np.concatenate(hash_sets).astype(np.uint32)
        offsets = lengths_to_offsets(sizes)[non_empty]
        symbols = np.zeros((len(hash_sets), self.length), _SYMBOL_DTYPE)
        for position, multiplier in enumerate(
            hash_integers(np.arange(self.length)).astype(np.uint32) | 1
        ):
            min_hashes = np.minimum.reduceat(hashes * multiplier, offsets)
            symbols[non_empty, position] = min_hashes & 2**self.bits - 1
        return [signature.tobytes() for signature in symbols]

    def keys(self, signatures: list[bytes]) -> np.ndarray:
        """Return a row of bucket keys for each signature."""
        position_hashes = hash_integers(
            self._symbols(signatures) + (np.arange(self.length) << self.bits)
        )
        chunks = position_hashes.reshape(-1, self.chunks, self.chunk_length)
        subsets = combinations(
            range(self.chunk_length), self.chunk_length - self.chunk_errors
        )
        return np.hstack([chunks[:, :, subset].sum(axis=2) for subset in subsets]).view(
            np.int64
        )

    def closeness(self, signatures: list[bytes]) -> Test:
        """Return a predicate that checks whether signatures are within `max_distance`."""
        symbols = self._symbols(signatures)
        max_distance = self.max_distance
        return (
            lambda index, candidates: (symbols[candidates] != symbols[index]).sum(
                axis=1
            )
            <= max_distance
        )

    def _symbols(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), _SYMBOL_DTYPE).reshape(
            -1, self.length
        )


def find_hamming_edges(
    signatures: DataFrame, scheme: SignatureScheme, block_size: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `max_distance`.

    `signatures` is a materialized table with a unique `node` and its `signature`. Bucket sizes are
    counted first, so signatures are only shuffled to buckets with multiple members. Similar
    signatures share many buckets, so buckets with identical members are deduplicated.
    """
    signatures = signatures.select("node", F.col("signature").alias("traits"))
    num_tasks = num_tasks_for(
        signatures.sparkSession, signatures.count(), _SIGNATURES_PER_TASK
    )

    def explode_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys = scheme.keys(batch["traits"].to_pylist())
            yield keys.ravel(), np.repeat(batch["node"].to_numpy(), keys.shape[1])

    index = map_batches(
        hash_repartition(signatures, num_tasks, "node"),
        explode_bucket_keys,
        "group long, node long",
    )
    membership_aggs = F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias(
        "roster"
    )
    candidate_buckets = index.groupBy("group").agg(*membership_aggs).filter("size > 1")
    distinct_buckets = Lookup(
        candidate_buckets.groupBy("size", "roster").agg(F.min("group").alias("group"))
    )
    members = distinct_buckets.attach(
        index, ["group"], {"group": "group", "size": "size"}
    ).dropna()
    member_signatures = members.select("group", "node").join(signatures, "node")
    return find_spanning_edges(member_signatures, scheme.closeness, block_size)
