"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths of its chunks. Chunks are placed longest first, each into the best-fitting sequence
among those with enough remaining capacity in all three.

Chunks are hash-partitioned into groups that are packed independently. Every group has the corpus's
length distribution, and wastes about one more sequence than global packing would.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import segment_ids, concat_ranges
from farelake.llm.frames import (
    temp_column_name,
    select_id_and_text,
    materialize_with_metrics,
    with_struct_fields,
)
from farelake.llm.tasks import (
    Columns,
    as_bytes,
    map_batches,
    map_buckets,
    num_partitions_for,
    iter_text_blocks,
)
from farelake.llm.tokens import TOKEN_DTYPE, TextEncoder

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BLOCK_BYTES = 2**20
_ROWS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class SequenceLimits:
    """Sequence capacities and the heuristic used to choose a sequence for each chunk.

    Sizes are normalized by the capacities, with `weights` in the same order. `residual_norm` picks
    the sequence left with the least capacity; `dot_product` picks the one whose remaining capacity
    vector best aligns with the chunk's. The default weights prioritize filling the token capacity.
    """

    tokens: int = 2048
    documents: int = 128
    attention_cost: int | None = None
    choice: Literal["residual_norm", "dot_product"] = "residual_norm"
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if min(self.capacities) < 1 or self.choice not in (
            "residual_norm",
            "dot_product",
        ):
            raise ValueError(
                "Capacities start at 1; the choice is residual_norm or dot_product"
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        """The token, document and attention limits. Attention defaults to one full chunk's cost."""
        cost = self.tokens**2 if self.attention_cost is None else self.attention_cost
        return self.tokens, self.documents, cost

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length, in tokens, that fits into an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacities[2]))


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, chunk_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split it into chunks of up to `chunk_tokens`.

    A chunk has `doc_id`, its index `piece`, its `start` and `length` in tokens, and its `ids` as
    little-endian 32-bit integers. A null or empty text yields just the EOS id. Every row yields its
    own chunks, even if its id is null or duplicated. Executors don't need the tokenizer file.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    eos_suffix = np.array([eos_id], TOKEN_DTYPE).tobytes()
    chunk_bytes = chunk_tokens * TOKEN_DTYPE.itemsize

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json)
            for rows, texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                encoded = [ids + eos_suffix for ids in encoder.encode(texts)]
                chunk_counts = np.array(
                    [math.ceil(len(ids) / chunk_bytes) for ids in encoded]
                )
                doc_indices = segment_ids(chunk_counts)
                chunk_indices = concat_ranges(0, chunk_counts)
                starts = zip(
                    doc_indices.tolist(),
                    (chunk_indices * chunk_bytes).tolist(),
                    strict=True,
                )
                chunks = [
                    encoded[doc_index][start : start + chunk_bytes]
                    for doc_index, start in starts
                ]
                lengths = [len(chunk) // TOKEN_DTYPE.itemsize for chunk in chunks]
                doc_ids = batch["doc_id"][rows].take(doc_indices)
                yield doc_ids, chunk_indices, chunk_indices * chunk_tokens, lengths, chunks

    return map_batches(
        select_id_and_text(docs).withColumn("text", as_bytes("text")),
        chunk_batches,
        _CHUNKS_SCHEMA,
    )


def pack_chunks(
    chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    group_pieces: int = 10_000,
) -> DataFrame:
    """Pack chunks by `length`, adding each one's `sequence_id` and its `offset` in that sequence.

    Offsets are contiguous from 0. Ties are broken by a hash of the whole row, so distinct rows are
    packed the same way regardless of partitioning; duplicate rows are separate chunks. A length
    that is null, below 1 or above `limits.longest_piece` raises an error.
    """
    rows = chunks.select(F.struct("*").alias("row"), F.xxhash64("*").alias("lot"))
    rows, metrics = materialize_with_metrics(rows, pieces=F.count("*"))
    # Duplicate rows share a hash, so salt it to spread them across the groups.
    rows = map_batches(
        rows.sortWithinPartitions("lot"),
        _disambiguate_duplicate_hashes,
        rows.schema.toDDL(),
    )
    num_groups = num_partitions_for(metrics.pieces, group_pieces)
    pack_group = partial(_pack_group, limits=limits, groups=num_groups)
    schema = f"{rows.select('row').schema.toDDL()}, place struct<sequence_id: long, offset: long>"
    temp_col = temp_column_name()
    packed = map_buckets(rows, F.col("lot"), num_groups, pack_group, schema)
    return with_struct_fields(
        packed.select("row.*", F.col("place").alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Place chunks in the given order and return their zero-based sequence indices and offsets."""
    capacities = np.array(limits.capacities)
    scale = (np.sqrt(limits.weights) / capacities)[:, None]
    remaining = np.repeat(capacities[:, None], len(lengths), axis=1)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)[:, :, None]
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_open = 0
    for chunk_index, demand in enumerate(demands):
        target = num_open
        candidates = np.flatnonzero((remaining[:, :num_open] >= demand).all(axis=0))
        if candidates.size:
            costs = _placement_costs(
                remaining.take(candidates, axis=1) * scale,
                demand * scale,
                limits.choice,
            )
            target = candidates[costs.argmin()]
        sequences[chunk_index], offsets[chunk_index] = (
            target,
            limits.tokens - remaining[0, target],
        )
        remaining[:, target] -= demand[:, 0]
        num_open = max(num_open, target + 1)
    return sequences, offsets


def _placement_costs(
    remaining: np.ndarray, demand: np.ndarray, heuristic: str
) -> np.ndarray:
    if heuristic == "residual_norm":
        return np.square(remaining - demand).sum(axis=0)
    return -(remaining * demand).sum(axis=0) / np.linalg.norm(remaining, axis=0)


def _disambiguate_duplicate_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Salt each hash that equals the previous row's by adding a globally unique row number."""
    row_offset = TaskContext.get().partitionId() * _ROWS_PER_PARTITION
    prev_hash = None
    for batch in batches:
        hashes = batch["lot"].to_numpy()
        is_duplicate = np.append(hashes[0] == prev_hash, hashes[1:] == hashes[:-1])
        yield batch["row"], hashes + is_duplicate * np.arange(
            row_offset, row_offset + len(hashes)
        )
        row_offset = row_offset + len(hashes)
        prev_hash = hashes[-1]


def _pack_group(
    rows: pa.RecordBatch, limits: SequenceLimits, groups: int
) -> Iterator[Columns]:
    lengths = rows["row"].field("length").fill_null(0).to_numpy().astype(np.int64)
    if not 1 <= lengths.min() <= lengths.max() <= limits.longest_piece:
        raise ValueError(f"Pieces must have 1 to {limits.longest_piece} tokens")
    hashes = rows["lot"].to_numpy()
    order = np.lexsort((hashes, -lengths))
    sequences, offsets = best_fit(lengths[order], limits)
    placements = [sequences * groups + hashes[0] % groups, offsets]
    yield rows["row"].take(order), pa.StructArray.from_arrays(
        placements, ["sequence_id", "offset"]
    )
