"""Vectorized word tokenization and hashing for batches of UTF-8 texts."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    hash_integers,
    concat_ranges,
)

# The same ASCII whitespace that `bytes.split` and `bytes.strip` use.
WHITESPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def isin_bytes(data: bytes, byte_values: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that are in `byte_values`."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_values)] = True
    return np.frombuffer(data.translate(lookup_table.tobytes()), bool)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as byte ranges in the concatenated `data` buffer.

    `bounds` holds the word offsets of the texts, and `byte_bounds` holds their byte offsets.
    """

    data: bytes
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> Self:
        """Split texts on runs of `separators`, which must include the space character."""
        data = b" ".join([b"", *texts, b" " * 7])
        is_separator = isin_bytes(data, separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        byte_bounds = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            data,
            separators,
            starts,
            ends,
            starts.searchsorted(byte_bounds),
            byte_bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        word_bytes = self.data.translate(None, self.separators)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in eight-byte chunks."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        first_chunks = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = hash_integers(first_chunks + lengths.view(np.uint64) * GOLDEN_RATIO)

        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        offsets = concat_ranges(1, extra_chunk_counts) * 8
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        extra_chunks = chunks[self.starts[word_indices] + offsets] & masks
        hashes[long_word_indices] += np.add.reduceat(
            hash_integers(extra_chunks + hash_integers(offsets)),
            lengths_to_offsets(extra_chunk_counts)[:-1],
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, first-word indices and per-text counts of all `size`-word n-grams."""
        ngram_counts = np.maximum(self.counts - size + 1, 0)
        ngram_starts = concat_ranges(self.bounds[:-1], ngram_counts)
        word_hashes = np.append(self.hashes(), np.zeros(size, np.uint64))
        rolling_hashes = word_hashes[:-size].copy()
        for offset in range(1, size):
            rolling_hashes *= GOLDEN_RATIO
            rolling_hashes += word_hashes[offset : offset - size]
        return hash_integers(rolling_hashes[ngram_starts]), ngram_starts, ngram_counts
