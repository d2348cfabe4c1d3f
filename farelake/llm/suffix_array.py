"""A word-level suffix array over one shard of texts, with vectorized search."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from farelake.llm.words import TokenizedTexts

_ABSENT = -1


class Queries(NamedTuple):
    """Dictionary-encoded query texts. Each word starts a suffix whose length is in `remaining`."""

    vocabulary: pa.Array
    symbols: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> Self:
        """Build a query for every suffix of the texts, ordered by start position."""
        encoded = words.spellings().dictionary_encode()
        remaining = np.repeat(words.counts, words.counts) - concat_ranges(
            0, words.counts
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), remaining)


class Matches(NamedTuple):
    """The match length in words and the matching suffix array range for each query suffix."""

    lengths: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SuffixArray:
    """A suffix array built by prefix doubling. `places` holds the start positions in suffix order.

    The rank of a position at level k is the number of suffixes whose first 2**k words sort before
    its own. All levels are stored so that a search can compare 2**k words in one step. Each text
    starts at its offset in `bounds` and ends with a unique sentinel, which no match can cross.
    """

    def __init__(self, words: TokenizedTexts):
        encoded = words.spellings().dictionary_encode()
        sentinels = len(encoded.dictionary) + np.arange(len(words.counts))
        keys = np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinels)
        self.bounds = lengths_to_offsets(words.counts + 1)
        self.places = np.arange(len(keys))
        self._vocabulary = encoded.dictionary
        self._word_ranks = lengths_to_offsets(np.bincount(keys))
        self._levels: list[np.ndarray] = []

        ranks = np.zeros(len(keys), np.int32)
        tied_indices = np.arange(len(keys))
        while tied_indices.size:
            order = stable_argsort(keys)
            positions = self.places[tied_indices] = self.places[tied_indices[order]]
            bounds = run_offsets(keys[order])
            sizes = np.diff(bounds)
            ranks = ranks.copy()
            ranks[positions] = np.repeat(tied_indices[bounds[:-1]], sizes)
            is_tied = np.repeat(sizes > 1, sizes)
            tied_indices = tied_indices[is_tied]
            positions = positions[is_tied]
            next_ranks = ranks[positions + 2 ** len(self._levels)]
            keys = ranks[positions].astype(np.int64) * len(ranks) + next_ranks
            self._levels.append(ranks)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = self.bounds.searchsorted(positions, "right") - 1
        return text_indices, positions - self.bounds[text_indices]

    def rank(self, queries: Queries) -> list[np.ndarray]:
        """Return the ranks of the query suffixes at every level with at least one match."""
        vocab_indices = (
            pc.index_in(self._vocabulary, queries.vocabulary)
            .fill_null(_ABSENT)
            .to_numpy()
        )
        shared_ids = np.flatnonzero(vocab_indices != _ABSENT)
        word_ranks = np.full(len(queries.vocabulary), _ABSENT)
        word_ranks[vocab_indices[shared_ids]] = self._word_ranks[shared_ids]

        levels, ranks = [], word_ranks[queries.symbols]
        while (ranks != _ABSENT).any():
            level, span = len(levels), 2 ** len(levels)
            levels.append(ranks)
            starts = np.flatnonzero(
                (ranks != _ABSENT) & (queries.remaining >= 2 * span)
            )
            starts = starts[ranks[starts + span] != _ABSENT]
            lows = ranks[starts]
            upper_bounds = np.full(len(starts), len(self.places))
            highs = self._first_from(
                lows + 1, level, np.zeros_like(starts), lows, upper_bounds
            )
            offsets = np.full_like(starts, span)
            lows, highs = self._narrow(
                ranks[starts + span], level, offsets, lows, highs
            )
            ranks = np.full_like(ranks, _ABSENT)
            ranks[starts] = np.where(lows < highs, lows, _ABSENT)
        return levels

    def longest_matches(
        self, query_ranks: list[np.ndarray], limits: np.ndarray
    ) -> Matches:
        """Find the longest matching prefix of each ranked suffix, capped at `limits` words."""
        lengths = np.zeros_like(limits)
        lows = np.zeros_like(limits)
        highs = np.full_like(limits, len(self.places))
        for level, ranks in reversed(list(enumerate(query_ranks))):
            starts = np.flatnonzero(lengths + 2**level <= limits)
            starts = starts[ranks[starts + lengths[starts]] != _ABSENT]
            targets = ranks[starts + lengths[starts]]
            low, high = self._narrow(
                targets, level, lengths[starts], lows[starts], highs[starts]
            )
            has_match = low < high
            extended = starts[has_match]
            lengths[extended] += 2**level
            lows[extended], highs[extended] = low[has_match], high[has_match]
        return Matches(lengths, lows, highs)

    def _narrow(
        self, targets: np.ndarray, level: int, *ranges: np.ndarray
    ) -> list[np.ndarray]:
        """Narrow each range to the suffixes that have the target rank at the given offset."""
        return [
            self._first_from(ranks, level, *ranges) for ranks in (targets, targets + 1)
        ]

    def _first_from(
        self, targets: np.ndarray, level: int, *ranges: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the lower bound of its target rank at the given offset.

        The suffixes in a range must share a common prefix up to that offset.
        """
        offsets, lows, highs = ranges
        ranks = self._levels[min(level, len(self._levels) - 1)]
        lows, highs = lows.copy(), highs.copy()
        active = np.flatnonzero(lows < highs)
        while active.size:
            mids = (lows[active] + highs[active]) >> 1
            is_before = ranks[self.places[mids] + offsets[active]] < targets[active]
            lows[active[is_before]] = mids[is_before] + 1
            highs[active[~is_before]] = mids[~is_before]
            active = active[lows[active] < highs[active]]
        return lows
