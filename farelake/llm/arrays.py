"""NumPy building blocks for the work inside tasks: hashing, runs and ranges."""

import numpy as np
from numpy.typing import ArrayLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer. Different integers get different hashes."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_rows(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of some integer columns."""
    hashes = hash_integers(first)
    for column in others:
        hashes = hash_integers(hashes + column.astype(np.uint64))
    return hashes


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Where parts of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of parts of these lengths, the number of its part."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags between each two neighbouring bounds."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values[: bounds[-1]], bounds[filled], dtype=np.int64)
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in any of the half-open ranges, which may overlap."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(change[:size]) > 0


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable `argsort` of integers that aren't negative.

    Where the keys leave room for their places in 64 bits, the two are sorted as one number, which
    is several times faster.
    """
    place_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + place_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64) << place_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return (packed & (1 << place_bits) - 1).view(np.int64)


def find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """The places of the hashes that occur more than once, those of equal hashes side by side."""

    def with_company(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        sorted_keys = keys[places]
        is_tied = np.zeros(len(places) + 1, bool)
        is_tied[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
        return places[is_tied[1:] | is_tied[:-1]]

    # Shortened hashes sort fast, and nearly always tell all the different ones apart.
    short = hashes & (2**64 - 1 >> len(hashes).bit_length())
    places = with_company(stable_argsort(short), short)
    if len(run_offsets(short[places])) == len(run_offsets(hashes[places])):
        return places
    return with_company(places[stable_argsort(hashes[places])], hashes)
