"""Count neighbouring trips: those with a nearby pickup and dropoff within a time window.

Trips are indexed in a k-d tree that splits each cell along its widest axis and keeps its trips
sorted by time. A cell entirely within the search radius takes two binary searches to count and two
more to find the trip nearest in time. Cells outside the radius are pruned. Only cells on the
boundary are expanded or compared trip by trip.
"""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SMALL_CELL_THRESHOLD = 12
_BATCH_SIZE = 20_000
_NO_MATCH = np.iinfo(np.int64).max


class Trips(NamedTuple):
    """Trip IDs, times and `places`, whose six rows hold the pickup and dropoff unit vectors."""

    ids: np.ndarray
    times: np.ndarray
    places: np.ndarray

    def take(self, indices: np.ndarray) -> "Trips":
        """Return the trips at the given indices."""
        return Trips(*(values.take(indices, axis=-1) for values in self))


class NeighbourMatches(NamedTuple):
    """The neighbour count of each query trip, with the time gap and ID of its best match."""

    counts: np.ndarray
    gaps: np.ndarray
    ids: np.ndarray

    def offer(self, query_idx: np.ndarray, gaps: np.ndarray, ids: np.ndarray) -> None:
        """Update each query's best match, preferring the smallest time gap, then the lowest ID."""
        previous_gaps = self.gaps[query_idx]
        np.minimum.at(self.gaps, query_idx, gaps)
        best_gaps = self.gaps[query_idx]
        self.ids[query_idx[best_gaps < previous_gaps]] = _NO_MATCH
        np.minimum.at(self.ids, query_idx[gaps == best_gaps], ids[gaps == best_gaps])


class _IndexLevel(NamedTuple):
    """Cell bounding boxes and sorted trip keys, encoded as cell * trip count + time rank."""

    lows: np.ndarray
    highs: np.ndarray
    timeline: np.ndarray


def _estimate_boundary_fractions(coords: np.ndarray, max_chord: float) -> np.ndarray:
    """Estimate how often consecutive trips are about `max_chord` apart at each axis's endpoint.

    Splitting on an endpoint where all trips are close, such as a taxi rank, would prune nothing.
    """
    distances = np.linalg.norm(np.diff(coords).reshape(2, 3, -1), axis=1)
    boundary_counts = (np.abs(distances - max_chord) < max_chord / 2).sum(axis=1)
    return np.repeat((boundary_counts + 1) / coords.shape[1], 3)[:, None]


class TripNeighbourIndex:
    """A k-d tree over one or more trips. `comparisons` counts the distance checks performed."""

    def __init__(self, trips: Trips, max_gap: int, max_chord: float):
        self._trips = trips.take(np.lexsort((trips.ids, trips.times)))
        self._max_gap = max_gap
        self._reach = max_chord * max_chord
        self._size = len(trips.ids)
        self._levels: list[_IndexLevel] = []
        self.comparisons = 0

        order = np.arange(self._size)
        weights = _estimate_boundary_fractions(self._trips.places, max_chord)
        for depth in range(
            ((self._size - 1) // _SMALL_CELL_THRESHOLD).bit_length() + 1
        ):
            bounds = np.arange(2**depth + 1) * self._size >> depth
            cells = np.repeat(np.arange(2**depth), np.diff(bounds))
            coords = self._trips.places.take(order, axis=1)
            lows, highs = (
                op.reduceat(coords, bounds[:-1], 1) for op in (np.minimum, np.maximum)
            )
            self._levels.append(
                _IndexLevel(lows, highs, np.sort(cells * self._size + order))
            )
            split_axes = ((highs - lows) * weights).argmax(axis=0)[cells]
            order = order[
                np.lexsort((coords[split_axes, np.arange(self._size)], cells))
            ]

    def partners_of(self, queries: Trips) -> NeighbourMatches:
        """Find the neighbour count and best match for each query trip, excluding self-matches."""
        num_queries = len(queries.ids)
        self_matches = np.isin(queries.ids, self._trips.ids).astype(np.int64)
        matches = NeighbourMatches(
            -self_matches,
            np.full(num_queries, _NO_MATCH),
            np.full(num_queries, _NO_MATCH),
        )
        start_ranks = self._trips.times.searchsorted(queries.times - self._max_gap)
        end_ranks = self._trips.times.searchsorted(
            queries.times + self._max_gap, "right"
        )

        stack = [(0, np.argsort(queries.times), np.zeros(num_queries, np.int64))]
        while stack:
            depth, query_idx, cells = stack.pop()
            if len(query_idx) > _BATCH_SIZE:
                stack.append((depth, query_idx[_BATCH_SIZE:], cells[_BATCH_SIZE:]))
                query_idx = query_idx[:_BATCH_SIZE]
                cells = cells[:_BATCH_SIZE]
            lows, highs, timeline = self._levels[depth]
            coords = queries.places.take(query_idx, axis=1)
            below = lows.take(cells, axis=1) - coords
            above = coords - highs.take(cells, axis=1)
            intersects = self._is_near(np.maximum(below, above).clip(min=0))
            is_inside = self._is_near(np.minimum(below, above))[intersects]
            query_idx = query_idx[intersects]
            cells = cells[intersects]
            self.comparisons += len(intersects)

            start, end = timeline.searchsorted(
                cells * self._size + [start_ranks[query_idx], end_ranks[query_idx]]
            )
            should_expand = ~is_inside & (end - start > _SMALL_CELL_THRESHOLD)
            should_scan = ~is_inside & ~should_expand
            for handler, selected in (
                (self._count, is_inside),
                (self._compare, should_scan),
            ):
                selected = np.flatnonzero(selected & (end > start))
                handler(
                    matches,
                    queries,
                    timeline,
                    query_idx[selected],
                    start[selected],
                    end[selected],
                )
            if should_expand.any():
                children = np.concatenate(
                    [cells[should_expand] * 2, cells[should_expand] * 2 + 1]
                )
                stack.append(
                    (depth + 1, np.tile(query_idx[should_expand], 2), children)
                )
        return matches

    def _is_near(self, deltas: np.ndarray) -> np.ndarray:
        return (np.square(deltas).reshape(2, 3, -1).sum(axis=1) <= self._reach).all(
            axis=0
        )

    def _count(
        self,
        matches: NeighbourMatches,
        queries: Trips,
        timeline: np.ndarray,
        *spans: np.ndarray,
    ) -> None:
        """Count every trip in the timeline spans as a neighbour and update the best matches.

        The first trip at or after the query time may be the query itself, so check the next too.
        """
        query_idx, start, end = spans
        np.add.at(matches.counts, query_idx, end - start)
        times = self._trips.times
        cell_start = timeline[start] // self._size * self._size
        next_pos = timeline.searchsorted(
            cell_start + times.searchsorted(queries.times[query_idx])
        )
        prev_time = times[timeline[np.maximum(next_pos - 1, start)] - cell_start]
        prev_pos = timeline.searchsorted(cell_start + times.searchsorted(prev_time))
        for pos in (prev_pos, next_pos, next_pos + 1):
            self._offer(
                matches,
                queries,
                query_idx,
                timeline[np.minimum(pos, end - 1)] - cell_start,
            )

    def _compare(
        self,
        matches: NeighbourMatches,
        queries: Trips,
        timeline: np.ndarray,
        *spans: np.ndarray,
    ) -> None:
        query_idx, start, end = spans
        span, offset = np.nonzero(
            np.arange(_SMALL_CELL_THRESHOLD) < (end - start)[:, None]
        )
        query_idx = query_idx[span]
        ranks = timeline[start[span] + offset] % self._size
        deltas = self._trips.places.take(ranks, axis=1) - queries.places.take(
            query_idx, axis=1
        )
        is_near = self._is_near(deltas)
        self.comparisons += len(query_idx)
        np.add.at(matches.counts, query_idx[is_near], 1)
        self._offer(matches, queries, query_idx[is_near], ranks[is_near])

    def _offer(
        self,
        matches: NeighbourMatches,
        queries: Trips,
        query_idx: np.ndarray,
        ranks: np.ndarray,
    ) -> None:
        is_not_self = self._trips.ids[ranks] != queries.ids[query_idx]
        query_idx = query_idx[is_not_self]
        ranks = ranks[is_not_self]
        gaps = np.abs(self._trips.times[ranks] - queries.times[query_idx])
        matches.offer(query_idx, gaps, self._trips.ids[ranks])
