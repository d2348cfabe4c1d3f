"""Find trips that could have shared a cab.

Each trip is compared with trips that are close in pickup time and at both endpoints. A stuck meter
can record any number of trips on one exact route within minutes, making pairwise comparison
infeasible. Such a *hot key* (the `queue` column) is compared as a single group, and its partners
are then counted along its timeline. Many trips that are close but not identical form a *dense
block*, where partners are counted by whole cells of a neighbour index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import min_id_by
from farelake.functions.geo import (
    max_latitude_delta,
    max_longitude_delta,
    unit_chord,
    unit_vector,
    within_metres,
)
from farelake.functions.times import MICROS_PER_SECOND, epoch_micros
from farelake.operators.crowds import TripNeighbourIndex, Trips
from farelake.operators.joins import Lookup, find_hot_keys, salted_join
from farelake.operators.neighbours import (
    Axis,
    choose_block_size,
    assign_blocks,
    join_neighbour_candidates,
)
from farelake.operators.timelines import find_nearby_events, time_slot
from farelake.schema import COORDINATES, PICKUP_TIME
from farelake.sources.scratch import materialize

# Grouping key for hot key detection. A slot spans the maximum time gap between partners.
_QUEUE_KEY = (*COORDINATES, "passenger_count", "slot")
_TRIP_ENDPOINTS = ("pickup", "dropoff")


@dataclass(frozen=True)
class SharingRules:
    """Partner matching thresholds, plus partitioning settings that do not affect the result.

    Blocks span `block_size` times the thresholds. If unset, the size is chosen from trip density.
    About `queue_length` trips with the same route, passenger count and slot form a hot key, and
    about `crowd_size` other trips in one block make it dense. Each task processes `crowd_part`
    trips of a dense block.
    """

    max_seconds: int = 300
    max_metres: float = 300.0
    seats: int = 6
    block_size: float | None = None
    departures_per_task: int = 5_000
    queue_length: int = 1_000
    crowd_size: int = 5_000
    crowd_part: int = 200_000

    @property
    def max_gap(self) -> int:
        """`max_seconds` in microseconds."""
        return self.max_seconds * MICROS_PER_SECOND


DEFAULT_SHARING_RULES = SharingRules()


def shareable_trips(
    trips: DataFrame, rules: SharingRules = DEFAULT_SHARING_RULES
) -> DataFrame:
    """Return each trip that has partners, with the partner count and the nearest by pickup time.

    Partners start at about the same time and place, end at about the same place and fit into one
    cab together. Ties are broken by the lowest trip id.
    """
    trip_count, min_id, max_id = trips.agg(
        F.count("*"), F.min("trip_id"), F.max("trip_id")
    ).first()
    id_range = range(min_id, max_id + 1) if trip_count else range(0)
    # Fixed-size buffers let matches be aggregated as the join emits them, before any shuffle.
    aggs = (
        F.sum("partner_count").alias("partner_count"),
        F.min("gap").alias("gap"),
        min_id_by("other_trip_id", F.col("gap"), rules.max_gap, id_range).alias(
            "other_trip_id"
        ),
    )

    rides = trips.withColumn("at", epoch_micros(PICKUP_TIME))
    rides = rides.withColumn("slot", time_slot("at", rules.max_gap))
    hot_keys = find_hot_keys(rides, _QUEUE_KEY, rules.queue_length)
    hot_keys = Lookup(
        hot_keys.select(*_QUEUE_KEY, F.monotonically_increasing_id().alias("queue"))
    )
    rides = hot_keys.attach(rides.select("trip_id", "at", *_QUEUE_KEY), _QUEUE_KEY)

    matches = _find_matches(rides, hot_keys, trip_count, rules)
    if not hot_keys.is_empty:
        grouped = materialize(
            matches.groupBy("trip_id", "at", "queue", "other_queue").agg(*aggs)
        )
        hot_matches = _find_queue_matches(
            rides, grouped.filter(F.isnotnull("other_queue")), rules
        )
        matches = grouped.filter(F.isnull("other_queue"))
        matches = matches.unionByName(hot_matches, allowMissingColumns=True)
    return (
        matches.groupBy("trip_id")
        .agg(*aggs)
        .filter("partner_count > 0")
        .select(
            "trip_id", "partner_count", F.col("other_trip_id").alias("best_partner_id")
        )
    )


def _find_matches(
    rides: DataFrame, hot_keys: Lookup, count: int, rules: SharingRules
) -> DataFrame:
    """Pair each ride with its partners outside hot keys and with hot keys that may hold partners.

    Blocking on time and both endpoints keeps a busy cab rank from becoming a single block.
    Locations are carried as unit vectors, so distance checks need no trigonometry. Partners in a
    dense block are collapsed into one row with the best partner and the partner count.
    """
    degrees = max_latitude_delta(rules.max_metres)
    slot_length = max(rules.max_gap, 1)
    axes = [Axis("at", F.lit(rules.max_gap), slot_length)]
    payload = {
        name: F.col(name) for name in ("trip_id", "at", "passenger_count", "queue")
    }
    for end in _TRIP_ENDPOINTS:
        lat_col = f"{end}_latitude"
        lon_col = f"{end}_longitude"
        axes.append(Axis(lat_col, F.lit(degrees), degrees))
        axes.append(
            Axis(lon_col, max_longitude_delta(lat_col, rules.max_metres), degrees)
        )
        payload.update(
            zip(_vector_column_names(end), unit_vector(lat_col, lon_col), strict=True)
        )

    # A time within `max_gap` of any point in a slot is within `max_gap` of one of its bounds.
    start = F.col("slot") * slot_length
    bounds = hot_keys.table.withColumn(
        "at", F.explode(F.array(start, start + slot_length - 1))
    )
    non_hot_rides = rides.filter(F.isnull("queue"))
    candidates = non_hot_rides.unionByName(bounds, allowMissingColumns=True)

    block_size = rules.block_size or choose_block_size(
        non_hot_rides, axes, count, rules.crowd_size
    )
    probe, build = assign_blocks(rides, candidates, axes, payload, block_size)
    is_non_hot = F.isnull("other_queue")
    dense_blocks = Lookup(
        find_hot_keys(build.filter(is_non_hot), ["block"], rules.crowd_size)
    )
    if dense_blocks.is_empty:
        return _match_pairwise(probe, build, rules)

    probe, build = (dense_blocks.attach(side, ["block"]) for side in (probe, build))
    is_dense = F.isnotnull("key_rows")
    dense = _match_dense_blocks(
        probe.filter(is_dense), build.filter(is_dense & is_non_hot), rules
    )
    if hot_keys.is_empty:
        probe = probe.filter(~is_dense)
    build = build.filter(~is_dense | ~is_non_hot)
    pairwise = _match_pairwise(probe.drop("key_rows"), build.drop("key_rows"), rules)
    return pairwise.unionByName(dense, allowMissingColumns=True)


def _match_pairwise(
    probe: DataFrame, build: DataFrame, rules: SharingRules
) -> DataFrame:
    def is_near(end: str) -> Column:
        return within_metres(
            _vector_column_names(end),
            _vector_column_names(f"other_{end}"),
            rules.max_metres,
        )

    return (
        join_neighbour_candidates(probe, build, "trip_id", rules.departures_per_task)
        .withColumns(
            {"gap": F.abs(F.col("at") - F.col("other_at")), "partner_count": F.lit(1)}
        )
        .filter(
            (F.col("gap") <= rules.max_gap)
            & is_near("dropoff")
            & is_near("pickup")
            & (F.col("passenger_count") + F.col("other_passenger_count") <= rules.seats)
            & ~F.col("trip_id").eqNullSafe(F.col("other_trip_id"))
        )
    )


def _match_dense_blocks(
    probe: DataFrame, build: DataFrame, rules: SharingRules
) -> DataFrame:
    """Count partners in dense blocks by salting both sides and matching every pair of buckets.

    The salt columns are `party` (probe side) and `part` (build side, `key_rows` rows per block).
    """
    bucket_size = rules.crowd_part // 4 + 1
    sizes = find_hot_keys(probe, ["block"], bucket_size)
    splits = Lookup(
        sizes.select("block", F.ceil(F.col("key_rows") / bucket_size).alias("parties"))
    )
    probe_buckets = F.coalesce("parties", F.lit(1))
    build_buckets = F.ceil(F.col("key_rows") / rules.crowd_part)

    def hash_salt(num_buckets: Column) -> Column:
        return F.pmod(F.xxhash64("trip_id"), num_buckets)

    def explode_salts(num_buckets: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), num_buckets - 1))

    def add_salts(side: DataFrame, **columns: Column) -> DataFrame:
        return (
            splits.attach(side, ["block"])
            .withColumns(columns)
            .drop("parties", "key_rows")
        )

    vector_cols = [
        name for end in _TRIP_ENDPOINTS for name in _vector_column_names(end)
    ]
    seats = rules.seats
    max_gap = rules.max_gap
    max_chord = unit_chord(rules.max_metres)
    names = ["trip_id", "at", "queue", "partner_count", "gap", "other_trip_id"]

    # Defined here so that it is pickled by value and executors don't need this package.
    def count_partners(rows: pa.Table) -> pa.Table:
        vectors = np.stack([rows[name].to_numpy() for name in vector_cols])
        trips = Trips(rows["trip_id"].to_numpy(), rows["at"].to_numpy(), vectors)
        is_probe = rows["visits"].to_numpy()
        passengers = rows["passenger_count"].to_numpy()
        results = [pa.table([pa.array([], pa.int64())] * len(names), names)]
        for passenger_count in np.unique(passengers[is_probe]):
            probe_idx = np.flatnonzero(is_probe & (passengers == passenger_count))
            build_idx = np.flatnonzero(
                ~is_probe & (passengers <= seats - passenger_count)
            )
            if build_idx.size:
                index = TripNeighbourIndex(trips.take(build_idx), max_gap, max_chord)
                hits = index.partners_of(trips.take(probe_idx))
                result = pa.table(
                    [*rows.select(names[:3]).take(probe_idx).columns, *hits], names
                )
                results.append(result.filter(hits.counts > 0))
        return pa.concat_tables(results)

    unprefixed = build.toDF(*(name.removeprefix("other_") for name in build.columns))
    salted_probe = add_salts(
        probe,
        party=hash_salt(probe_buckets),
        part=explode_salts(build_buckets),
        visits=F.lit(True),
    )
    salted_build = add_salts(
        unprefixed,
        party=explode_salts(probe_buckets),
        part=hash_salt(build_buckets),
        visits=F.lit(False),
    )
    combined = salted_probe.unionByName(salted_build)
    schema = ", ".join(f"{name} long" for name in names)
    return combined.groupBy("block", "party", "part").applyInArrow(
        count_partners, schema
    )


def _vector_column_names(end: str) -> list[str]:
    return [f"{end}_{axis}" for axis in "xyz"]


def _find_queue_matches(
    rides: DataFrame, candidates: DataFrame, rules: SharingRules
) -> DataFrame:
    """Return each ride's partner count and nearest partners within its candidate hot keys.

    For simultaneous trips, the timeline returns only the lowest id. Each match is also emitted in
    reverse so that the trip with that id is matched to the others.
    """
    is_self = (
        F.col("queue").eqNullSafe(F.col("other_queue")).cast("int").alias("itself")
    )
    probe = candidates.select(
        "trip_id", "at", is_self, F.col("other_queue").alias("queue")
    )
    times = materialize(
        probe.groupBy("queue", "at").agg(F.count("*").alias("key_rows"))
    )
    hot_rides = rides.filter(F.isnotnull("queue"))
    nearby = materialize(
        find_nearby_events(hot_rides, times, "queue", "trip_id", rules.max_gap)
    )
    joined = salted_join(
        probe, nearby, ["queue", "at"], key_sizes=times, row_id="trip_id"
    )

    counts = joined.select(
        "trip_id", (F.col("in_reach") - F.col("itself")).alias("partner_count")
    )
    symmetric_pairs = (
        F.struct(F.col(left).alias("trip_id"), F.col(right).alias("other_trip_id"))
        for left, right in (("trip_id", "event.id"), ("event.id", "trip_id"))
    )
    nearest = (
        joined.withColumn("event", F.explode("nearest"))
        .withColumn("gap", F.abs(F.col("at") - F.col("event.at")))
        .filter(
            (F.col("gap") <= rules.max_gap) & (F.col("event.id") != F.col("trip_id"))
        )
        .select("gap", F.inline(F.array(*symmetric_pairs)))
    )
    return counts.unionByName(nearest, allowMissingColumns=True)
