"""Tests that skew-aware join and ranking operators match their naive equivalents."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.analytics.distributions import stratified_sample
from farelake.analytics.sharing import SharingRules, shareable_trips
from farelake.audits.silver_layer import near_duplicates
from farelake.definitions import LIBRARY_SQL_ROOT, load_definitions
from farelake.functions.columns import min_id_by
from farelake.operators import ranking
from farelake.operators.cleaning import derive_attributes
from farelake.operators.crowds import TripNeighbourIndex, Trips
from farelake.operators.joins import Lookup, salted_join
from farelake.operators.neighbours import (
    Axis,
    choose_block_size,
    assign_blocks,
    join_neighbour_candidates,
)
from farelake.operators.ranking import exact_quantiles
from farelake.operators.timelines import find_nearby_events
from farelake.schema import PICKUP_TIME
from farelake.sources.tables import read_table
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_same_rows,
    assign_trip_ids,
    disable_broadcast_and_coalescing,
    create_silver_df,
    trip,
    values,
    write_tables,
)


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_threshold(spark, capsys, limit, join):
    lookup_df = spark.createDataFrame(
        [(1, "one"), (3, "three")], "code int, name string"
    )
    df = spark.createDataFrame([(1,)] * 5 + [(2,), (None,)], "code int")
    joined_df = Lookup(lookup_df, max_broadcast_bytes=limit).attach(df, ["code"])
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert values(joined_df) == [(None, None), *[(1, "one")] * 5, (2, None)]


@pytest.mark.parametrize(
    ("limit", "left"), [(1_000, [None, 1, 1]), (1, [None, 1, 1, 2])]
)
def test_lookup_prefilters_rows_only_below_broadcast_threshold(spark, limit, left):
    lookup = Lookup(
        spark.createDataFrame([(1,), (None,)], "code int"), max_broadcast_bytes=limit
    )
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "code int")
    assert values(lookup.narrow(df, ["code"]), "code") == left


@pytest.mark.parametrize("limit", [1_000, 1])
def test_lookup_matches_same_rows_regardless_of_broadcast_threshold(spark, limit):
    key_counts_df = spark.createDataFrame(
        [(1, 10**6), (None, 1), (3, 1)], "code int, key_rows long"
    )
    df = spark.createDataFrame(list(enumerate([1, 1, 2, None])), "id long, code int")
    assert values(Lookup(key_counts_df, limit).match(df, ["code"], "id"), "id") == [
        0,
        1,
        3,
    ]


def test_salted_join_distributes_skewed_null_key_and_preserves_matches(spark):
    left_df = spark.range(3_000).withColumn(
        "key", F.when(F.col("id") < 10, F.col("id"))
    )
    right_df = spark.createDataFrame(
        [(None, "a"), (None, "b"), (1, "c")], "key long, tag string"
    )
    key_counts_df = left_df.groupBy("key").agg(F.count("*").alias("key_rows"))
    joined_df = salted_join(
        left_df, right_df, ["key"], key_counts_df, "id", rows_per_split=50
    )
    with disable_broadcast_and_coalescing(spark):
        actual = values(
            joined_df.withColumn("task", F.spark_partition_id()), "id", "tag", "task"
        )
    expected = [
        (1, "c"),
        *((row_id, tag) for row_id in range(10, 3_000) for tag in "ab"),
    ]
    assert [row[:2] for row in actual] == expected
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize("method", ["linear", "higher"])
def test_exact_quantiles_match_numpy(spark, method):
    rng = random.Random(5)
    groups = {
        "one value": [4.0],
        "two values": [-1e9, 1e-9],
        "mostly equal": [7.0] * 500 + [0.0, 9.0],
        "one bucket": [100 + rng.random() / 1000 for _ in range(101)],
        None: [rng.choice([0.0, rng.gauss(0, 50)]) for _ in range(1_000)],
    }
    rows = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ]
    quantiles = {
        f"q{i}": p for i, p in enumerate([0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0])
    }
    df = spark.createDataFrame(rows, "key string, value double")
    actual_df = exact_quantiles(
        df, ["key"], "value", quantiles, interpolate=method == "linear"
    )
    expected = [
        (
            key,
            len(numbers),
            *np.quantile(numbers, list(quantiles.values()), method=method).tolist(),
        )
        for key, numbers in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_stratified_sample_covers_all_strata_and_is_unbiased_and_deterministic(
    spark, medium_tables
):
    trips_df = derive_attributes(read_table(spark, medium_tables, "stored_trips"))
    trips_by_id = {row.trip_id: row for row in trips_df.collect()}
    stratum_sizes = Counter(
        (row.pickup_month, row.payment_type) for row in trips_by_id.values()
    )
    sample = values(stratified_sample(trips_df))

    ranks = defaultdict(list)
    for month, payment, rank, trip_id, size, weight in sample:
        assert (
            trips_by_id[trip_id].pickup_month,
            trips_by_id[trip_id].payment_type,
        ) == (month, payment)
        assert (size, weight) == (
            stratum_sizes[month, payment],
            size / math.ceil(size / 100),
        )
        ranks[month, payment].append(rank)
    assert ranks == {
        key: list(range(1, math.ceil(n / 100) + 1)) for key, n in stratum_sizes.items()
    }
    assert len({row[3] for row in sample}) == len(sample)

    estimate = sum(row[5] for row in sample if trips_by_id[row[3]].pickup_hour < 12)
    morning_count = sum(row.pickup_hour < 12 for row in trips_by_id.values())
    assert abs(estimate - morning_count) / len(trips_by_id) < 2.5 / math.sqrt(
        len(sample)
    )
    assert values(stratified_sample(trips_df.repartition(7))) == sample
    assert values(stratified_sample(trips_df, seed=1)) != sample


@pytest.mark.parametrize(
    "rules",
    [
        SharingRules(block_size=1.5),
        SharingRules(block_size=99),
        SharingRules(departures_per_task=3),
        SharingRules(queue_length=1),
        SharingRules(queue_length=2),
        SharingRules(crowd_size=3, crowd_part=20, queue_length=3),
    ],
)
def test_shareable_trips_are_independent_of_search_partitioning(
    spark, odd_tables, rules
):
    partners_df = shareable_trips(read_table(spark, odd_tables, "stored_trips"), rules)
    assert_matches_sql(
        partners_df, load_definitions(LIBRARY_SQL_ROOT)["shareable_trips"], odd_tables
    )


def test_partner_counts_avoid_pairwise_join_for_identical_trips(spark):
    num_trips = 200_000
    trip_ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(num_trips)))
    partners_df = shareable_trips(
        create_silver_df(spark, [trip()]).withColumn("trip_id", trip_ids)
    )
    assert values(partners_df.groupBy("partner_count", "best_partner_id").count()) == [
        (num_trips - 1, 1, num_trips - 1),
        (num_trips - 1, 2, 1),
    ]


def test_partner_counts_avoid_pairwise_join_for_burst_of_same_route_trips(spark):
    num_trips, trips_per_5_min = 200_000, 75_000
    trip_ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(num_trips)))
    pickup_time = F.col(PICKUP_TIME) + F.expr("INTERVAL '0.004' SECOND") * F.col(
        "trip_id"
    )
    burst_df = (
        create_silver_df(spark, [trip()])
        .withColumn("trip_id", trip_ids)
        .withColumn(PICKUP_TIME, pickup_time)
    )
    assert sorted(shareable_trips(burst_df).collect()) == [
        (
            n,
            min(n - 1, trips_per_5_min) + min(num_trips - n, trips_per_5_min),
            n - 1 or 2,
        )
        for n in range(1, num_trips + 1)
    ]


@pytest.mark.parametrize("reach", [0, 30_000])
def test_find_nearby_events_matches_brute_force(spark, reach):
    rng = random.Random(8)
    events = [(rng.choice("ab"), rng.randint(-20, 20) * 5_000, n) for n in range(40)]
    queries = [
        (key, query_ts) for key in "abc" for query_ts in range(-150_000, 150_000, 7_500)
    ]

    def search_brute_force(key, query_ts):
        timeline = sorted((ts, n) for event_key, ts, n in events if event_key == key)
        earlier = sorted(
            ((ts, n) for ts, n in timeline if ts < query_ts),
            key=lambda event: -event[0],
        )
        groups = (
            earlier,
            [e for e in timeline if e[0] == query_ts],
            [e for e in timeline if e[0] > query_ts],
        )
        count_in_window = sum(abs(ts - query_ts) <= reach for ts, _ in timeline)
        return (
            key,
            query_ts,
            count_in_window,
            [group[0] if group else None for group in groups],
        )

    actual_df = find_nearby_events(
        spark.createDataFrame(events, "key string, at long, event long"),
        spark.createDataFrame(queries, "key string, at long"),
        "key",
        "event",
        reach,
    )
    assert values(actual_df) == [search_brute_force(*query) for query in queries]


def test_burst_of_near_duplicates_forms_one_cluster(spark):
    num_trips = 250_000
    trip_ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(num_trips)))
    pickup_time = F.col(PICKUP_TIME) - F.expr("INTERVAL '0.0005' SECOND") * F.col(
        "trip_id"
    )
    burst_df = create_silver_df(spark, [trip(vendor_id=None)]).withColumn(
        "trip_id", trip_ids
    )
    with disable_broadcast_and_coalescing(spark):
        actual_df = near_duplicates(burst_df.withColumn(PICKUP_TIME, pickup_time))
        assert values(actual_df.groupBy("first_trip_id", "cluster_size").count()) == [
            (num_trips,) * 3
        ]


@pytest.mark.parametrize("ids", [range(-5, 6), range(-(2**63), 2**63)])
def test_min_id_by_selects_min_sort_key_and_breaks_ties_by_lowest_id(spark, ids):
    rows = [(ids.start, 8), (ids.stop - 1, 7), (ids.stop - 2, 7), (0, None)]
    df = spark.createDataFrame(rows, "id long, gap long")
    assert df.agg(min_id_by("id", F.col("gap"), 8, ids)).first()[0] == ids.stop - 2


COORDINATE_COLUMNS = ("x", "y")


def test_neighbour_join_emits_each_pair_in_range_exactly_once(spark):
    rng = random.Random(3)
    points = [
        (n, rng.randint(-12, 12) / 2, rng.randint(-12, 12) / 2) for n in range(150)
    ]
    df = spark.createDataFrame(points, "id long, x double, y double")
    axes = [Axis(name, F.lit(1.0), 1.0) for name in COORDINATE_COLUMNS]
    join_sides = assign_blocks(df, df, axes, {"id": F.col("id")}, block_size=2.0)
    pair_counts = Counter(
        values(join_neighbour_candidates(*join_sides, "id", rows_per_task=2))
    )
    pairs_in_range = {
        (left_id, right_id)
        for left_id, left_x, left_y in points
        for right_id, right_x, right_y in points
        if abs(left_x - right_x) <= 1 and abs(left_y - right_y) <= 1
    }
    assert pairs_in_range <= pair_counts.keys() and set(pair_counts.values()) == {1}
    assert len(pair_counts) < len(points) ** 2 / 4


def test_block_size_decreases_with_density(spark):
    axes = [Axis(name, F.lit(1.0), 1.0) for name in COORDINATE_COLUMNS]

    def get_block_size(extent):
        coords = {
            name: F.rand(seed) * extent
            for seed, name in enumerate(COORDINATE_COLUMNS, start=100)
        }
        return choose_block_size(
            spark.range(100_000).withColumns(coords), axes, 100_000
        )

    assert get_block_size(10) < get_block_size(300) < get_block_size(100_000)


def test_shareable_trips_in_dense_jittered_cluster_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    dense_trips = [
        trip(
            NOON + timedelta(seconds=rng.randrange(60) * 15),
            passenger_count=rng.randint(1, 6),
            pickup_latitude=rng.gauss(40.75, 0.0006),
            dropoff_latitude=rng.gauss(40.77, 0.002),
            dropoff_longitude=rng.gauss(-73.96, 0.002),
        )
        for _ in range(2500)
    ]
    tables = write_tables(tmp_path, stored_trips=assign_trip_ids(dense_trips))
    rules = SharingRules(crowd_size=100, crowd_part=1500)
    partners_df = shareable_trips(read_table(spark, tables, "stored_trips"), rules)
    assert_matches_sql(
        partners_df, load_definitions(LIBRARY_SQL_ROOT)["shareable_trips"], tables
    )


def test_neighbour_index_comparisons_grow_sublinearly_with_pair_count():
    def get_comparisons_per_partner(size):
        rng = np.random.default_rng(0)
        coords = np.zeros((6, size))
        coords[3:5] = rng.normal(0, 0.5, (2, size))
        trips = Trips(np.arange(size), rng.integers(0, 600, size), coords)
        index = TripNeighbourIndex(trips, max_gap=300, max_chord=1.0)
        partner_count = index.partners_of(trips).counts.sum()
        return index.comparisons / partner_count

    assert get_comparisons_per_partner(16_000) < min(
        0.2, get_comparisons_per_partner(2_000) / 2
    )


def test_large_lookup_replicates_only_skewed_keys(spark):
    lookup = Lookup(
        spark.range(500).selectExpr("id AS code", "-id AS name"), max_broadcast_bytes=0
    )
    df = spark.range(0, 1000, 1, 8).selectExpr("if(id % 2 = 0, 0, id) AS code")
    with disable_broadcast_and_coalescing(spark):
        joined_df = lookup.attach(df, ["code"], rows_per_split=100)
        actual = values(joined_df.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (code, -code if code < 500 else None) for code in values(df, "code")
    ]
    assert 1 < len({partition_id for code, _, partition_id in actual if code == 0}) <= 6


def test_oversized_quantile_bucket_is_split_until_within_task_limit(spark, monkeypatch):
    numbers = [52 + i / 1e5 for i in range(300)] + [
        52.002 + i / 1e12 for i in range(600)
    ]
    numbers += [52.001] * 200
    df = spark.createDataFrame(
        [(None, n) for n in numbers] + [(1, 7.0)], "key int, value double"
    )
    split_results = []

    def spy_on_split(*args, original=ranking._split_full_buckets):
        split_results.append(original(*args))
        return split_results[0]

    monkeypatch.setattr(ranking, "_split_full_buckets", spy_on_split)
    quantiles = {"least": 0.0, "low": 0.2, "middle": 0.5, "high": 0.99}
    actual = values(
        exact_quantiles(df, ["key"], "value", quantiles, values_per_task=20), *quantiles
    )
    assert actual[0] == (7.0,) * 4
    assert actual[1] == pytest.approx(
        np.quantile(numbers, list(quantiles.values())), abs=1e-13
    )
    assert (
        max(values(split_results[0].groupBy("key", "_bucket").count(), "count")) <= 20
    )
