"""Test that approximate reports stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farelake import reports
from farelake.analytics import sketches
from farelake.functions.grid import cell_of
from farelake.operators.cleaning import derive_attributes
from farelake.sources.tables import read_table
from tests.support import create_silver_df, trip, values


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def read_trips(spark, tables_dir):
    return derive_attributes(read_table(spark, tables_dir, "stored_trips"))


def test_quantiles_are_within_rank_error_bound(spark, tables_dir):
    amounts_by_group = defaultdict(list)
    trips_df = read_trips(spark, tables_dir)
    amounts_df = trips_df.select("pickup_month", *cell_of("pickup", 2), "total_amount")
    for *group_key, amount in values(amounts_df):
        amounts_by_group[tuple(group_key)].append(amount)
    actual = values(reports.approx_trip_quantiles(spark, tables_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(amounts) for key, amounts in amounts_by_group.items()
    }
    for row in actual:
        sorted_amounts = amounts_by_group[row[:3]]
        count = row[3]
        for p, quantile in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = max(math.floor((p - 0.001) * count), 1)
            assert (
                quantile
                in sorted_amounts[min_rank - 1 : math.ceil((p + 0.001) * count)]
            )


def test_distinct_routes_are_within_five_percent(spark, tables_dir):
    routes_by_period = defaultdict(list)
    trips_df = read_trips(spark, tables_dir)
    for row in values(
        trips_df.select("pickup_month", *cell_of("pickup", 3), *cell_of("dropoff", 3))
    ):
        routes_by_period[row[0]].append(row[1:])
        routes_by_period["all"].append(row[1:])
    assert values(reports.approx_distinct_routes(spark, tables_dir)) == [
        (period, len(routes), pytest.approx(len(set(routes)), rel=0.05, abs=2))
        for period, routes in sorted(routes_by_period.items())
    ]


def test_route_sketches_merge_across_runs(spark, tmp_path):
    for month in (1, 2, 2):
        trips_df = create_silver_df(spark, [trip(datetime(2016, month, 1))])
        sketches.store_route_summaries(trips_df, str(tmp_path))
    counts_df = sketches.distinct_routes(
        sketches.read_route_summaries(spark, str(tmp_path))
    )
    assert values(counts_df) == [("2016-01", 1, 1), ("2016-02", 1, 1), ("all", 2, 1)]


def test_frequent_routes_are_independent_of_row_order_and_partitioning(
    spark, tables_dir
):
    trips_df = read_trips(spark, tables_dir)
    counts = Counter(
        values(trips_df.select(*cell_of("pickup", 2), *cell_of("dropoff", 2)))
    )
    total = counts.total()
    expected = sorted(
        (*route, n, total) for route, n in counts.items() if n * 500 >= total
    )
    for input_df in (
        trips_df,
        trips_df.repartition(13),
        trips_df.orderBy(F.desc("pickup_latitude")),
    ):
        assert values(sketches.frequent_routes(input_df)) == expected
