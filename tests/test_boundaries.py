"""Boundary tests for reports, checked against manually calculated results."""

from datetime import date, datetime, timedelta

import pytest

from farelake.analytics.indicators import distance_duration_stats
from farelake.analytics.revenue import revenue_growth
from farelake.analytics.sharing import shareable_trips
from farelake.audits.silver_layer import route_fare_outliers, vendor_feed_gaps
from tests.support import NOON, get_sample_tables_dir, create_silver_df, trip, values


@pytest.mark.parametrize(
    ("fares", "flagged"),
    [
        ([10.0, 10.0, 10.1, 10.2, 10.5], []),
        ([10.0, 10.0, 10.1, 10.2, 10.51], [(10.51, "high")]),
        ([9.7, 10.0, 10.1, 10.2, 10.2], []),
        ([9.69, 10.0, 10.1, 10.2, 10.2], [(9.69, "low")]),
        ([1 / 3] * 4 + [0.34], [(0.34, "high")]),
        ([1e20, 2e20, 3e20, 4e20, 1e30], [(1e30, "high")]),
        ([10.0, 10.0, 10.0, 99.0], []),
    ],
)
def test_only_fares_strictly_outside_bounds_are_outliers(spark, fares, flagged):
    trips_df = create_silver_df(spark, [trip(fare_amount=fare) for fare in fares])
    assert values(route_fare_outliers(trips_df), "fare_amount", "direction") == flagged


def test_revenue_growth_compares_only_to_exact_prior_month_and_year(spark):
    totals = {
        (2015, 1): [10.0],
        (2015, 12): [0.0, 0.0],
        (2016, 1): [25.0],
        (2016, 3): [5.0],
    }
    trips = [
        trip(datetime(*month, 5), total_amount=total)
        for month in totals
        for total in totals[month]
    ]
    assert values(revenue_growth(create_silver_df(spark, trips))) == [
        ("2015-01", 1, 10.0, None, None, None, None),
        ("2015-12", 2, 0.0, None, None, None, None),
        ("2016-01", 1, 25.0, 0.5, None, 1.0, 2.5),
        ("2016-03", 1, 5.0, None, None, None, None),
    ]


def test_feed_gap_must_exceed_three_hours_in_whole_seconds(spark):
    three_hours = timedelta(hours=3)
    second = timedelta(seconds=1)
    pickups = [NOON, NOON + three_hours + 0.9 * second, NOON + 2 * three_hours + second]
    other_trips = [
        trip(NOON + timedelta(hours=4), vendor_id=vendor) for vendor in (None, 2)
    ]
    gaps_df = vendor_feed_gaps(
        create_silver_df(spark, [*map(trip, pickups), *other_trips])
    )
    assert values(gaps_df) == [(1, NOON + three_hours, pickups[2], 10_801)]


def test_shareable_trips_time_and_capacity_limits_are_inclusive(spark):
    offsets_and_passengers = [(0, 3), (300, 3), (600.000001, 1), (-300, 4)]
    trips = [
        trip(NOON + timedelta(seconds=offset), passenger_count=passengers)
        for offset, passengers in offsets_and_passengers
    ]
    assert values(shareable_trips(create_silver_df(spark, trips))) == [
        (1, 1, 2),
        (2, 1, 1),
    ]


@pytest.mark.parametrize(("seconds_short", "minutes"), [(0, 10.01), (1, 10.0)])
def test_mean_duration_rounds_exactly_for_large_trip_counts(
    spark, seconds_short, minutes
):
    row = (date(2016, 1, 1), 10**15, 6003 * 10**14 - seconds_short, (0.0, 0.0), 0.0, 0)
    totals_df = spark.createDataFrame(
        [row],
        "pickup_month date, trip_count long, seconds long,"
        " trip_distance struct<hundredths: double, residue: double>,"
        " speed_sum double, speed_count long",
    )
    assert values(distance_duration_stats(totals_df), "avg_trip_duration_min") == [
        minutes
    ]


def test_unset_test_data_dir_fails_with_instructions(monkeypatch):
    monkeypatch.delenv("TEST_DATA_DIR", raising=False)
    with pytest.raises(pytest.fail.Exception, match="Set TEST_DATA_DIR to the folder"):
        get_sample_tables_dir("sf0.001")
