"""Tests for model accuracy on held-out trips and the absence of data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelake.models.anomalies import compute_anomaly_scores
from farelake.models.clusters import cluster_pickups
from farelake.models.duration import backtest_duration
from farelake.models.fares import backtest_fares
from farelake.models.forecast import backtest_forecast, forecast_week
from farelake.models.tips import backtest_tips
from farelake.operators.cleaning import derive_attributes
from farelake.sources.tables import read_table
from tests.support import assert_same_rows, create_silver_df, trip, values

MARCH = date(2016, 3, 1)
LAST_WEEK = date(2016, 3, 25)


@pytest.fixture(params=["small_tables", "medium_tables"])
def trips(spark, request):
    tables_dir = request.getfixturevalue(request.param)
    return derive_attributes(read_table(spark, tables_dir, "stored_trips"))


def as_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_duration_model_outperforms_median_baseline(trips):
    backtest = backtest_duration(trips, MARCH)
    trips_pdf = as_pandas(trips)
    pred_pdf = as_pandas(backtest.predictions)
    assert sorted(pred_pdf.trip_id) == sorted(
        trips_pdf.trip_id[trips_pdf.pickup_date >= MARCH]
    )
    assert pred_pdf.predicted_duration_min.between(1 / 60, 240).all()
    train_median = trips_pdf.trip_duration_min[trips_pdf.pickup_date < MARCH].median()
    median_abs_error = (
        (pred_pdf.predicted_duration_min - pred_pdf.trip_duration_min).abs().median()
    )
    assert (
        median_abs_error
        < 0.4 * (pred_pdf.trip_duration_min - train_median).abs().median()
    )
    assert backtest.quality["median_error_min"] == pytest.approx(
        median_abs_error, rel=0.02
    )


def test_fare_prediction_intervals_are_narrow_with_80_percent_coverage(trips):
    backtest = backtest_fares(trips, MARCH)
    trips_pdf = as_pandas(trips)
    pred_pdf = as_pandas(backtest.predictions)
    assert pred_pdf.fare_low.between(0, pred_pdf.fare_high).all()
    coverage = pred_pdf.fare_amount.between(
        pred_pdf.fare_low, pred_pdf.fare_high
    ).mean()
    assert 0.72 < coverage < 0.88
    assert backtest.quality["coverage"] == pytest.approx(coverage)
    p10, p90 = trips_pdf.fare_amount[trips_pdf.pickup_date < MARCH].quantile([0.1, 0.9])
    assert (pred_pdf.fare_high - pred_pdf.fare_low).mean() < (p90 - p10) / 4


def test_tip_classifier_meets_auc_threshold_and_is_calibrated(trips):
    backtest = backtest_tips(trips, MARCH)
    pred_pdf = as_pandas(backtest.predictions)
    assert pred_pdf.probability.between(0, 1).all()
    num_pos = pred_pdf.is_generous.sum()
    pos_rank_sum = pred_pdf.probability.rank()[pred_pdf.is_generous].sum()
    auc = (pos_rank_sum - num_pos * (num_pos + 1) / 2) / (
        num_pos * (len(pred_pdf) - num_pos)
    )
    assert auc > 0.68
    assert backtest.quality["auc"] == pytest.approx(auc, abs=0.002)
    assert abs(pred_pdf.probability.mean() - pred_pdf.is_generous.mean()) < 0.07


def test_generous_tip_label_uses_amounts_rounded_to_cents(spark):
    boundary_trips = [
        trip(fare_amount=5.5, tip_amount=amount) for amount in (0.98, 0.985, 0.99)
    ]
    excluded_trips = [trip(payment_type=2), trip(fare_amount=0.0)]
    pred_df = backtest_tips(
        create_silver_df(spark, boundary_trips + excluded_trips), date(2016, 1, 1)
    ).predictions
    assert values(pred_df, "trip_id", "is_generous") == [
        (1, False),
        (2, True),
        (3, True),
    ]


@pytest.mark.parametrize(
    ("backtest", "hidden", "outputs"),
    [
        (
            backtest_duration,
            ["trip_duration_min", "trip_distance"],
            ["predicted_duration_min"],
        ),
        (backtest_fares, ["fare_amount", "trip_distance"], ["fare_low", "fare_high"]),
        (backtest_tips, ["tip_amount", "total_amount"], ["probability"]),
    ],
)
def test_no_target_leakage_from_held_out_trips(
    spark, odd_tables, backtest, hidden, outputs
):
    trips_df = derive_attributes(read_table(spark, odd_tables, "stored_trips"))
    factor = F.when(F.col("pickup_date") >= MARCH, 9.0).otherwise(1.0)
    perturbed_df = trips_df.withColumns({name: F.col(name) * factor for name in hidden})
    expected = values(backtest(trips_df, MARCH).predictions, "trip_id", *outputs)
    assert all(
        math.isfinite(value) and value >= 0 for row in expected for value in row[1:]
    )
    assert_same_rows(
        values(backtest(perturbed_df, MARCH).predictions, "trip_id", *outputs), expected
    )


def test_forecast_outperforms_seasonal_naive_baseline(trips):
    backtest = backtest_forecast(trips, LAST_WEEK)
    pred_pdf = as_pandas(backtest.predictions)
    assert set(pred_pdf.groupby(["pickup_lat_grid", "pickup_lon_grid"]).size()) == {7}
    assert (pred_pdf.predicted_trips >= 0).all()
    rmse = math.sqrt(((pred_pdf.predicted_trips - pred_pdf.actual_trips) ** 2).mean())
    assert backtest.quality["rmse"] == pytest.approx(rmse)
    assert rmse < 0.85 * backtest.quality["baseline_rmse"]


def test_forecast_ignores_missing_months_outliers_bad_timestamps_and_future_data(spark):
    january_days = [datetime(2016, 1, 4) + timedelta(days) for days in range(28)]
    daily_counts = {day: 20 if day.weekday() == 4 else 10 for day in january_days}
    daily_counts |= {january_days[1]: 1, datetime(2016, 3, 26): 99}
    daily_counts |= {datetime(2009, 1, 1) + timedelta(days): 1 for days in range(60)}
    trips_df = create_silver_df(
        spark, [trip(day) for day, count in daily_counts.items() for _ in range(count)]
    )
    predictions = (
        backtest_forecast(trips_df, LAST_WEEK)
        .predictions.orderBy("forecast_date")
        .collect()
    )
    assert [row.predicted_trips for row in predictions] == pytest.approx(
        [20, *[10] * 6]
    )
    assert [row.actual_trips for row in predictions] == [0, 99, 0, 0, 0, 0, 0]


def test_clusters_are_compact_and_converged_with_correct_metrics(trips):
    points = as_pandas(trips)[["pickup_longitude", "pickup_latitude"]].to_numpy() * (
        84,
        111,
    )
    clusters_pdf = as_pandas(cluster_pickups(trips).orderBy("cluster_id"))
    centroids = clusters_pdf[["center_longitude", "center_latitude"]].to_numpy() * (
        84,
        111,
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    errors = squared_distances.min(axis=1)
    assert clusters_pdf.cluster_id.tolist() == list(range(20))
    assert clusters_pdf.trip_count.tolist() == np.bincount(labels).tolist()
    assert clusters_pdf.squared_error.tolist() == pytest.approx(
        np.bincount(labels, errors), abs=1e-6
    )
    assert errors.sum() < 0.06 * points.var(axis=0).sum() * len(points)
    members = (points[labels == cluster_id] for cluster_id in range(20))
    assert (
        sum(group.var(axis=0).sum() * len(group) for group in members)
        > 0.99 * errors.sum()
    )


@pytest.mark.parametrize(("places", "clusters"), [(1, 2), (6, 7), (30, 20)])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, places, clusters):
    dense_trips = [trip(pickup_latitude=40.7 + i * 1e-6) for i in range(places)] * 3
    clusters_df = cluster_pickups(
        create_silver_df(spark, [*dense_trips, trip(pickup_latitude=41.1)])
    )
    assert values(clusters_df, "cluster_id") == list(range(clusters))
    assert sum(values(clusters_df, "trip_count")) == len(dense_trips) + 1


def test_injected_anomalies_are_flagged_with_correct_main_signal(spark):
    rng = random.Random(11)

    def make_trip(
        duration_scale=1.0,
        distance_scale=1.0,
        fare_scale=1.0,
        tip_rate=0.2,
        surcharge=0.0,
    ):
        lat_delta = rng.uniform(0.01, 0.06)
        miles = lat_delta * 69 * rng.uniform(1.2, 1.4) * distance_scale
        fare = (3 + 2.5 * miles) * fare_scale
        return trip(
            seconds=round(miles * rng.uniform(200, 300) * duration_scale),
            dropoff_latitude=40.75 + lat_delta,
            dropoff_longitude=-73.98,
            trip_distance=miles,
            fare_amount=fare,
            tip_amount=fare * tip_rate,
            total_amount=fare * (1 + tip_rate) + 0.5 + surcharge,
        )

    anomalies = {
        "detour": make_trip(distance_scale=8),
        "speed": make_trip(duration_scale=8),
        "fare_per_mile": make_trip(fare_scale=15) | {"ratecode_id": 77},
        "tip": make_trip(tip_rate=9),
        "total": make_trip(surcharge=300),
    }
    normal_trips = [
        make_trip(tip_rate=rng.choice([0, 0.1, 0.25])) for _ in range(1_000)
    ]
    scores_df = compute_anomaly_scores(
        create_silver_df(spark, [*anomalies.values(), *normal_trips])
    )
    assert scores_df.count() == len(anomalies) + len(normal_trips)
    flagged = values(scores_df.filter("is_anomaly"), "trip_id", "main_signal")
    assert flagged == list(enumerate(anomalies, start=1))


def test_forecast_uses_older_history_except_outliers(spark):
    def forecast(old_trip_count, **options):
        weekly_counts = enumerate([100] * 12 + [old_trip_count] * 12, start=1)
        rows = [
            (1, LAST_WEEK - timedelta(weeks=lag), count) for lag, count in weekly_counts
        ]
        history_df = spark.createDataFrame(rows, "cell long, day date, trips long")
        return (
            forecast_week(history_df, LAST_WEEK, **options)
            .orderBy("day")
            .first()
            .predicted_trips
        )

    assert forecast(old_trip_count=120) == pytest.approx(110)
    assert forecast(old_trip_count=10) == pytest.approx(100)
    assert forecast(old_trip_count=10, ordinary_range=(0, math.inf)) == pytest.approx(
        55
    )
