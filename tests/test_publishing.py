"""Test the star schema, the open data release and diffs between gold layer versions."""

from datetime import date, datetime

import pytest

from farelake.audits.gold_layer import revised_figures
from farelake.plans.gold import build_gold
from farelake.plans.release import ReleaseReport, release_open_data
from farelake.plans.star import DIMENSIONS, StarReport, build_star
from farelake.sources.layers import IncompleteTableError
from tests.support import NOON, add_to_silver, get_parquet_mtimes, table, trip, values


def test_each_fact_joins_to_one_row_per_dimension(spark, tmp_path):
    trips = [trip(vendor_id=None), trip(datetime(2016, 2, 29), payment_type=-7)]
    silver_dir = add_to_silver(spark, tmp_path / "silver", trips)
    labels_dir = str(tmp_path / "labels")
    cash = {"code_set": "payment_type", "code": 2, "locale": "de", "label_text": "Bar"}
    table(
        spark, "code_labels", [cash, cash | {"locale": "en", "code": 3}]
    ).write.parquet(labels_dir)

    report = build_star(spark, silver_dir, labels_dir, str(tmp_path), locale="de")
    assert report == StarReport(2, dict(zip(DIMENSIONS, [60, 2, 2, 4], strict=True)))
    fact_df = spark.read.parquet(str(tmp_path / "fact_trips"))
    for name in DIMENSIONS:
        dim_df = spark.read.parquet(str(tmp_path / f"dim_{name}"))
        fact_df = fact_df.join(
            dim_df.withColumnRenamed("member_key", f"{name}_key"), f"{name}_key"
        )
    assert values(fact_df, *DIMENSIONS, "year", "month", "weekday") == [
        (date(2016, 1, 15), None, 1, 1, 2016, 1, 6),
        (date(2016, 2, 29), 1, 1, -7, 2016, 2, 2),
    ]


def test_trips_are_released_at_finest_k_anonymous_level(spark, tmp_path):
    trips = [trip(), trip(NOON.replace(minute=59))]
    trips += [
        trip(NOON.replace(hour=1)),
        trip(NOON.replace(hour=2), pickup_latitude=40.745),
    ]
    trips += [trip(pickup_latitude=40.76), trip(pickup_latitude=40.84)]
    trips += [trip(NOON.replace(day=2)), trip(NOON.replace(day=31))]
    trips += [trip(NOON.replace(day=3), pickup_latitude=40.745)]
    silver_dir = add_to_silver(spark, tmp_path / "silver", trips)
    release_dir = str(tmp_path / "release")

    report = release_open_data(spark, silver_dir, release_dir, min_trips=2)
    assert report == ReleaseReport({1: 2, 2: 2, 3: 2, 4: 2, 5: 1})
    groups_df = spark.read.parquet(release_dir).distinct()
    assert values(
        groups_df, "detail_level", "period_start", "pickup_lat_grid", "group_size"
    ) == [
        (1, NOON, 40.75, 2),
        (2, datetime(2016, 1, 15), 40.75, 2),
        (3, datetime(2016, 1, 15), 40.8, 2),
        (4, datetime(2016, 1, 1), 40.8, 2),
        (5, None, None, None),
    ]


def test_revisions_list_changed_added_and_removed_metrics(spark, tmp_path):
    old_dir = str(tmp_path / "old")
    new_dir = str(tmp_path / "new")
    build_gold(
        spark, add_to_silver(spark, tmp_path / "a", [trip(tolls_amount=None)]), old_dir
    )
    build_gold(
        spark, add_to_silver(spark, tmp_path / "b", [trip(payment_type=None)]), new_dir
    )
    mtimes_before = get_parquet_mtimes(tmp_path)

    diff_df = revised_figures(spark, old_dir, new_dir)
    assert values(
        diff_df, "change", "group_code", "measure", "old_value", "new_value"
    ) == [
        ("added", None, "avg_tip", None, 1.0),
        ("added", None, "total_revenue", None, 10.5),
        ("added", None, "trip_count", None, 1.0),
        ("changed", None, "total_tolls", None, 0.0),
        ("removed", 1, "avg_tip", 1.0, None),
        ("removed", 1, "total_revenue", 10.5, None),
        ("removed", 1, "trip_count", 1.0, None),
    ]
    assert (
        revised_figures(spark, old_dir, old_dir).collect() == []
        and get_parquet_mtimes(tmp_path) == mtimes_before
    )
    with pytest.raises(IncompleteTableError, match="peak_hours"):
        revised_figures(spark, old_dir, str(tmp_path / "nowhere"))
