"""Tests for the initial silver load, which shuffles once into balanced date ranges (runs)."""

import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from farelake.operators import day_runs
from farelake.operators.cleaning import clean_trips
from farelake.plans import append
from farelake.schema import PICKUP_TIME
from farelake.sources.layers import (
    WriteResult,
    append_rows,
    read_raw,
    read_silver_all_columns,
)
from farelake.streaming.layers import stream_raw_to_silver
from tests.support import (
    NOON,
    add_to_raw,
    get_parquet_mtimes,
    create_raw_df,
    trip,
    values,
)

# Synthetic rows with a missing or unparseable pickup time.
UNPARSEABLE_TRIPS = [trip(**{PICKUP_TIME: text}) for text in (None, "", "n/a")]


@pytest.fixture
def short_runs(monkeypatch):
    monkeypatch.setattr(day_runs, "MIN_ROWS_PER_RUN", 50)
    monkeypatch.setattr(day_runs, "MAX_ROWS_PER_RUN", 50)


def load_and_verify_layer(raw_df, silver_dir):
    """Run the initial load, check it against clean_trips, and return an Arrow table per file."""
    append.append_new_trips(raw_df, str(silver_dir))
    assert values(
        read_silver_all_columns(raw_df.sparkSession, str(silver_dir))
    ) == values(clean_trips(raw_df))
    return [pq.ParquetFile(file).read() for file in get_parquet_mtimes(silver_dir)]


def test_first_silver_micro_batch_is_shuffled_once(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_append(df, *args):
        df.explain()
        return append_rows(df, *args)

    monkeypatch.setattr(append, "append_rows", explain_and_append)
    raw_dir = add_to_raw(
        spark, tmp_path / "raw", [trip(), trip(), trip(ref_month="2016-02")]
    )
    silver_dir = str(tmp_path / "silver")
    stream_raw_to_silver(
        spark, raw_dir, silver_dir, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert len(re.findall(r"\bExchange", capsys.readouterr().out)) == 1
    assert values(read_silver_all_columns(spark, silver_dir)) == values(
        clean_trips(read_raw(spark, raw_dir))
    )


def test_run_count_scales_with_rows_and_runs_cover_consecutive_days(
    spark, tmp_path, short_runs
):
    hourly_trips = [
        trip(datetime(2016, 1, 1) + timedelta(hours=offset)) for offset in range(600)
    ]
    tables = load_and_verify_layer(create_raw_df(spark, hourly_trips), tmp_path)
    assert len(tables) == 12
    for days in (table["pickup_date"].to_pylist() for table in tables):
        assert max(days) - min(days) <= timedelta(days=3)


def test_busy_days_duplicates_and_identical_pickup_times_do_not_skew_tasks(
    spark, tmp_path, short_runs, monkeypatch
):
    busy_day_trips = [
        trip(NOON + timedelta(seconds=offset)) for offset in range(1, 400)
    ]
    same_pickup_trips = [
        trip(NOON - timedelta(days=1), seconds) for seconds in range(1, 300)
    ]
    raw_df = create_raw_df(
        spark, busy_day_trips * 2 + same_pickup_trips + [trip()] * 500
    )
    run_sizes = []

    def cluster_spy(df, runs, original_cluster=append.cluster_by_day):
        run_sizes.extend(values(df.groupBy("_run").count(), "count"))
        return original_cluster(df, runs)

    monkeypatch.setattr(append, "cluster_by_day", cluster_spy)
    load_and_verify_layer(raw_df, tmp_path)
    assert (
        sum(run_sizes) == 2 * len(busy_day_trips) + len(same_pickup_trips) + 1
        and max(run_sizes) < 100
    )


@pytest.mark.parametrize("sampled_rows_per_run", [5, 50])
def test_deduplication_is_independent_of_sampling(
    spark, tmp_path, short_runs, monkeypatch, sampled_rows_per_run
):
    monkeypatch.setattr(day_runs, "_SAMPLED_ROWS_PER_RUN", sampled_rows_per_run)
    tied_trips = [
        trip(NOON + timedelta(days=9 * step), vendor_id=vendor, trip_note=note)
        for step in range(50)
        for vendor in (None, 1)
        for note in (None, "", "late")
    ]
    equivalent_times = (
        "2016-01-15T12:00",
        " 2016-01-15 12:00:00 ",
        "2016-01-16T01:00:00+13:00",
    )
    reformatted_trips = [trip(**{PICKUP_TIME: text}) for text in equivalent_times]
    load_and_verify_layer(
        create_raw_df(
            spark, tied_trips + reformatted_trips + [trip(), *UNPARSEABLE_TRIPS] * 40
        ),
        tmp_path,
    )


@pytest.mark.parametrize(
    "rows", [[], UNPARSEABLE_TRIPS * 20, [trip(passenger_count=0)] * 60]
)
def test_delivery_without_valid_rows_appends_nothing(spark, tmp_path, short_runs, rows):
    assert append.append_new_trips(
        create_raw_df(spark, rows), str(tmp_path)
    ) == WriteResult(0, [])
