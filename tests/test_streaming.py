"""Test that streaming results match batch results regardless of arrival order or restarts."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import StreamingQueryException

from farelake import reports
from farelake.audits.raw_layer import invalid_share_per_file
from farelake.definitions import LIBRARY_SQL_ROOT, load_definitions
from farelake.schema import PICKUP_TIME
from farelake.sources.layers import read_raw, read_silver
from farelake.sources.storage import Storage
from farelake.streaming import demand, indicators, layers
from farelake.streaming.runner import Pace
from tests.awkward import generate_edge_case_trips
from tests.support import (
    NOON,
    add_to_raw,
    add_to_silver,
    assert_same_rows,
    get_parquet_mtimes,
    trip,
    values,
    write_lines,
)

DEFINITIONS = load_definitions(LIBRARY_SQL_ROOT)
SPELL_COLUMNS = (
    "pickup_lat_grid",
    "pickup_lon_grid",
    "spell_start",
    "spell_end",
    "trip_count",
)


def delete_last_commit(base_dir):
    """Delete the latest checkpoint commit to simulate a crash after the batch was written."""
    commits_dir = base_dir / "checkpoint" / "query" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def stream_with_restarts(
    spark, base_dir, stream, append_to_source, batches, *extra_sinks
):
    """Ingest trips in batches, restarting the stream for each and replaying the second batch."""
    for batch_index, trips in enumerate(batches):
        source_dir = append_to_source(spark, base_dir / "source", trips)
        paths = (str(base_dir / name) for name in ("table", *extra_sinks, "checkpoint"))
        stream(spark, source_dir, *paths).awaitTermination()
        if batch_index == 1:
            delete_last_commit(base_dir)
    return spark.read.parquet(str(base_dir / "table"))


def split_into_three_batches(trips):
    return [trips[offset::3] for offset in range(3)]


def get_pickup_cell(row):
    return tuple(
        float(Decimal(str(row[name])).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for name in ("pickup_latitude", "pickup_longitude")
    )


@pytest.fixture(scope="module")
def split_tables(spark, odd_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("split")
    for name in ("raw_trips.parquet", "stored_trips.parquet"):
        spark.read.parquet(f"{odd_tables}/{name}").repartition(2).write.parquet(
            f"{tables_dir}/{name}"
        )
    return str(tables_dir)


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing zone"
    raw_dir = str(tmp_path / "raw")

    def run_stream():
        paths = str(landing_dir), raw_dir, str(tmp_path / "checkpoint")
        layers.stream_landing_to_raw(spark, *paths, Pace(2)).awaitTermination()

    write_lines(
        landing_dir / "a [1]+%_2016-01.csv", "VendorID,fare_amount", "1,5", "1,5"
    )
    for ignored_file in ("b.CSV", "b.csv.tmp", "old/b.csv", "year=2016/b.csv"):
        write_lines(landing_dir / ignored_file, "vendorid", "9")
    run_stream()
    delete_last_commit(tmp_path)
    write_lines(landing_dir / "c_2016-01.csv", "FARE_AMOUNT,extra,vendorid", "6,x,2")
    write_lines(landing_dir / "undated.csv", "vendorid", "3")

    original_move = Storage.move

    def fail_on_unknown_partition(storage, source, target):
        if "ref_month=unknown" in target:
            raise OSError("the cluster went away")
        original_move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Storage, "move", fail_on_unknown_partition)
        run_stream()
    write_lines(landing_dir / "folder.csv" / "d.csv", "vendorid", "9")
    run_stream()
    assert values(
        read_raw(spark, raw_dir), "source_file", "ref_month", "vendorid", "extra"
    ) == [
        ("a [1]+%_2016-01.csv", "2016-01", "1", None),
        ("a [1]+%_2016-01.csv", "2016-01", "1", None),
        ("c_2016-01.csv", "2016-01", "2", "x"),
        ("undated.csv", "unknown", "3", None),
    ]


def test_hidden_files_are_ingested_exactly_once(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("landing", "raw", "checkpoint")]
    file_names = [".late [2].csv", "_2016-01.csv", "plain.csv"]
    for name in file_names:
        write_lines(tmp_path / "landing" / name, "vendorid", "1")
        layers.stream_landing_to_raw(spark, *paths).awaitTermination()
    assert values(read_raw(spark, str(tmp_path / "raw")), "source_file") == file_names


def test_silver_stream_deduplicates_valid_trips_regardless_of_lateness(spark, tmp_path):
    future = trip(datetime(2031, 6, 1))
    past = trip(datetime(2009, 1, 1), vendor_id=None)
    batches = [
        [future, trip(passenger_count=0)],
        [past, past, trip()],
        [trip(), future, past],
    ]
    stream_with_restarts(
        spark, tmp_path, layers.stream_raw_to_silver, add_to_raw, batches
    )
    silver_df = read_silver(spark, str(tmp_path / "table"))
    assert values(silver_df, "pickup_month") == ["2009-01", "2016-01", "2031-06"]


def test_file_quality_metrics_accumulate_across_batches(spark, tmp_path):
    valid, invalid = trip(), trip(seconds=0)
    other_file = {"source_file": "other.csv"}
    batches = [
        [invalid, invalid | other_file],
        [invalid, *[valid] * 20],
        [*[valid] * 3, valid | other_file],
    ]
    result_df = stream_with_restarts(
        spark, tmp_path, indicators.stream_file_quality, add_to_raw, batches
    )
    assert values(result_df) == values(
        invalid_share_per_file(read_raw(spark, f"{tmp_path}/source"))
    )
    assert values(result_df, "invalid_ratio", "is_alert") == [
        (0.08, False),
        (0.5, True),
    ]


@pytest.mark.parametrize(
    ("stream", "report"),
    [
        (indicators.stream_revenue, reports.revenue_by_period),
        (indicators.stream_peak_hours, reports.peak_hours),
    ],
)
def test_gold_table_matches_batch_report(spark, tmp_path, odd_tables, stream, report):
    result_df = stream_with_restarts(
        spark,
        tmp_path,
        stream,
        add_to_silver,
        split_into_three_batches(generate_edge_case_trips()),
    )
    expected_df = report(spark, odd_tables)
    assert values(result_df, *expected_df.columns) == values(expected_df)
    state_stores = list(
        (tmp_path / "checkpoint" / "query" / "state" / "0").glob("[0-9]*")
    )
    assert 0 < len(state_stores) < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_late_trips_are_counted_separately_and_written_exactly_once(spark, tmp_path):
    trips = generate_edge_case_trips()
    stream = demand.stream_hourly_demand
    result_df = stream_with_restarts(
        spark, tmp_path, stream, add_to_silver, split_into_three_batches(trips), "late"
    )
    totals_by_hour = defaultdict(Counter)
    late_trip_ids = []
    for row in trips:
        totals = totals_by_hour[
            row[PICKUP_TIME].replace(minute=0, second=0, microsecond=0)
        ]
        if row["ingestion_timestamp"] - row[PICKUP_TIME] > timedelta(days=45):
            late_trip_ids.append(row["trip_id"])
            totals.update(late=1)
        else:
            totals.update(trips=1, revenue=row["total_amount"])
    expected = [
        (hour, agg["trips"], float(agg["revenue"]), agg["late"])
        for hour, agg in totals_by_hour.items()
    ]
    assert_same_rows(result_df.drop("period").collect(), expected)
    assert values(spark.read.parquet(str(tmp_path / "late")), "trip_id") == sorted(
        late_trip_ids
    )


def test_each_trip_is_counted_in_four_sliding_windows(spark, tmp_path):
    trips = generate_edge_case_trips()
    stream = demand.stream_rolling_demand
    result_df = stream_with_restarts(
        spark, tmp_path, stream, add_to_silver, split_into_three_batches(trips)
    )
    slide_duration = timedelta(minutes=15)
    windows = defaultdict(list)
    for row in trips:
        latest_start = row[PICKUP_TIME] - (row[PICKUP_TIME] - NOON) % slide_duration
        for offset in range(4):
            windows[
                latest_start - offset * slide_duration, *get_pickup_cell(row)
            ].append(row["total_amount"])
    expected = [(*key, len(amounts), sum(amounts)) for key, amounts in windows.items()]
    assert_same_rows(result_df.drop("period").collect(), expected)


def test_session_windows_match_reference_sessionization(spark, tmp_path):
    trips = generate_edge_case_trips()
    result_df = stream_with_restarts(
        spark,
        tmp_path,
        demand.stream_busy_spells,
        add_to_silver,
        split_into_three_batches(trips),
    )
    sessions, max_gap = [], timedelta(minutes=10)
    for cell, pickup_time in sorted(
        (get_pickup_cell(row), row[PICKUP_TIME]) for row in trips
    ):
        if (
            not sessions
            or sessions[-1][0] != cell
            or pickup_time - sessions[-1][1][-1] > max_gap
        ):
            sessions.append((cell, []))
        sessions[-1][1].append(pickup_time)
    expected = [
        (*cell, times[0], times[-1], len(times))
        for cell, times in sessions
        if len(times) >= 3
    ]
    assert values(result_df, *SPELL_COLUMNS) == expected


def test_late_trip_merges_sessions_across_month_boundary(spark, tmp_path):
    midnight = datetime(2016, 2, 1)

    def make_trips(*minute_offsets):
        return [trip(midnight + timedelta(minutes=offset)) for offset in minute_offsets]

    batches = [make_trips(-35, -25, -15), make_trips(5, 15, 25), make_trips(-5)]
    result_df = stream_with_restarts(
        spark, tmp_path, demand.stream_busy_spells, add_to_silver, batches
    )
    start = midnight - timedelta(minutes=35)
    end = midnight + timedelta(minutes=25)
    assert values(result_df, *SPELL_COLUMNS, "total_revenue") == [
        (40.75, -73.98, start, end, 7, 73.5)
    ]


def test_batch_overwrites_only_affected_day_partitions(spark, tmp_path):
    days = [NOON + timedelta(days=offset) for offset in range(3)]
    stream_with_restarts(
        spark, tmp_path, demand.stream_rolling_demand, add_to_silver, [map(trip, days)]
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "table")
    stream_with_restarts(
        spark, tmp_path, demand.stream_rolling_demand, add_to_silver, [[trip(NOON, 60)]]
    )
    assert (
        len(mtimes_before) == 3
        and len(mtimes_before.items() & get_parquet_mtimes(tmp_path / "table").items())
        == 2
    )


def test_alert_table_stays_readable_during_overwrite(spark, tmp_path, monkeypatch):
    observed_counts = []

    def read_then_move(storage, source, target, original_move=Storage.move):
        observed_counts.append(
            values(spark.read.parquet(str(tmp_path / "table")), "row_count")
        )
        original_move(storage, source, target)

    stream_with_restarts(
        spark, tmp_path, indicators.stream_file_quality, add_to_raw, [[trip()]]
    )
    monkeypatch.setattr(Storage, "move", read_then_move)
    result_df = stream_with_restarts(
        spark, tmp_path, indicators.stream_file_quality, add_to_raw, [[trip()]]
    )
    assert observed_counts == [[1]] and values(result_df, "row_count") == [2]
