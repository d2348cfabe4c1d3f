"""Tests for jobs that incrementally update an existing data lake."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from farelake.audits.inventory import delivery_contributions, silver_inventory
from farelake.operators.cleaning import clean_trips
from farelake.operators.footprint import PickupCoverage
from farelake.operators.joins import Lookup
from farelake.plans import append, merge
from farelake.plans import silver as silver_job
from farelake.plans.compact import compact_silver
from farelake.plans.gold import build_gold
from farelake.plans.ingest import ingest_delivery
from farelake.plans.merge import MergeReport, merge_into_silver, with_merge_actions
from farelake.plans.restate import RestateReport, restate_months
from farelake.plans.sync import sync_gold
from farelake.schema import PICKUP_TIME
from farelake.sources import layers
from farelake.sources.layers import read_raw, read_silver, read_silver_all_columns
from farelake.streaming.layers import stream_raw_to_silver
from tests.support import (
    add_to_raw,
    add_to_silver,
    assert_gold_is_current,
    get_parquet_mtimes,
    fail,
    create_raw_df,
    create_silver_df,
    simulate_failed_overwrite,
    trip,
    values,
    write_csv,
)

DECEMBER = datetime(2015, 12, 10)
JANUARY = datetime(2016, 1, 10)
FEBRUARY = datetime(2016, 2, 10)
MARCH = datetime(2016, 3, 10)
LATER = datetime(2016, 6, 1)


def test_restate_does_not_overwrite_other_months_with_out_of_period_trips(
    spark, tmp_path
):
    existing = [trip(DECEMBER), trip(JANUARY), trip(FEBRUARY)]
    silver_dir = add_to_silver(spark, tmp_path / "silver", existing)
    incoming = [
        trip(JANUARY, total_amount=1.0, ref_month="2016-02"),
        trip(JANUARY, total_amount=1.0),
        trip(DECEMBER, total_amount=2.0),
    ]
    raw_dir = add_to_raw(spark, tmp_path / "raw", incoming)
    december_mtimes = get_parquet_mtimes(f"{silver_dir}/pickup_month=2015-12")

    for _ in range(2):
        report = restate_months(spark, raw_dir, silver_dir, str(tmp_path / "strays"))
        assert report == RestateReport(["2016-01", "2016-02"], 1, 1)
        inventory = values(
            silver_inventory(read_silver(spark, silver_dir), report.months)
        )
        assert inventory == [("2015-12", 1, 10.5, False), ("2016-01", 1, 1.0, True)]
    assert get_parquet_mtimes(f"{silver_dir}/pickup_month=2015-12") == december_mtimes
    assert values(read_silver(spark, str(tmp_path / "strays")), "total_amount") == [2.0]


def test_monthly_backfill_matches_full_rebuild(spark, odd_tables, tmp_path):
    raw_dir = str(tmp_path / "raw")
    silver_dir = str(tmp_path / "silver")
    raw_df = spark.read.parquet(f"{odd_tables}/raw_trips.parquet")
    raw_df.write.parquet(raw_dir, partitionBy="ref_month")
    add_to_raw(spark, raw_dir, [trip(MARCH, ref_month="sent 1/2: 100%")])
    trips_added = append.backfill_months(spark, raw_dir, silver_dir).trips_added
    assert list(trips_added) == [
        "2015-99",
        "2016-01",
        "2016-03",
        "sent 1/2: 100%",
        "unknown",
    ]
    assert min(trips_added.values()) > 0
    contributions_df = delivery_contributions(read_silver(spark, silver_dir))
    assert (
        dict(values(contributions_df.groupBy("ref_month").sum("trips_added")))
        == trips_added
    )
    assert append.backfill_month(spark, raw_dir, silver_dir, "2016-01").rows == 0
    assert values(read_silver(spark, silver_dir)) == values(
        clean_trips(read_raw(spark, raw_dir))
    )


def test_leftover_task_output_from_killed_append_adds_no_duplicates(spark, tmp_path):
    silver_dir = add_to_silver(spark, tmp_path / "silver", [trip(DECEMBER)])
    raw_dir = add_to_raw(spark, tmp_path / "raw", [trip(JANUARY)])
    # Simulate the task output Hadoop's committer leaves if the application dies before job commit.
    add_to_silver(
        spark,
        f"{silver_dir}/_temporary/0/task_201602050000_0001_m_000000",
        [trip(JANUARY)],
    )
    append.backfill_months(spark, raw_dir, silver_dir)
    assert values(read_silver(spark, silver_dir), "pickup_month") == [
        "2015-12",
        "2016-01",
    ]


def test_append_tolerates_out_of_range_timestamps(spark, tmp_path):
    # Synthetic min and max meter timestamps, pushed out of range by their time zone offsets.
    extreme_times = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-05:00"]
    incoming = [
        trip(datetime(1, 1, 1)),
        *(trip(**{PICKUP_TIME: ts}) for ts in extreme_times),
    ]
    silver_dir = add_to_silver(spark, tmp_path / "silver", [trip(DECEMBER)])
    raw_dir = add_to_raw(spark, tmp_path / "raw", incoming)
    trips_added = [
        append.backfill_month(spark, raw_dir, silver_dir, "2016-01").rows
        for _ in range(2)
    ]
    assert trips_added == [1, 0]


def test_pickup_coverage_filters_busy_days_by_date_and_quiet_days_by_timestamp(spark):
    hour = timedelta(hours=1)
    incoming_df = create_raw_df(spark, [trip(DECEMBER), *[trip(JANUARY)] * 3])
    pickups = [
        DECEMBER,
        DECEMBER + hour,
        JANUARY,
        JANUARY + hour,
        JANUARY + 24 * hour,
        MARCH,
    ]
    existing_df = create_silver_df(spark, map(trip, pickups))
    coverage = PickupCoverage(incoming_df, max_broadcast_times=3)
    assert coverage.months == ["2015-12", "2016-01"]
    assert values(coverage.narrow(existing_df), "trip_id") == [1, 3, 4]


@pytest.fixture
def built_lake(spark, tmp_path):
    silver_dir = add_to_silver(
        spark, tmp_path / "silver", [trip(JANUARY), trip(FEBRUARY)]
    )
    raw_dir = add_to_raw(
        spark, tmp_path / "raw", [trip(JANUARY), trip(FEBRUARY, 60), trip(MARCH)]
    )
    build_gold(spark, silver_dir, str(tmp_path / "gold"))
    return raw_dir, silver_dir, str(tmp_path / "gold")


def test_refresh_rebuilds_only_months_with_new_trips(spark, built_lake):
    _, silver_dir, gold_dir = built_lake
    january_mtimes = {
        entry
        for entry in get_parquet_mtimes(gold_dir).items()
        if "=2016-01" in entry[0]
    }
    report = append.refresh_gold(spark, *built_lake)
    assert report == append.RefreshReport(2, ["2016-02", "2016-03"])
    assert (
        len(january_mtimes) == 7
        and january_mtimes <= get_parquet_mtimes(gold_dir).items()
    )
    assert_gold_is_current(spark, silver_dir, gold_dir)
    assert append.refresh_gold(spark, *built_lake) == append.RefreshReport(0, [])


def test_refresh_runs_full_build_when_gold_is_missing(spark, tmp_path):
    silver_dir = add_to_silver(spark, tmp_path / "silver", [trip(JANUARY)])
    raw_dir = add_to_raw(spark, tmp_path / "raw", [trip(MARCH)])
    append.refresh_gold(spark, raw_dir, silver_dir, f"{tmp_path}/gold")
    assert_gold_is_current(spark, silver_dir, f"{tmp_path}/gold")


def test_refresh_interrupted_before_gold_build_recovers_on_retry(
    spark, built_lake, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(append, "build_gold", fail)
        append.refresh_gold(spark, *built_lake)
    assert append.refresh_gold(spark, *built_lake).trips_added == 0
    assert_gold_is_current(spark, *built_lake[1:])


@pytest.fixture
def merge_folders(spark, tmp_path):
    existing = [
        trip(DECEMBER),
        trip(JANUARY, vendor_id=None),
        trip(JANUARY),
        trip(FEBRUARY),
    ]
    silver_dir = str(tmp_path / "silver")
    silver_df = create_silver_df(spark, existing).withColumn("meter_model", F.lit("m3"))
    silver_df.write.parquet(silver_dir, partitionBy="pickup_month")
    incoming = [
        trip(DECEMBER, payment_type=5),
        trip(JANUARY, vendor_id=None, payment_type=1),
        trip(JANUARY, vendor_id=None, payment_type=None, ingestion_timestamp=LATER),
        trip(JANUARY, vendor_id=None, payment_type=3, ingestion_timestamp=LATER),
        trip(JANUARY, vendor_id=None, payment_type=4, ingestion_timestamp=LATER),
        trip(JANUARY, passenger_count=0, ingestion_timestamp=LATER),
        trip(FEBRUARY, 60, payment_type=2),
    ]
    return (
        add_to_raw(spark, tmp_path / "raw", incoming),
        silver_dir,
        str(tmp_path / "changes"),
    )


EXPECTED_MERGED_ROWS = [
    (None, 2, None),
    (1, 1, "m3"),
    (2, 3, None),
    (3, 1, "m3"),
    (4, 1, "m3"),
]


def read_merged_rows(spark, silver_dir):
    return values(
        read_silver_all_columns(spark, silver_dir),
        "trip_id",
        "payment_type",
        "meter_model",
    )


def test_merge_upserts_latest_records_and_preserves_unaffected_files(
    spark, merge_folders
):
    _, silver_dir, changes_dir = merge_folders
    unaffected_mtimes = {
        entry
        for entry in get_parquet_mtimes(silver_dir).items()
        if "=2016-01" not in entry[0]
    }
    assert merge_into_silver(spark, *merge_folders) == MergeReport(
        1, 1, ["2016-01"], ["2016-02"]
    )
    assert read_merged_rows(spark, silver_dir) == EXPECTED_MERGED_ROWS
    assert unaffected_mtimes <= get_parquet_mtimes(silver_dir).items()
    actions = values(
        with_merge_actions(read_silver(spark, silver_dir), changes_dir), "merge_action"
    )
    assert actions == ["inserted", "kept", "kept", "kept", "updated"]

    mtimes_before = get_parquet_mtimes(silver_dir)
    assert merge_into_silver(spark, *merge_folders) == MergeReport(0, 0, [], [])
    assert get_parquet_mtimes(silver_dir) == mtimes_before


def test_merge_with_too_many_updates_to_broadcast(spark, merge_folders, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)
    merge_into_silver(spark, *merge_folders)
    assert read_merged_rows(spark, merge_folders[1]) == EXPECTED_MERGED_ROWS


def test_interrupted_merge_recovers_deleted_partition(
    spark, merge_folders, monkeypatch
):
    silver_dir = merge_folders[1]

    def delete_january_and_fail(*args):
        for file in Path(silver_dir, "pickup_month=2016-01").iterdir():
            file.unlink()
        fail()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(layers, "move_partitions", delete_january_and_fail)
        merge_into_silver(spark, *merge_folders)
    assert read_silver(spark, silver_dir).count() == 2
    assert not layers.is_table_complete(spark, silver_dir)

    merge_into_silver(spark, *merge_folders)
    assert read_merged_rows(spark, silver_dir) == EXPECTED_MERGED_ROWS

    add_to_silver(spark, silver_dir, [trip(JANUARY, 5, trip_id=9)])
    merge_into_silver(spark, *merge_folders)
    assert read_merged_rows(spark, silver_dir) == [*EXPECTED_MERGED_ROWS, (9, 1, None)]


def corrupt_parquet_files(directory):
    """Overwrite the Parquet files with zeros, preserving their sizes and modification times."""
    for file, mtime_ns in get_parquet_mtimes(directory).items():
        Path(file).write_bytes(bytes(Path(file).stat().st_size))
        os.utime(file, ns=(mtime_ns, mtime_ns))


def test_restate_month_prunes_raw_and_quarantines_only_its_out_of_period_trips(
    spark, tmp_path
):
    landing_dir, raw_dir, quarantine_dir = (
        tmp_path / name for name in ("landing", "raw", "strays")
    )
    write_csv(landing_dir / "2016-01.csv", [trip(JANUARY), trip(DECEMBER, 1)])
    write_csv(
        landing_dir / "2016-02.csv",
        [trip(FEBRUARY), trip(JANUARY, 2), trip(DECEMBER, 120)],
    )
    write_csv(
        landing_dir / "2016-03.csv", [trip(MARCH), trip(FEBRUARY, 3), trip(DECEMBER, 3)]
    )
    ingest_delivery(spark, str(landing_dir), str(raw_dir))
    silver_dir = add_to_silver(
        spark, tmp_path / "silver", [trip(JANUARY), trip(FEBRUARY, 9)]
    )
    corrupt_parquet_files(raw_dir / "ref_month=2016-01")

    for restated_count in (2, 3):
        report = restate_months(
            spark, str(raw_dir), silver_dir, str(quarantine_dir), ["2016-02"]
        )
        assert report == RestateReport(["2016-02"], restated_count, 1)
        add_to_raw(spark, raw_dir, [trip(FEBRUARY, 4, ref_month="2016-04")])
    assert values(read_silver(spark, str(quarantine_dir)), "trip_duration_min") == [2.0]
    assert values(read_silver(spark, silver_dir), "pickup_month") == [
        "2016-01",
        *["2016-02"] * 3,
    ]


def test_merge_prunes_partitions_and_writes_each_once(
    spark, merge_folders, monkeypatch
):
    raw_dir, silver_dir, _ = merge_folders
    add_to_raw(spark, raw_dir, [trip(JANUARY, 5)])
    corrupt_parquet_files(
        f"{add_to_silver(spark, silver_dir, [trip(MARCH)])}/pickup_month=2016-03"
    )
    original_write, written_months = layers._write, []

    def write_spy(df, table_dir, *args):
        result = original_write(df, table_dir, *args)
        written_months.extend(
            result.partitions if table_dir.startswith(silver_dir) else []
        )
        return result

    monkeypatch.setattr(layers, "_write", write_spy)
    assert merge_into_silver(spark, *merge_folders) == MergeReport(
        2, 1, ["2016-01"], ["2016-02"]
    )
    assert written_months == ["2016-01", "2016-02"]


def test_merge_counts_changes_without_rereading_change_log(
    spark, merge_folders, monkeypatch
):
    def write_and_corrupt(df, table_dir, partition_column):
        layers.replace_table(df, table_dir, partition_column)
        corrupt_parquet_files(table_dir)

    monkeypatch.setattr(merge, "replace_table", write_and_corrupt)
    for writer_name in ("rewrite_partitions", "append_rows"):
        monkeypatch.setattr(merge, writer_name, lambda *args: None)
    assert merge_into_silver(spark, *merge_folders) == MergeReport(
        1, 1, ["2016-01"], ["2016-02"]
    )


def test_shuffle_cleanup_is_enabled_only_for_change_log_write(
    spark, merge_folders, monkeypatch
):
    original_write, cleanup_flags = layers._write, []

    def write_spy(*args):
        cleanup_flags.append(
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        )
        return original_write(*args)

    monkeypatch.setattr(layers, "_write", write_spy)
    merge_into_silver(spark, *merge_folders)
    assert (
        cleanup_flags == ["true", "false", "false"]
        and read_merged_rows(spark, merge_folders[1]) == EXPECTED_MERGED_ROWS
    )


def test_change_log_files_are_sorted_by_pickup_date(spark, tmp_path):
    pickups = [MARCH - timedelta(days=offset) for offset in range(60)]
    raw_dir = add_to_raw(spark, tmp_path / "raw", map(trip, pickups))
    merge_into_silver(
        spark, raw_dir, str(tmp_path / "silver"), str(tmp_path / "changes")
    )
    tables = [
        pq.ParquetFile(file).read() for file in get_parquet_mtimes(tmp_path / "changes")
    ]
    assert sum(map(len, tables)) == len(pickups)
    assert all(table == table.sort_by("pickup_date") for table in tables)


def test_merge_deduplicates_source_and_ignores_unparseable_rows(spark, tmp_path):
    silver_dir = add_to_silver(
        spark, tmp_path / "silver", [trip(JANUARY, vendor_id=None)] * 2
    )
    # Synthetic rows with a missing or unparseable pickup time.
    raw_dir = add_to_raw(
        spark, tmp_path / "raw", [trip(**{PICKUP_TIME: t}) for t in (None, "", "n/a")]
    )
    merge_dirs = raw_dir, silver_dir, str(tmp_path / "changes")
    assert merge_into_silver(spark, *merge_dirs) == MergeReport(0, 0, [], [])

    incoming = [
        trip(day, vendor_id=None, ingestion_timestamp=LATER) for day in (JANUARY, MARCH)
    ]
    add_to_raw(spark, raw_dir, incoming * 3)
    assert merge_into_silver(spark, *merge_dirs) == MergeReport(
        1, 2, ["2016-01"], ["2016-03"]
    )
    silver_rows = values(
        read_silver_all_columns(spark, silver_dir), "trip_id", "ingestion_timestamp"
    )
    assert silver_rows == [(None, LATER), (1, LATER), (2, LATER)]


@pytest.mark.parametrize(("stored_per_day", "raw_scans"), [(1, 1), (80, 2)])
def test_merge_rescans_source_only_to_prefilter_larger_target(
    spark, tmp_path, capsys, stored_per_day, raw_scans
):
    days = [JANUARY + timedelta(days=offset) for offset in range(15)]
    pickups = [
        day + timedelta(minutes=minute)
        for minute in range(stored_per_day)
        for day in days
    ]
    existing = [
        trip(pickup, vendor_id=None)
        for pickup in [*pickups, JANUARY - timedelta(days=1)]
    ]
    silver_dir = add_to_silver(spark, tmp_path / "silver", existing)
    corrections = [trip(day, vendor_id=None, ingestion_timestamp=LATER) for day in days]
    incoming = [*corrections, trip(JANUARY), trip(**{PICKUP_TIME: None})] * 2
    raw_df = read_raw(spark, add_to_raw(spark, tmp_path / "raw", incoming))

    candidates_df = merge.read_merge_candidates(raw_df, silver_dir)
    changes_df = merge.find_changes(raw_df, candidates_df)
    changes_df.explain("formatted")
    assert capsys.readouterr().out.count(f"{tmp_path}/raw]") == raw_scans
    assert values(candidates_df, "trip_id") == [*range(1, 16)]
    updates = [(trip_id, "updated") for trip_id in range(1, 16)]
    assert values(changes_df, "trip_id", "merge_action") == [
        (None, "inserted"),
        *updates,
    ]


def test_pickup_coverage_parses_timestamps_once_for_daily_counts(
    spark, monkeypatch, capsys
):
    def explain_and_build_lookup(days_df):
        days_df.explain()
        return Lookup(days_df)

    monkeypatch.setattr("farelake.operators.footprint.Lookup", explain_and_build_lookup)
    incoming_df = create_raw_df(
        spark, [trip(JANUARY), *[trip(**{PICKUP_TIME: None})] * 3]
    )
    coverage = PickupCoverage(incoming_df.localCheckpoint(), max_broadcast_times=1)
    assert sum("RLIKE" in line for line in capsys.readouterr().out.splitlines()) == 1
    assert coverage.quiet_days == {"2016-01": 1}


def test_jobs_reject_silver_after_interrupted_rebuild(
    spark, built_lake, tmp_path, monkeypatch
):
    raw_dir, silver_dir, gold_dir = built_lake
    gold_mtimes = get_parquet_mtimes(gold_dir)

    def fail_during_overwrite(df, table_dir, partition_column):
        simulate_failed_overwrite(spark, table_dir)
        fail()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(silver_job, "replace_table", fail_during_overwrite)
        silver_job.build_silver(spark, raw_dir, silver_dir)
    add_to_silver(spark, silver_dir, [trip(MARCH)])

    for job, *job_dirs in [
        (append.refresh_gold, raw_dir, silver_dir, gold_dir),
        (append.backfill_months, raw_dir, silver_dir),
        (merge_into_silver, raw_dir, silver_dir, str(tmp_path / "changes")),
        (restate_months, raw_dir, silver_dir, str(tmp_path / "strays")),
        (compact_silver, f"{silver_dir}/"),
        (sync_gold, silver_dir, gold_dir),
        (build_gold, silver_dir, gold_dir),
    ]:
        with pytest.raises(layers.IncompleteTableError):
            job(spark, *job_dirs)
    with pytest.raises(StreamingQueryException, match="has not finished"):
        stream_raw_to_silver(
            spark, raw_dir, silver_dir, str(tmp_path / "stream")
        ).awaitTermination()
    assert get_parquet_mtimes(gold_dir) == gold_mtimes

    silver_job.build_silver(spark, raw_dir, silver_dir)
    assert sync_gold(spark, silver_dir, gold_dir).silver_rows == 3


def test_refresh_rejects_silver_emptied_by_external_writer(spark, built_lake):
    simulate_failed_overwrite(spark, built_lake[1])
    with pytest.raises(layers.IncompleteTableError):
        append.refresh_gold(spark, *built_lake)


def test_pickup_coverage_broadcasts_lowest_volume_days_first(spark):
    days = [DECEMBER + timedelta(days=offset) for offset in range(30)]
    incoming_df = create_raw_df(
        spark, [trip(day) for day in days] + [trip(days[0])] * 100
    )
    existing_df = create_silver_df(
        spark, [trip(day + timedelta(hours=1)) for day in days]
    )
    assert values(
        PickupCoverage(incoming_df, max_broadcast_times=28).narrow(existing_df),
        "trip_id",
    ) == [1, 30]
