"""Tests that reports return the same results from lake directories and equivalent input tables."""

import re
from collections import defaultdict

import pytest

from farelake import reports
from farelake.plans.quarantine import quarantine_landing, quarantine_raw
from farelake.session import changed_settings
from farelake.sources.landing import read_file_lines
from farelake.sources.tables import SomeMonths, read_table
from farelake.streaming import replays
from tests.awkward import build_edge_case_tables
from tests.support import add_to_raw, add_to_silver, trip, values, write_lines


@pytest.fixture(scope="module")
def lake_dir(spark, odd_tables, tmp_path_factory):
    lake_root = tmp_path_factory.mktemp("lake")
    tables = build_edge_case_tables()
    lines_by_file = defaultdict(list)
    for line in tables["trip_file_lines"]:
        lines_by_file[line["file_id"]].append(line["line_text"])
    for file in tables["trip_files"]:
        write_lines(
            lake_root / "landing" / file["file_name"],
            file["header"],
            *lines_by_file[file["file_id"]],
        )
    raw_df = read_table(spark, odd_tables, "raw_trips")
    raw_df.write.parquet(f"{lake_root}/raw", partitionBy="ref_month")
    add_to_silver(spark, lake_root / "silver", tables["stored_trips"])
    return str(lake_root)


@pytest.mark.parametrize(
    "report",
    [
        reports.csv_schema_drift,
        reports.file_yield_report,
        reports.near_duplicate_trips,
        replays.stream_peak_hours,
    ],
)
def test_report_on_lake_matches_report_on_input_tables(
    spark, lake_dir, odd_tables, report
):
    assert values(report(spark, lake_dir)) == values(report(spark, odd_tables))


@pytest.mark.parametrize(
    ("report", "month"),
    [
        (reports.trips_by_hour, "pickup_month"),
        (reports.raw_column_profile, "ref_month"),
    ],
)
def test_month_filter_prunes_partitions(spark, lake_dir, capsys, report, month):
    march_df = report(spark, SomeMonths(lake_dir, ["2016-03"]))
    march_df.explain("formatted")
    assert re.search(
        rf"PartitionFilters: .*{month}#\d+ = 2016-03", capsys.readouterr().out
    )
    assert (
        values(march_df)
        == values(report(spark, lake_dir).filter(f"{month} = '2016-03'"))
        != []
    )


def test_rows_per_file_includes_files_skipped_by_ingestion(spark, lake_dir, odd_tables):
    top_level_df = reports.rows_per_file(spark, odd_tables).filter(
        "source_file NOT LIKE '%/%'"
    )
    assert values(reports.rows_per_file(spark, lake_dir)) == values(top_level_df)


def test_missing_trip_ids_are_derived_from_natural_key(spark, tmp_path):
    trips_without_id = [trip(trip_id=None), trip(trip_id=None, vendor_id=None)]
    add_to_silver(
        spark, tmp_path / "silver", [*trips_without_id, trip(seconds=5, trip_id=7)]
    )
    trip_ids = set(values(read_table(spark, str(tmp_path), "stored_trips"), "trip_id"))
    assert len(trip_ids) == 3 and 7 in trip_ids and None not in trip_ids


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = ["", "header", *(f"line {line_no}" for line_no in range(3, 500))]
    write_lines(tmp_path / "a.csv", *lines)
    write_lines(tmp_path / "header only.csv", "header")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 333}):
        numbered_lines = values(
            read_file_lines(spark, str(tmp_path)), "line_no", "line_text"
        )
    assert numbered_lines == list(enumerate(lines, start=1))[2:]


def test_malformed_lines_are_quarantined_with_line_numbers(spark, tmp_path):
    # The malformed lines are synthetic test data.
    write_lines(
        tmp_path / "landing" / "a.csv", "a,b", "1,2", "", "1", "a,b", '1,"2,3"', "1,2,"
    )
    report = quarantine_landing(spark, f"{tmp_path}/landing", f"{tmp_path}/quarantine")
    assert report.rows_per_file == {"a.csv": 3}
    assert values(
        spark.read.parquet(f"{tmp_path}/quarantine"), "line_no", "reason"
    ) == [
        (4, "too_few_fields"),
        (5, "repeated_header"),
        (7, "too_many_fields"),
    ]


def test_rejected_rows_for_selected_month_are_quarantined_unmodified(spark, tmp_path):
    rows = [trip(), trip(passenger_count=" 9 "), trip(seconds=0, ref_month="2016-02")]
    raw_path = add_to_raw(spark, tmp_path / "raw", rows)
    report = quarantine_raw(spark, raw_path, f"{tmp_path}/quarantine", month="2016-01")
    assert report.rows_per_file == {"trips_2016-01.csv": 1}
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert values(quarantine_df, "passenger_count", "failed_rules") == [
        (" 9 ", "passengers")
    ]
