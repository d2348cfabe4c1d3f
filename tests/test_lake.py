"""Tests for the silver, gold and export stages and the end-to-end pipeline."""

import csv
import logging
import re
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake import reports
from farelake.audits.gold_layer import (
    read_exported_lines,
    published_counts,
    read_stored_rows,
)
from farelake.operators.cleaning import clean_trips
from farelake.plans import lake
from farelake.plans import silver as silver_job
from farelake.plans.export import export_gold
from farelake.plans.gold import GoldOptions, build_gold
from farelake.plans.silver import SilverReport, build_silver, clean_trips_by_day
from farelake.schema import SOURCE_TYPES
from farelake.session import changed_settings
from farelake.sources.gold_tables import GOLD_TABLES
from farelake.sources.layers import IncompleteTableError, read_silver, replace_table
from tests.awkward import generate_edge_case_trips
from tests.support import (
    add_to_raw,
    add_to_silver,
    assert_gold_is_current,
    get_parquet_mtimes,
    disable_broadcast_and_coalescing,
    create_raw_df,
    simulate_failed_overwrite,
    trip,
    values,
    write_csv,
)

FEBRUARY = datetime(2016, 2, 10, 8)


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


@pytest.fixture(scope="module")
def gold_dir(spark, tmp_path_factory):
    lake_root = tmp_path_factory.mktemp("lake")
    trips = generate_edge_case_trips()
    report = build_gold(
        spark,
        add_to_silver(spark, lake_root / "silver", trips),
        str(lake_root / "gold"),
    )
    assert (report.silver_rows, len(report.tables)) == (len(trips), 7)
    return lake_root / "gold"


def test_build_silver_overwrites_entire_layer(spark, tmp_path):
    silver_path = add_to_silver(
        spark, tmp_path / "silver", [trip(datetime(2014, 5, 1))]
    )
    raw_path = add_to_raw(
        spark, tmp_path / "raw", [trip(), trip(), trip(FEBRUARY), trip(seconds=0)]
    )
    assert build_silver(spark, raw_path, silver_path) == SilverReport(4, 2, 2, 0.5)
    assert values(read_silver(spark, silver_path), "pickup_month") == [
        "2016-01",
        "2016-02",
    ]


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_table_and_csv_copy_match_report(spark, gold_dir, odd_tables, name):
    table = GOLD_TABLES[name]
    expected = values(getattr(reports, name)(spark, odd_tables))
    (csv_path,) = (gold_dir / f"{name}_csv").glob("*.csv")
    assert values(table.read(spark, str(gold_dir))) == expected
    assert values(table.read_csv(spark, str(csv_path))) == expected


def test_silver_shuffles_once_and_writes_at_most_one_file_per_day(
    spark, tmp_path, capsys, monkeypatch
):
    trips = [trip(FEBRUARY + timedelta(days=i % 3 * 30, seconds=i)) for i in range(300)]
    for batch in (trips[:200], trips[100:]):
        raw_path = add_to_raw(spark, tmp_path / "raw", batch)

    def explain_and_replace(df, *args):
        df.explain()
        return replace_table(df, *args)

    monkeypatch.setattr(silver_job, "replace_table", explain_and_replace)
    with disable_broadcast_and_coalescing(spark):
        assert build_silver(spark, raw_path, str(tmp_path / "silver")).rows_kept == 300
    assert len(re.findall("Exchange", capsys.readouterr().out)) == 1
    assert len(get_parquet_mtimes(tmp_path / "silver")) == 3


def test_silver_splits_skewed_days_and_deduplicates_before_shuffle(spark, monkeypatch):
    skewed_day_trips = [trip(FEBRUARY + timedelta(seconds=i)) for i in range(1000)]
    raw_df = create_raw_df(spark, skewed_day_trips + [trip()] * 500)
    shuffle_row_counts = []

    def count_and_deduplicate(df, skewed_days, original=silver_job.drop_copies_by_day):
        shuffle_row_counts.append(df.count())
        return original(df, skewed_days)

    monkeypatch.setattr(silver_job, "drop_copies_by_day", count_and_deduplicate)
    with disable_broadcast_and_coalescing(spark), changed_settings(
        spark, {"spark.sql.shuffle.partitions": 40}
    ):
        trips_df = clean_trips_by_day(raw_df, 1500, rows_per_task=50)
        assert (
            max(values(trips_df.groupBy(F.spark_partition_id()).count(), "count")) < 250
        )
    assert shuffle_row_counts == [1001] and values(trips_df) == values(
        clean_trips(raw_df)
    )


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_each_gold_file_is_sorted_and_includes_month_column(spark, gold_dir, name):
    table = GOLD_TABLES[name]
    sorted_rows = (
        table.read(spark, str(gold_dir)).sort(table.order()).toArrow().to_pylist()
    )
    file_rows = [
        pq.ParquetFile(file).read().to_pylist()
        for file in get_parquet_mtimes(gold_dir / name)
    ]
    assert sum(map(len, file_rows)) == len(sorted_rows)
    for rows in file_rows:
        assert rows == [
            row for row in sorted_rows if row["pickup_month"] == rows[0]["pickup_month"]
        ]


def test_stored_rows_are_numbered_per_file(spark, gold_dir):
    peak_hours_df = read_stored_rows(spark, str(gold_dir)).filter(
        "table_name = 'peak_hours'"
    )
    actual = values(peak_hours_df, "pickup_month", "group_code", "trip_count", "row_no")
    assert actual == values(GOLD_TABLES["peak_hours"].read(spark, str(gold_dir)))


def test_incremental_gold_build_falls_back_to_full_rebuild(spark, tmp_path):
    silver_path = add_to_silver(spark, tmp_path / "silver", [trip(), trip(FEBRUARY)])
    gold_path = str(tmp_path / "gold")
    build_gold(spark, silver_path, gold_path, ["2016-02"])
    incompatible_df = spark.range(1).selectExpr(
        "'2016-01' AS pickup_month", "1 AS rank"
    )
    incompatible_df.write.parquet(
        f"{gold_path}/peak_hours", "overwrite", "pickup_month"
    )
    assert build_gold(spark, silver_path, gold_path, ["2016-02"]).silver_rows == 2
    assert_gold_is_current(spark, silver_path, gold_path)


def test_large_amounts_are_exported_without_scientific_notation(spark, tmp_path):
    table = GOLD_TABLES["revenue_by_period"]
    row = ("2016-01", 2, 25_000_030.0, 123_456_789_012.34, 0.1, None, -0.01)
    spark.createDataFrame([row], table.schema).write.parquet(
        table.folder(str(tmp_path))
    )
    export_gold(spark, str(tmp_path), str(tmp_path / "export"))
    lines = (tmp_path / "export" / "revenue_by_period.csv").read_text().splitlines()
    assert lines[1] == "2016-01,2,25000030.0,123456789012.34,0.1,,-0.01"


def test_published_counts_reconcile(spark, gold_dir):
    counts = published_counts(spark, str(gold_dir)).collect()
    assert all(row.row_count == row.csv_row_count for row in counts)
    for name in GOLD_TABLES.keys() - {"peak_hours", "distance_duration_stats"}:
        trip_count = sum(row.trip_total for row in counts if row.table_name == name)
        assert trip_count == len(generate_edge_case_trips())


def test_build_gold_applies_options(spark, tmp_path):
    silver_path = add_to_silver(spark, tmp_path / "silver", [trip()])
    options = GoldOptions(grid_precision=1, weekday_names={6: "Friday"})
    build_gold(spark, silver_path, str(tmp_path), options=options)
    regions_df, weekdays_df = (
        GOLD_TABLES[name].read(spark, str(tmp_path))
        for name in ("demand_by_region", "trips_by_weekday")
    )
    assert values(regions_df, "pickup_lat_grid") == [40.8]
    assert values(weekdays_df, "weekday_name") == ["Friday"]


def test_export_is_sorted_regardless_of_gold_partitioning(
    spark, gold_dir, tmp_path, caplog
):
    table_names = ["demand_by_region", "payment_type_distribution", "peak_hours"]
    for name in table_names:
        repartitioned_df = GOLD_TABLES[name].read(spark, str(gold_dir)).repartition(5)
        repartitioned_df.write.parquet(str(tmp_path / "gold" / name))
    export_path = tmp_path / "export"
    write_csv(export_path / "peak_hours.csv", [trip()])

    with caplog.at_level(logging.WARNING):
        report = export_gold(spark, str(tmp_path / "gold"), str(export_path))
    assert "trips_by_hour" in report.missing_tables and "trips_by_hour" in caplog.text
    assert sorted(file.name for file in export_path.iterdir()) == [
        f"{name}.csv" for name in table_names
    ]

    sort_keys = {
        "demand_by_region": lambda row: (
            -int(row["trip_count"]),
            row["pickup_month"],
            float(row["pickup_lat_grid"]),
            float(row["pickup_lon_grid"]),
        ),
        "payment_type_distribution": lambda row: (
            row["pickup_month"],
            float(row["payment_type"] or "-inf"),
        ),
        "peak_hours": lambda row: (row["pickup_month"], int(row["rank"])),
    }
    exported_lines = values(
        read_exported_lines(spark, str(export_path)),
        "file_name",
        "line_no",
        "trip_count",
    )
    for name, sort_key in sort_keys.items():
        rows = read_csv_rows(export_path / f"{name}.csv")
        assert rows == sorted(rows, key=sort_key)
        assert rows == read_csv_rows(*(gold_dir / f"{name}_csv").glob("*.csv"))
        counts = [count for file, _, count in exported_lines if file == f"{name}.csv"]
        assert counts == [int(row["trip_count"]) for row in rows]


def test_existing_raw_layer_with_inferred_schemas_is_supported(spark, tmp_path):
    raw_path, silver_path, gold_path = (
        str(tmp_path / name) for name in ("raw", "silver", "gold")
    )
    deliveries = {
        "2016-01": (trip(fare_amount=9), "RateCodeID"),
        "2016-02": (trip(FEBRUARY, fare_amount=9.5), "RatecodeID"),
    }
    for month, (row, ratecode_col) in deliveries.items():
        write_csv(tmp_path / f"{month}.csv", [row])
        inferred_df = spark.read.csv(
            str(tmp_path / f"{month}.csv"), header=True, inferSchema=True
        )
        lineage_cols = {"source_file": F.lit(month), "ingestion_timestamp": F.now()}
        renamed_df = inferred_df.withColumnsRenamed(
            {"vendorid": "VendorID", "ratecodeid": ratecode_col}
        )
        renamed_df.withColumns(lineage_cols).write.parquet(
            f"{raw_path}/ref_month={month}"
        )

    build_silver(spark, raw_path, silver_path)
    assert build_gold(spark, silver_path, gold_path).silver_rows == 2
    trips_df = read_silver(spark, silver_path).filter(
        F.isnotnull("ingestion_timestamp")
    )
    expected = [
        tuple(row[name] for name in SOURCE_TYPES) for row, _ in deliveries.values()
    ]
    assert values(trips_df, *SOURCE_TYPES) == expected


def test_failed_overwrite_is_not_treated_as_empty_table(spark, tmp_path):
    silver_path = add_to_silver(spark, tmp_path / "silver", [trip()])
    gold_path = str(tmp_path / "gold")
    build_gold(spark, silver_path, gold_path)

    simulate_failed_overwrite(spark, silver_path)
    with pytest.raises(IncompleteTableError):
        build_gold(spark, silver_path, gold_path)

    simulate_failed_overwrite(spark, f"{gold_path}/peak_hours")
    assert export_gold(spark, gold_path, str(tmp_path / "export")).missing_tables == [
        "peak_hours"
    ]
    assert len(read_csv_rows(tmp_path / "export" / "trips_by_hour.csv")) == 1


def run_pipeline(spark, base_path):
    paths = (str(base_path / name) for name in ("landing", "lake", "export"))
    return lake.run_lake(spark, *paths, retry_delay_seconds=0)


def test_failed_run_resumes_and_overwrites_partial_output(spark, tmp_path, monkeypatch):
    write_csv(
        tmp_path / "landing" / "a_2016-01.csv",
        [trip(), trip(FEBRUARY), trip(seconds=0)],
    )
    write_csv(tmp_path / "landing" / "a_2016-01 (1).csv", [trip()])

    def fail_after_partial_write(spark, raw_dir, silver_dir, *args):
        add_to_silver(spark, silver_dir, [trip()])
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(
        lake.StageFailedError, match="silver"
    ):
        patch.setattr(lake, "build_silver", fail_after_partial_write)
        run_pipeline(spark, tmp_path)
    assert not (tmp_path / "lake" / "gold").exists()

    monkeypatch.setattr(lake, "ingest_delivery", None)
    stage_reports = run_pipeline(spark, tmp_path)
    assert sum(stage_reports["raw"]["rows_per_file"].values()) == 4
    assert (
        stage_reports["silver"]["rows_kept"]
        == stage_reports["gold"]["silver_rows"]
        == 2
    )
    assert len(list((tmp_path / "export").iterdir())) == 7
    revenue_rows = read_csv_rows(tmp_path / "export" / "revenue_by_period.csv")
    assert [row["total_revenue"] for row in revenue_rows] == ["10.5", "10.5"]


def test_empty_delivery_exports_header_only_files(spark, tmp_path):
    write_csv(tmp_path / "landing" / "a_2016-01.csv", [])
    assert run_pipeline(spark, tmp_path)["silver"]["discarded_share"] is None
    for name, table in GOLD_TABLES.items():
        assert (tmp_path / "export" / f"{name}.csv").read_text() == ",".join(
            table.columns
        ) + "\n"


@dataclass
class Done:
    pass


@pytest.fixture
def attempt(spark, tmp_path):
    """Provide a function that runs stages a, b and c and returns the call sequence.

    Stage b raises on its first `failures` calls. A trailing "!" marks a failed run.
    """

    def run_stages(failures, fingerprint="same"):
        calls = []

        def run_stage(name):
            calls.append(name)
            if name == "b" and calls.count("b") <= failures:
                raise OSError
            return Done()

        stages = {name: lambda name=name: run_stage(name) for name in "abc"}
        try:
            lake.run_stages(spark, stages, str(tmp_path), fingerprint, 0)
        except lake.StageFailedError:
            calls.append("!")
        return "".join(calls)

    return run_stages


def test_failed_stage_is_retried_once(attempt):
    assert attempt(failures=1) == "abbc"
    assert attempt(failures=2) == "abb!"
    assert attempt(failures=0) == "bc"
    assert attempt(failures=0) == "abc"


def test_changed_delivery_restarts_from_first_stage(attempt):
    assert attempt(failures=2) == "abb!"
    assert attempt(failures=0, fingerprint="other") == "abc"
