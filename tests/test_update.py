"""Test incremental jobs that automatically detect changed month partitions."""

from datetime import datetime

import pytest

from farelake.operators.cleaning import QualityLimits
from farelake.plans import sync, update
from farelake.plans.gold import GoldOptions, build_gold
from farelake.plans.lake import run_lake
from farelake.plans.restate import restate_months
from farelake.plans.sync import SyncReport, sync_gold
from farelake.plans.update import UpdateReport, update_lake
from farelake.sources.layers import read_raw, read_silver
from farelake.sources.ledger import VersionManifest
from tests.support import (
    add_to_raw,
    add_to_silver,
    assert_gold_is_current,
    get_parquet_mtimes,
    fail,
    simulate_failed_overwrite,
    trip,
    values,
    write_csv,
)

DECEMBER = datetime(2015, 12, 10)
JANUARY = datetime(2016, 1, 10)
FEBRUARY = datetime(2016, 2, 10)
EMPTY_REPORT = UpdateReport([], [], 0, [])


def advance_ledger(spark, path, versions):
    with VersionManifest(spark, str(path)).advancing_to(versions) as changed_months:
        return changed_months


def test_manifest_reports_added_changed_and_deleted_months_once(spark, tmp_path):
    path = tmp_path / "ledger.json"
    assert advance_ledger(spark, path, {"a": "1", "b": "1", "c": "1"}) == [
        "a",
        "b",
        "c",
    ]
    assert advance_ledger(spark, path, {"a": "1", "b": "2", "d": "1"}) == [
        "b",
        "c",
        "d",
    ]
    assert advance_ledger(spark, path, {"a": "1", "b": "2", "d": "1"}) == []


def test_manifest_reports_uncommitted_months_even_if_versions_revert(spark, tmp_path):
    path = tmp_path / "ledger.json"
    advance_ledger(spark, path, {"a": "1", "b": "1"})
    with pytest.raises(OSError), VersionManifest(spark, str(path)).advancing_to(
        {"a": "1", "c": "1"}
    ):
        fail()
    assert advance_ledger(spark, path, {"a": "1", "b": "1"}) == ["b", "c"]


def test_sync_retries_rewritten_and_emptied_months_after_failure(
    spark, tmp_path, monkeypatch
):
    silver_dir = add_to_silver(
        spark, tmp_path / "silver", map(trip, [DECEMBER, JANUARY, FEBRUARY])
    )
    gold_dir = str(tmp_path / "gold")
    assert sync_gold(spark, silver_dir, gold_dir) == SyncReport(
        ["2015-12", "2016-01", "2016-02"], 3
    )
    december_mtimes = {
        entry
        for entry in get_parquet_mtimes(gold_dir).items()
        if "=2015-12" in entry[0]
    }

    raw_dir = add_to_raw(spark, tmp_path / "raw", [trip(JANUARY, payment_type=2)])
    restate_months(
        spark, raw_dir, silver_dir, str(tmp_path / "strays"), ["2016-01", "2016-02"]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sync, "build_gold", fail)
        sync_gold(spark, silver_dir, gold_dir)

    assert sync_gold(spark, silver_dir, gold_dir) == SyncReport(
        ["2016-01", "2016-02"], 1
    )
    assert (
        len(december_mtimes) == 7
        and december_mtimes <= get_parquet_mtimes(gold_dir).items()
    )
    assert_gold_is_current(spark, silver_dir, gold_dir)
    assert sync_gold(spark, silver_dir, gold_dir) == SyncReport([], 0)


def test_sync_fully_rebuilds_on_first_run_and_when_options_change(spark, tmp_path):
    gold_dir = str(tmp_path / "gold")
    build_gold(
        spark, add_to_silver(spark, tmp_path / "earlier", [trip(DECEMBER)]), gold_dir
    )
    silver_dir = add_to_silver(spark, tmp_path / "silver", [trip(JANUARY)])
    for options in (GoldOptions(), GoldOptions(grid_precision=1)):
        assert sync_gold(spark, silver_dir, gold_dir, options) == SyncReport(
            ["2016-01"], 1
        )
    assert_gold_is_current(spark, silver_dir, gold_dir, options)


def read_exports(export_dir):
    return {file.name: file.read_text() for file in export_dir.iterdir()}


def test_incremental_update_skips_unchanged_partitions_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    paths = [str(tmp_path / name) for name in ("landing", "lake", "export")]
    write_csv(landing_dir / "2015-12.csv", [trip(DECEMBER), trip(DECEMBER, seconds=0)])
    write_csv(landing_dir / "2016-01.csv", [trip(JANUARY)])
    months = ["2015-12", "2016-01"]
    files = [f"{month}.csv" for month in months]
    assert update_lake(spark, *paths) == UpdateReport(files, [], 2, months)
    december_mtimes = {
        entry
        for entry in get_parquet_mtimes(tmp_path / "lake").items()
        if "=2015-12" in entry[0]
    }

    write_csv(
        landing_dir / "2016-02.csv",
        [trip(FEBRUARY), trip(JANUARY), trip(JANUARY, seconds=60)],
    )
    write_csv(landing_dir / "2016-03.csv", [])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(update, "read_delivery", fail)
        update_lake(spark, *paths)
    report = update_lake(spark, *paths)
    assert report == UpdateReport(
        ["2016-02.csv", "2016-03.csv"], [], 2, ["2016-01", "2016-02"]
    )
    assert (
        len(december_mtimes) == 9
        and december_mtimes <= get_parquet_mtimes(tmp_path / "lake").items()
    )
    assert update_lake(spark, *paths) == EMPTY_REPORT

    run_lake(
        spark,
        str(landing_dir),
        str(tmp_path / "rebuilt"),
        str(tmp_path / "rebuilt_export"),
    )
    assert read_exports(tmp_path / "export") == read_exports(
        tmp_path / "rebuilt_export"
    )


def test_update_with_empty_input_exports_headers_only(spark, tmp_path):
    write_csv(tmp_path / "landing" / "2016-01.csv", [])
    paths = [str(tmp_path / name) for name in ("landing", "lake", "export")]
    assert update_lake(spark, *paths) == UpdateReport(["2016-01.csv"], [], 0, [])
    assert [
        text.count("\n") for text in read_exports(tmp_path / "export").values()
    ] == [1] * 7


def test_archiving_ingested_files_preserves_their_trips(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("landing", "lake", "export")]
    write_csv(tmp_path / "landing" / "2016-01.csv", [trip(JANUARY)])
    update_lake(spark, *paths)
    (tmp_path / "landing" / "2016-01.csv").rename(tmp_path / "archived.csv")
    write_csv(tmp_path / "landing" / "2016-02.csv", [trip(FEBRUARY)])
    assert update_lake(spark, *paths) == UpdateReport(
        ["2016-02.csv"], [], 1, ["2016-02"]
    )
    assert read_silver(spark, f"{tmp_path}/lake/silver").count() == 2

    simulate_failed_overwrite(spark, tmp_path / "lake" / "silver")
    write_csv(tmp_path / "landing" / "2015-12.csv", [trip(DECEMBER)])
    assert update_lake(spark, *paths).trips_added == 3


def assert_exports_match_full_rebuild(spark, base_dir, **settings):
    rebuild_paths = [
        str(base_dir / name) for name in ("landing", "rebuilt", "rebuilt_export")
    ]
    run_lake(spark, *rebuild_paths, **settings)
    assert read_exports(base_dir / "export") == read_exports(
        base_dir / "rebuilt_export"
    )


@pytest.fixture
def built(spark, tmp_path):
    """Run a full build and return its paths. One January file has a late-arriving December trip."""
    landing_dir = tmp_path / "landing"
    write_csv(
        landing_dir / "b_2016-01.csv",
        [trip(JANUARY, total_amount=1000.0), trip(DECEMBER)],
    )
    write_csv(
        landing_dir / "c_2016-01.csv",
        [trip(JANUARY), trip(JANUARY, 60, passenger_count=8)],
    )
    write_csv(landing_dir / "d_2016-02.csv", [trip(FEBRUARY)])
    paths = [str(tmp_path / name) for name in ("landing", "lake", "export")]
    run_lake(spark, *paths)
    return paths


def test_corrected_file_with_fewer_rows_replaces_its_trips(
    spark, built, tmp_path, monkeypatch
):
    assert update_lake(spark, *built) == EMPTY_REPORT
    february_mtimes = {
        entry
        for entry in get_parquet_mtimes(built[1]).items()
        if "=2016-02" in entry[0]
    }

    write_csv(
        tmp_path / "landing" / "b_2016-01.csv", [trip(JANUARY, total_amount=20.0)]
    )
    for failing_step in ("read_delivery", "Deliveries"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(update, failing_step, fail)
            update_lake(spark, *built)
    months = ["2015-12", "2016-01"]
    assert update_lake(spark, *built) == UpdateReport(
        ["b_2016-01.csv"], months, 0, months
    )
    assert (
        "\n2016-01,2,30.5,"
        in read_exports(tmp_path / "export")["revenue_by_period.csv"]
    )
    assert february_mtimes <= get_parquet_mtimes(built[1]).items()
    assert_exports_match_full_rebuild(spark, tmp_path)


def test_late_file_preserves_archived_rows_and_deduplicates_like_full_rebuild(
    spark, built, tmp_path
):
    main_file = tmp_path / "landing" / "c_2016-01.csv"
    archived_file = main_file.rename(tmp_path / "archived.csv")
    write_csv(
        main_file.with_stem("a_2016-01"),
        [trip(JANUARY, payment_type=2), trip(JANUARY, 5)],
    )
    assert update_lake(spark, *built) == UpdateReport(
        ["a_2016-01.csv"], [], 1, ["2016-01"]
    )
    assert (
        values(read_raw(spark, f"{built[1]}/raw"), "source_file").count(main_file.name)
        == 2
    )
    archived_file.rename(main_file)
    assert_exports_match_full_rebuild(spark, tmp_path)


def test_changing_quality_limits_reprocesses_all_raw_data(spark, built, tmp_path):
    limits = QualityLimits(passengers=(1, 8))
    report = update_lake(spark, *built, limits)
    assert (report.loaded_files, report.trips_added) == ([], 5)
    assert_exports_match_full_rebuild(spark, tmp_path, limits=limits)
