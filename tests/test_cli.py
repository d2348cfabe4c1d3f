"""Tests for running jobs, streams and reports from the CLI."""

import json

import pytest

from farelake.cli import JOBS, REPORTS, STREAMS, main
from tests.support import add_to_raw, trip, values, write_csv, write_lines


def test_job_prints_report_and_stream_consumes_job_output(spark, tmp_path, capsys):
    write_csv(tmp_path / "landing" / "2016-01.csv", [trip(), trip(seconds=0)])
    main(
        ["ingest", f"--landing-dir={tmp_path}/landing", f"--raw-dir={tmp_path}/raw"],
        spark,
    )
    assert json.loads(capsys.readouterr().out)["rows_per_file"] == {"2016-01.csv": 2}

    dir_args = [
        f"--{name}-dir={tmp_path}/{name}" for name in ("raw", "table", "checkpoint")
    ]
    main(["stream", "file-quality", *dir_args, "--threshold=0.6"], spark)
    assert values(spark.read.parquet(f"{tmp_path}/table")) == [
        ("2016-01.csv", 2, 1, 0.5, False)
    ]


def test_report_accepts_report_specific_options(spark, odd_tables, tmp_path):
    dir_args = [f"--tables-dir={odd_tables}", f"--output-dir={tmp_path}/labels"]
    main(["report", "map_labels", *dir_args, "--locale=de"], spark)
    labels_df = spark.read.parquet(f"{tmp_path}/labels")
    assert set(values(labels_df, "payment_type_label")) == {"Bar", None}


def test_report_can_be_filtered_by_month(spark, odd_tables, tmp_path):
    dir_args = [f"--tables-dir={odd_tables}", f"--output-dir={tmp_path}/revenue"]
    main(
        ["report", "revenue_by_period", *dir_args, "--months", "1969-12", "2016-02"],
        spark,
    )
    revenue_df = spark.read.parquet(f"{tmp_path}/revenue")
    assert values(revenue_df, "pickup_month") == ["1969-12", "2016-02"]


def test_quality_limits_are_loaded_from_settings_file(spark, tmp_path, capsys):
    raw_dir = add_to_raw(spark, tmp_path / "raw", [trip(passenger_count=8)])
    command = ["silver", f"--raw-dir={raw_dir}", f"--silver-dir={tmp_path}/silver"]
    write_lines(tmp_path / "vans.toml", "[limits]", "passengers = [1, 8]")
    main([*command, f"--settings={tmp_path}/vans.toml"], spark)
    assert json.loads(capsys.readouterr().out)["rows_kept"] == 1

    dir_args = [f"--tables-dir={tmp_path}", f"--output-dir={tmp_path}/report"]
    main(
        ["report", "quality_report", *dir_args, f"--settings={tmp_path}/vans.toml"],
        spark,
    )
    assert values(spark.read.parquet(f"{tmp_path}/report"), "rows_kept") == [1]

    with pytest.raises(SystemExit):
        main([*command, f"--settings={tmp_path}/absent.toml"], spark)
    assert "absent.toml" in capsys.readouterr().err


def test_every_command_has_help(capsys):
    commands = [[name] for name in JOBS]
    commands += [["stream", name] for name in STREAMS] + [
        ["report", name] for name in REPORTS
    ]
    for command in [[], ["stream"], ["report"], *commands]:
        with pytest.raises(SystemExit) as exc_info:
            main([*command, "--help"])
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out
