"""Tests for ingesting CSV deliveries into the raw layer."""

from datetime import UTC, datetime, timedelta

import pytest

from farelake.audits.deliveries import malformed_lines, rows_per_file
from farelake.audits.inventory import raw_inventory
from farelake.operators.cleaning import parse_raw_rows
from farelake.plans.ingest import ingest_delivery
from farelake.session import changed_settings
from farelake.sources.landing import read_file_lines, read_file_list
from farelake.sources.layers import read_raw
from tests.support import get_parquet_mtimes, values, write_lines


@pytest.fixture
def load(spark, tmp_path):
    """Provide a function that ingests {file name: lines} and returns the report and raw layer."""

    def ingest_files(files):
        landing_dir = tmp_path / f"landing-{len(list(tmp_path.iterdir()))}"
        for name, lines in files.items():
            write_lines(landing_dir / name, *lines)
        report = ingest_delivery(spark, str(landing_dir), str(tmp_path / "raw"))
        return report, read_raw(spark, str(tmp_path / "raw"))

    return ingest_files


def test_columns_are_mapped_by_per_file_header(load):
    _, raw_df = load(
        {
            "a_2016-01.csv": [
                "\N{BYTE ORDER MARK}VendorID,RateCodeID,fare_amount",
                "1,2,3",
            ],
            "b_2016-01.csv": [
                'FARE_AMOUNT,"vendorid",Meter Model,VENDORID',
                "4.5,2,m3,9",
            ],
        }
    )
    assert values(raw_df, "vendorid", "ratecodeid", "fare_amount", "meter model") == [
        ("1", "2", "3", None),
        ("2", None, "4.5", "m3"),
    ]


def test_vendor_column_aliases_map_to_one_typed_column(load):
    _, raw_df = load(
        {"2014-12.csv": ["vendor_id", "1"], "2015-01.csv": ["VendorID", "2"]}
    )
    assert values(parse_raw_rows(raw_df), "vendor_id") == [1, 2]


def test_source_trip_id_is_renamed_to_avoid_collision(load):
    _, raw_df = load({"2016-01.csv": ["vendorid,Trip_ID", "1,A-17"]})
    assert (
        values(raw_df, "delivered_trip_id") == ["A-17"]
        and "trip_id" not in raw_df.columns
    )


def test_file_missing_required_columns_is_loaded_with_warning(load, caplog):
    report, _ = load({"short.csv": ["vendorid,fare_amount", "1,5"]})
    assert report.rows_per_file == {"short.csv": 1}
    (warning,) = (message for message in caplog.messages if message.startswith("No "))
    assert "total_amount in short.csv" in warning and "fare_amount" not in warning


def test_lines_are_ingested_without_cleaning(load):
    # The malformed lines are synthetic test data.
    header = "vendorid,trip_note"
    lines = [
        ' 1 ,"a, \\"b\\" 迂回"',
        "",
        "  ",
        "2",
        "3,x,surplus",
        '4,""',
        "#5,y",
        header,
        "2",
    ]
    report, raw_df = load({"2016-01.csv": [header, *lines]})
    assert report.rows_per_file == {"2016-01.csv": 7}
    assert values(raw_df, "vendorid", "trip_note") == [
        (" 1 ", 'a, "b" 迂回'),
        ("#5", "y"),
        ("2", None),
        ("2", None),
        ("3", "x"),
        ("4", None),
        ("vendorid", "trip_note"),
    ]


def test_adds_source_file_month_and_ingestion_timestamp(load):
    month_by_file = {
        "a b+c%20[1]{2}*_2016-03_2016-04.csv": "2016-03",
        "größe 2015-99.csv": "2015-99",
        "undated.csv": "unknown",
        "_late_2016-02.csv": "2016-02",
        ".csv": "unknown",
    }
    _, raw_df = load(
        {name: ["vendorid,source_file", "1,claimed"] for name in month_by_file}
    )
    assert dict(values(raw_df, "source_file", "ref_month")) == month_by_file
    assert set(values(raw_df, "delivered_source_file")) == {"claimed"}
    (loaded_at,) = set(values(raw_df, "ingestion_timestamp"))
    assert abs(datetime.now(UTC) - loaded_at.replace(tzinfo=UTC)) < timedelta(
        minutes=20
    )


def test_only_top_level_files_with_lowercase_csv_extension_are_ingested(load):
    ignored_files = ["a.CSV", "a.csv.tmp", "notes.txt", "old/a.csv", "folder.csv/a.csv"]
    with pytest.raises(FileNotFoundError):
        load({name: ["vendorid", "1"] for name in ignored_files})


def test_delivery_overwrites_only_its_month_partitions(load, tmp_path):
    load({f"old_2016-0{month}.csv": ["vendorid", "1"] for month in (1, 2, 3, 4)})
    april_mtimes = get_parquet_mtimes(tmp_path / "raw" / "ref_month=2016-04")
    delivery = {
        "new_2016-01.csv": ["vendorid,extra", "2,x"],
        "new_2016-01_b.csv": ["vendorid", "3"],
        "header_only_2016-02.csv": ["vendorid"],
        "empty_2016-03.csv": [],
    }
    for _ in range(2):
        report, raw_df = load(delivery)
        assert report.rows_per_file["header_only_2016-02.csv"] == 0
        assert values(raw_df, "ref_month", "vendorid") == [
            ("2016-01", "2"),
            ("2016-01", "3"),
            ("2016-04", "1"),
        ]
    assert values(raw_inventory(raw_df, report.months), "source_file", "reloaded") == [
        ("new_2016-01.csv", True),
        ("new_2016-01_b.csv", True),
        ("old_2016-04.csv", False),
    ]
    assert get_parquet_mtimes(tmp_path / "raw" / "ref_month=2016-04") == april_mtimes


def test_ingestion_and_audits_parse_lines_and_fields_consistently(
    spark, load, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = ["\t", '"a ""b"", c",1', '2,"never closed, 3', "4,wide" + ",x" * 21_001]
    _, raw_df = load({"2016-01.csv": ["", " ", "vendorid,trip_note", *lines]})
    assert values(raw_df, "vendorid", "trip_note") == [
        ("\t", None),
        ("2", "never closed, 3"),
        ("4", "wide"),
        ('a ""b"", c', "1"),
    ]
    landing_dir = str(tmp_path / "landing-0")
    delivery = read_file_list(spark, landing_dir), read_file_lines(spark, landing_dir)
    assert values(rows_per_file(*delivery), "row_count") == [4]
    assert values(malformed_lines(*delivery), "line_no", "field_count") == [
        (4, 1),
        (7, 21_003),
    ]


@pytest.mark.parametrize("split_bytes", [31, 32, 2**27])
def test_each_line_is_loaded_once_regardless_of_split_size(spark, load, split_bytes):
    lines = ["vendorid", *(f"é{i}" for i in range(30))]
    file_lines = ["\N{BYTE ORDER MARK}vendorid\r", *(f"{line}\r" for line in lines), ""]
    file_names = ["_hidden.csv", "a.csv", "b.csv"]
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        _, raw_df = load(dict.fromkeys(file_names, file_lines) | {".empty.csv": []})
    expected = [(name, line) for name in file_names for line in sorted(lines)]
    assert values(raw_df, "source_file", "vendorid") == expected
