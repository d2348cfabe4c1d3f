"""Tests for parsing extra source columns with declared names and types."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farelake.operators.declared import DeclaredColumn, parse_declared_columns
from farelake.plans.silver import build_silver
from farelake.settings import load_settings
from farelake.sources.layers import read_silver_all_columns
from farelake.streaming.layers import stream_raw_to_silver
from tests.support import create_raw_df, trip, values, write_lines

FEE = DeclaredColumn("fee", "double", ("Airport.Fee",))


def test_aliases_are_coalesced_and_invalid_values_become_null(spark):
    rows = [
        (" 1.5 ", "9", "7.9"),
        (None, ".5", "3e9"),
        ("n/a", "9", None),
        ("1e999", None, "-1"),
    ]
    raw_df = spark.createDataFrame(rows, ["FEE", "airport.fee", "meter"])
    declared = [
        FEE,
        DeclaredColumn("meter", "int"),
        DeclaredColumn("booked", "timestamp"),
    ]
    typed_df = parse_declared_columns(raw_df, declared)
    assert typed_df.dtypes == [
        ("fee", "double"),
        ("meter", "int"),
        ("booked", "timestamp_ntz"),
    ]
    assert values(typed_df, "fee", "meter") == [
        (None, None),
        (None, -1),
        (0.5, None),
        (1.5, 7),
    ]


def streamed(spark, raw, silver, declared):
    query = stream_raw_to_silver(
        spark, raw, silver, f"{silver}_state", declared=declared
    )
    query.awaitTermination()


@pytest.mark.parametrize("build", [build_silver, streamed])
def test_silver_casts_declared_columns_and_keeps_undeclared_as_strings(
    spark, tmp_path, build
):
    raw_dir = str(tmp_path / "raw")
    silver_dir = str(tmp_path / "silver")
    extra_columns = {
        "airport.fee": "1.25",
        "booked": "2016-01-15T11:00",
        "meter_model": " m3 ",
    }
    raw_df = create_raw_df(spark, [trip()]).withColumns(
        {name: F.lit(v) for name, v in extra_columns.items()}
    )
    raw_df.write.parquet(raw_dir, partitionBy="ref_month")
    build(
        spark,
        raw_dir,
        silver_dir,
        declared=[FEE, DeclaredColumn("booked", "timestamp")],
    )
    trips_df = read_silver_all_columns(spark, silver_dir)
    booked = datetime(2016, 1, 15, 11)
    assert values(trips_df, "fee", "booked", "meter_model") == [(1.25, booked, " m3 ")]
    assert "airport.fee" not in trips_df.columns


def test_declared_columns_are_loaded_from_settings(tmp_path):
    settings_path = tmp_path / "settings.toml"
    write_lines(
        settings_path,
        "[columns]",
        'fee = { type = "double", aliases = ["Airport.Fee"] }',
    )
    assert load_settings(str(settings_path)).declared == (FEE,)


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ('fee = "double"', "needs a type"),
        ('fee = { type = "money" }', "must be one of"),
        ('fee = { type = "int", alias = ["a"] }', "Unknown settings"),
        ('fee = { type = "int", aliases = ["VendorID"] }', "standard column"),
    ],
)
def test_invalid_declaration_raises_value_error(tmp_path, line, message):
    write_lines(tmp_path / "settings.toml", "[columns]", line)
    with pytest.raises(ValueError, match=message):
        load_settings(str(tmp_path / "settings.toml"))
