"""Tests for cleaning raw rows into silver trips."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farelake.audits.losses import row_outcomes_by_file
from farelake.audits.raw_layer import rejected_rows
from farelake.operators.cleaning import (
    MissingColumnsError,
    QualityLimits,
    clean_trips,
    get_valid_rows,
)
from farelake.schema import DROPOFF_TIME, NUMERIC_COLUMNS, SILVER_SCHEMA
from tests.support import create_raw_df, trip, values

# Synthetic overrides for a valid trip, each paired with the validation rules it should fail.
RULE_CASES = [
    ({}, ""),
    ({"pickup_latitude": 40.40, "dropoff_latitude": 41.10}, ""),
    ({"pickup_longitude": -74.40, "dropoff_longitude": -73.50}, ""),
    ({"pickup_latitude": 40.399999}, "outside_area"),
    ({"dropoff_longitude": 0.0}, "outside_area"),
    ({"dropoff_latitude": "NaN"}, "missing_value,outside_area"),
    ({"trip_distance": 0.0}, "distance"),
    ({"trip_distance": None}, "missing_value,distance"),
    ({"seconds": 0.9}, "duration"),
    ({"seconds": 1}, ""),
    ({"seconds": 14_400.9}, ""),
    ({"seconds": 14_401}, "duration"),
    ({DROPOFF_TIME: "n/a"}, "missing_value,duration"),
    ({"passenger_count": "6.9"}, ""),
    ({"passenger_count": 7}, "passengers"),
    ({"passenger_count": 2**32 + 1}, "passengers"),
    (
        {
            "fare_amount": 0.0,
            "tip_amount": "-0",
            "total_amount": 0.0,
            "tolls_amount": -5.0,
        },
        "",
    ),
    ({"tip_amount": "NaN"}, "amounts"),
    ({"fare_amount": -0.01, "passenger_count": None}, "passengers,amounts"),
]


def test_validation_rules_at_boundary_values(spark):
    raw_df = create_raw_df(
        spark, [trip(**case, trip_note=str(case)) for case, _ in RULE_CASES]
    )
    expected = {str(case): failed for case, failed in RULE_CASES}
    rejected = dict(values(rejected_rows(raw_df), "trip_note", "failed_rules"))
    assert rejected == {note: failed for note, failed in expected.items() if failed}
    assert (
        set(values(get_valid_rows(raw_df), "trip_note"))
        == expected.keys() - rejected.keys()
    )


def test_quality_limits_are_configurable(spark):
    raw_df = create_raw_df(spark, [trip(passenger_count=8)])
    assert get_valid_rows(raw_df, QualityLimits(passengers=(1, 8))).count() == 1


def test_derived_columns_use_pickup_time_and_whole_seconds(spark):
    sunday_night = datetime(2015, 1, 4, 23, 59, 59, 900_000)
    trips_df = clean_trips(create_raw_df(spark, [trip(sunday_night, seconds=59.2)]))
    assert trips_df.dtypes == spark.createDataFrame([], SILVER_SCHEMA).dtypes
    assert trips_df.first()[-6:] == (1.0, 23, 1, date(2015, 1, 4), 120.0, "2015-01")


def test_deduplicates_by_typed_key_and_keeps_first_valid_row(spark):
    duplicates = [
        trip(vendor_id=None, passenger_count=0, ref_month="2015-12"),
        trip(vendor_id=None, passenger_count=3, ref_month="2016-02"),
        trip(vendor_id="?", passenger_count=2, total_amount="10.50"),
        trip(vendor_id=2, passenger_count=4),
    ]
    cleaned_df = clean_trips(create_raw_df(spark, duplicates))
    assert values(cleaned_df, "vendor_id", "passenger_count") == [(None, 2), (2, 4)]


def test_deduplication_is_independent_of_row_order_and_partitioning(spark):
    codes = [(payment, rate) for payment in (1, 2, None) for rate in (1, None)]
    duplicates = [
        trip(payment_type=payment, ratecode_id=rate) for payment, rate in codes
    ]
    retained_rows = {
        clean_trips(create_raw_df(spark, rows).repartition(num_partitions)).first()
        for rows, num_partitions in (
            (duplicates, 1),
            (duplicates[::-1], 1),
            (duplicates, 5),
        )
    }
    assert len(retained_rows) == 1


def test_rows_kept_per_file_match_cleaned_row_counts(spark, odd_tables):
    raw_df = spark.read.parquet(f"{odd_tables}/raw_trips.parquet")
    counts_df = clean_trips(raw_df).groupBy("source_file").count()
    assert values(row_outcomes_by_file(raw_df), "source_file", "rows_kept") == values(
        counts_df
    )


def test_column_names_are_case_insensitive_and_extra_columns_pass_through(spark):
    raw_df = (
        create_raw_df(spark, [trip()])
        .drop("surcharge_amount")
        .withColumn("Meter.Model", F.lit("m3"))
    )
    raw_df = raw_df.withColumnsRenamed(
        {"vendorid": "VendorID", "ratecodeid": "RateCodeID"}
    )
    row = clean_trips(raw_df).first()
    assert (row.vendor_id, row.ratecode_id, row.surcharge_amount) == (1, 1, None)
    assert row["Meter.Model"] == "m3"


def test_missing_required_column_is_named_in_error(spark):
    with pytest.raises(MissingColumnsError, match="tip_amount"):
        clean_trips(create_raw_df(spark, [trip()]).drop("tip_amount"))


def test_cleaning_is_idempotent(spark, odd_tables):
    cleaned_df = clean_trips(spark.read.parquet(f"{odd_tables}/raw_trips.parquet"))
    assert values(clean_trips(cleaned_df)) == values(cleaned_df)


def test_codegen_parses_each_number_once_within_method_size_limit(
    spark, odd_tables, capsys
):
    get_valid_rows(spark.read.parquet(f"{odd_tables}/raw_trips.parquet")).explain(
        "codegen"
    )
    generated_code = capsys.readouterr().out
    assert generated_code.count("Double.valueOf") == len(NUMERIC_COLUMNS)
    assert int(re.search(r"maxMethodCodeSize:(\d+)", generated_code)[1]) < 5_000


def test_partial_deduplication_precedes_single_shuffle(spark, odd_tables, capsys):
    clean_trips(spark.read.parquet(f"{odd_tables}/raw_trips.parquet")).explain()
    plan = capsys.readouterr().out
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1
    assert plan.count("Exchange") == 1
    assert "Partial" in plan.partition("Exchange")[2]
