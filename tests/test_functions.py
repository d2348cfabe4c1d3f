"""Tests for column expressions, using Python's exact arithmetic as the reference."""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from farelake.functions import times
from farelake.functions.columns import floor_div, lookup_label
from farelake.functions.csv_fields import split_fields, unquote
from farelake.functions.file_names import delivery_month, delivery_month_of
from farelake.functions.grid import cell_from_id, cell_id, grid_degrees
from farelake.functions.parsing import finite_or_null, parse_number, parse_time
from farelake.functions.rounding import exact_amount, exact_sum, round_amount

VALUE = "value"


def evaluate_expression(spark, data_type, inputs, expression):
    df = spark.createDataFrame([(item,) for item in inputs], f"{VALUE} {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def assert_expression_results(spark, data_type, cases, expression):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, data_type, cases, expression),
                strict=True,
            )
        )
        == cases
    )


def round_half_up(number, decimals):
    return float(number.quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))


def test_only_finite_decimal_numbers_are_parsed(spark):
    valid = {" 1.5  ": 1.5, ".7": 0.7, "2.": 2.0, "+3": 3.0, "-1E2": -100.0, "-0": 0.0}
    # The invalid values are synthetic.
    invalid = [None, "", " ", "12,50", "1 2", "e"]
    invalid += ["NaN", "Infinity", "1e999", "5f", "5d", "0x1p3"]
    assert_expression_results(
        spark,
        "string",
        valid | dict.fromkeys(invalid),
        finite_or_null(parse_number(F.col(VALUE))),
    )


def test_parse_time_converts_only_timestamps_with_explicit_time_zone(spark):
    valid = {
        " 2016-03-27 02:30:00  ": datetime(2016, 3, 27, 2, 30),
        "2016-01-01T10:00:00.25": datetime(2016, 1, 1, 10, 0, 0, 250_000),
        "2016-01-01T10:00": datetime(2016, 1, 1, 10),
        "2016-01-01T10:00:00Z": datetime(2016, 1, 1, 10),
        "2016-01-01T10:00Z": datetime(2016, 1, 1, 10),
        "2016-01-01 01:00:00+02:00": datetime(2015, 12, 31, 23),
        "2016-01-01T01:00:00.5-0530": datetime(2016, 1, 1, 6, 30, 0, 500_000),
    }
    invalid = [
        "2016",
        "2016-02-30 10:00:00",
        "17/02/2016 08:30",
        "now",
        "10:00:00",
        "",
        None,
    ]
    assert_expression_results(
        spark, "string", valid | dict.fromkeys(invalid), parse_time(F.col(VALUE))
    )


def test_epoch_conversions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2016, 3, 27, 2, 30, 0, 900_000),
        datetime(1969, 12, 31, 23, 59, 58, 500_000),
    ]
    expected_seconds = [
        (ts - datetime(1970, 1, 1)) // timedelta(seconds=1) for ts in timestamps
    ]
    round_trip = times.from_epoch_micros(times.epoch_micros(VALUE))
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", timestamps, times.epoch_seconds(VALUE)
        )
        == expected_seconds
    )
    assert (
        evaluate_expression(spark, "timestamp_ntz", timestamps, round_trip)
        == timestamps
    )


def test_month_index_is_null_for_invalid_months(spark):
    cases = {
        "2016-01": 24193,
        "2015-12": 24192,
        "2015-99": None,
        "2015-00": None,
        "unknown": None,
    }
    assert_expression_results(spark, "string", cases, times.month_index(VALUE))


def test_floor_div_rounds_down(spark):
    assert_expression_results(
        spark,
        "long",
        {7: 2, 6: 2, 0: 0, -1: -1, -6: -2, 2**62: 2**62 // 3},
        floor_div(VALUE, 3),
    )


@pytest.mark.parametrize("precision", [0, 1, 2, 3])
def test_grid_rounding_matches_decimal_half_up_at_midpoints(spark, precision):
    step = Decimal(10) ** -precision
    coordinates = [
        base + step * (index + Decimal("0.5")) + epsilon
        for base in (40, -74, 0)
        for index in range(-40, 40)
        for epsilon in (0, Decimal("1e-12"), Decimal("-1e-12"))
    ]
    rounded = evaluate_expression(
        spark, "double", map(float, coordinates), grid_degrees(VALUE, precision)
    )
    assert rounded == [
        round_half_up(coordinate, precision) for coordinate in coordinates
    ]


def test_cell_ids_preserve_order_and_round_trip(spark):
    cells = [
        (-90.0, -180.0),
        (-0.01, 180.0),
        (0.0, -180.0),
        (40.75, -73.99),
        (40.75, -73.98),
    ]
    cells_df = spark.createDataFrame(cells[::-1], "lat double, lon double")
    ids_df = cells_df.select(cell_id("lat", "lon", 2).alias("id")).orderBy("id")
    assert [
        tuple(row) for row in ids_df.select(*cell_from_id("id", 2)).collect()
    ] == cells


def test_sum_and_mean_rounding_matches_decimal_half_up(spark):
    rng = random.Random(3)
    groups = {
        key: [
            Decimal(rng.randint(-4000, 4000) * 5) / 1000
            for _ in range(rng.randint(1, 6))
        ]
        for key in range(500)
    }
    rows = [
        (key, float(amount)) for key, amounts in groups.items() for amount in amounts
    ]
    total = exact_sum(exact_amount("amount"))
    aggregates = spark.createDataFrame(rows, "key int, amount double").groupBy("key")
    aggregates = aggregates.agg(round_amount(total), round_amount(total, F.count("*")))
    assert {
        key: (group_sum, mean) for key, group_sum, mean in aggregates.collect()
    } == {
        key: (
            round_half_up(sum(amounts), 2),
            round_half_up(sum(amounts) / len(amounts), 2),
        )
        for key, amounts in groups.items()
    }


def test_extreme_amounts_do_not_overflow(spark):
    total = round_amount(exact_sum(exact_amount(VALUE)))
    assert evaluate_expression(spark, "double", [1e30, 1.0], total) == [
        pytest.approx(1e30)
    ]


def test_lookup_label_returns_null_for_unmapped_codes(spark):
    assert_expression_results(
        spark,
        "int",
        {1: "card", 0: None, None: None},
        lookup_label(VALUE, {1: "card", 2: "cash"}),
    )
    assert_expression_results(spark, "int", {1: None}, lookup_label(VALUE, {}))


def test_lines_split_at_commas_outside_quotes(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        'a,"b, c", d': ["a", "b, c", " d"],
        'a,"b \\", c",d': ["a", 'b ", c', "d"],
        'a,"never closed, b': ["a", "never closed, b"],
        '5" nail,b': ['5" nail', "b"],
        '"' + "x, " * 20_000 + '",b': ["x, " * 20_000, "b"],
    }
    assert_expression_results(
        spark, "string", cases, F.transform(split_fields(VALUE), unquote)
    )


def test_delivery_month_uses_first_match_in_file_name(spark):
    cases = {
        "a_2016-03-31_2016-04.csv": "2016-03",
        "2015-99.csv": "2015-99",
        "201603.csv": "unknown",
    }
    assert_expression_results(spark, "string", cases, delivery_month(VALUE))
    assert {name: delivery_month_of(name) for name in cases} == cases
