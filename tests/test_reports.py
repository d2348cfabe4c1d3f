"""Test reports against their SQL definitions and check their physical plans."""

import re

import pytest

from farelake.cli import REPORTS
from farelake.definitions import LIBRARY_SQL_ROOT, load_definitions
from farelake.operators.joins import BROADCAST_SETTING
from farelake.session import changed_settings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    disable_broadcast_and_coalescing,
    values,
)

DEFINITIONS = load_definitions(LIBRARY_SQL_ROOT)


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "congestion_by_region",
        "demand_by_zone",
        "malformed_line_quarantine",
        "map_labels",
        "near_duplicate_trips",
        "route_fare_outliers",
    ],
)
def test_report_matches_sql_without_broadcast_joins(spark, odd_tables, name):
    with disable_broadcast_and_coalescing(spark), changed_settings(
        spark, {BROADCAST_SETTING: 0}
    ):
        assert_matches_sql(
            REPORTS[name](spark, odd_tables), DEFINITIONS[name], odd_tables
        )


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - DEFINITIONS.keys()))
def test_report_without_sql_definition_handles_empty_tables(spark, empty_tables, name):
    rows = [tuple(row) for row in REPORTS[name](spark, empty_tables).collect()]
    assert rows == ([("all", 0, 0)] if name == "approx_distinct_routes" else [])


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("trips_by_hour", {"tpep_pickup_datetime", "total_amount"}),
        ("peak_hours", {"tpep_pickup_datetime"}),
        ("demand_heatmap", {"pickup_latitude", "pickup_longitude"}),
        ("stray_month_report", {"tpep_pickup_datetime", "source_file", "ref_month"}),
    ],
)
def test_report_uses_single_scan_with_column_pruning(
    spark, small_tables, capsys, name, columns
):
    plan = get_physical_plan(REPORTS[name](spark, small_tables), capsys)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_card_payment_filter_is_pushed_down(spark, small_tables, capsys):
    plan = get_physical_plan(
        REPORTS["tip_rate_by_distance"](spark, small_tables), capsys
    )
    assert "EqualTo(payment_type,1)" in plan


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and drop all cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name", ["hotspot_regions", "route_fare_outliers", "travel_time_from_hub"]
)
def test_report_with_materialized_steps_survives_executor_loss(
    spark, small_tables, name
):
    report_df = REPORTS[name](spark, small_tables)
    expected = values(report_df)
    simulate_executor_loss(spark)
    assert_same_rows(values(report_df), expected)
