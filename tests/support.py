"""Shared helpers for building test data and comparing results."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.operators.cleaning import derive_attributes
from farelake.plans.gold import DEFAULT_GOLD_OPTIONS, build_indicator_tables
from farelake.schema import DROPOFF_TIME, PICKUP_TIME, SOURCE_TYPES, raw_name
from farelake.session import build_session, changed_settings
from farelake.sources.gold_tables import GOLD_TABLES
from farelake.sources.layers import read_silver
from farelake.sources.tables import TABLE_SCHEMAS

NOON = datetime(2016, 1, 15, 12)


def start_session():
    """Start a local Spark session in a time zone with DST, which must not affect any result."""
    spark = build_session(
        "farelake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_tables_dir(scale):
    """Return the sample tables directory for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def disable_broadcast_and_coalescing(spark):
    """Temporarily disable automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return changed_settings(spark, settings)


def fail(*arguments, **options):
    """Raise OSError to simulate a failure when patched in for a job step."""
    raise OSError("the cluster went away")


def simulate_failed_overwrite(spark, folder):
    """Run an overwrite that fails mid-write, leaving the table as a failed job would."""
    failing_df = spark.range(1).selectExpr(
        "id", "string(raise_error('stopped')) AS never"
    )
    with pytest.raises(PySparkException):
        failing_df.write.parquet(str(folder), "overwrite", "id")


def trip(pickup=NOON, seconds=600, **changes):
    """Build a valid stored trip record, with `changes` overriding the defaults."""
    return {
        "vendor_id": 1,
        PICKUP_TIME: pickup,
        DROPOFF_TIME: pickup + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "ratecode_id": 1,
        "dropoff_longitude": -73.96,
        "dropoff_latitude": 40.77,
        "payment_type": 1,
        "fare_amount": 9.0,
        "surcharge_amount": 0.5,
        "tip_amount": 1.0,
        "tolls_amount": 0.0,
        "total_amount": 10.5,
        "trip_note": None,
        "source_file": "trips_2016-01.csv",
        "ingestion_timestamp": datetime(2016, 2, 5),
        "ref_month": "2016-01",
    } | changes


def as_raw(row):
    """Convert a trip record to the raw layer's column names and types."""
    return {
        raw_name(name): (
            str(value) if name in SOURCE_TYPES and value is not None else value
        )
        for name, value in row.items()
    }


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def assign_trip_ids(trips):
    """Return the trips with sequential IDs starting at 1, preserving any existing IDs."""
    return [{"trip_id": trip_id} | row for trip_id, row in enumerate(trips, start=1)]


def table(spark, name, rows):
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def create_silver_df(spark, trips):
    """Create a DataFrame of trips with the silver layer schema."""
    return derive_attributes(table(spark, "stored_trips", assign_trip_ids(trips)))


def create_raw_df(spark, trips):
    """Create a DataFrame of trips with the raw layer schema."""
    return table(spark, "raw_trips", map(as_raw, trips))


def add_to_raw(spark, folder, trips):
    """Append trips to a raw layer, and return its path."""
    create_raw_df(spark, trips).coalesce(1).write.parquet(
        str(folder), "append", "ref_month"
    )
    return str(folder)


def add_to_silver(spark, folder, trips):
    """Append trips to a silver layer, and return its path."""
    create_silver_df(spark, trips).coalesce(1).write.parquet(
        str(folder), "append", "pickup_month"
    )
    return str(folder)


def write_csv(path, trips):
    """Write trips to a source CSV file with a header row."""
    columns = [raw_name(name) for name in SOURCE_TYPES]
    lines = [
        ",".join(row[name] or "" for name in columns) for row in map(as_raw, trips)
    ]
    write_lines(path, ",".join(columns), *lines)


def write_lines(path, *lines):
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")


def write_tables(folder, **tables):
    """Write all input tables as Parquet, empty unless provided, and return the directory path."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def get_parquet_mtimes(folder):
    """Map each Parquet file under `folder` to its modification time in nanoseconds."""
    return {
        str(file): file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")
    }


def values(df, *columns):
    """Collect sorted rows as tuples, or as scalars if exactly one column is requested."""
    rows = _sort_rows(df.select(*columns or df.columns).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_rows(rows):
    def sort_key(value):
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, allowing a small floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        approx_row = [
            pytest.approx(v, 1e-9, 1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert (
            actual_row == expected_row or list(actual_row) == approx_row
        ), f"{actual_row} != {expected_row}"


def assert_gold_is_current(spark, silver_dir, gold_dir, options=DEFAULT_GOLD_OPTIONS):
    """Assert that every gold table and its CSV export match a full rebuild."""
    for name, expected in build_indicator_tables(
        read_silver(spark, silver_dir), options
    ).items():
        gold_table = GOLD_TABLES[name]
        csv_df = gold_table.read_csv(spark, gold_table.csv_folder(gold_dir))
        assert (
            values(gold_table.read(spark, gold_dir))
            == values(csv_df)
            == values(expected)
        )


def connect_duckdb(tables_dir):
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for file in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(df, sql, tables_dir):
    """Assert that the DataFrame's columns and rows match the result of `sql` in DuckDB."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(df.collect(), expected.fetchall())
