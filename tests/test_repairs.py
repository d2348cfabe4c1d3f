"""Test repairing rejected rows and backfilling them into silver."""

import pytest

from farelake.operators.repairs import repair_rejected_rows
from farelake.plans.append import backfill_months
from farelake.plans.repair import repair_raw
from farelake.plans.silver import build_silver
from farelake.schema import DROPOFF_TIME, SOURCE_TYPES
from farelake.sources.layers import read_silver_all_columns
from tests.support import add_to_raw, create_raw_df, trip, values

# Synthetic faults injected into a valid trip, paired with the columns the repair should correct.
REPAIRABLE_CASES = [
    ({"pickup_longitude": 73.98}, "pickup_longitude"),
    ({"seconds": 86_400 + 600}, DROPOFF_TIME),
    ({"seconds": 2 * 86_400 + 600}, DROPOFF_TIME),
    ({"seconds": 600 - 86_400}, DROPOFF_TIME),
    ({"dropoff_latitude": -40.77}, "dropoff_latitude"),
    (
        {"pickup_latitude": 73.98, "pickup_longitude": 40.75},
        "pickup_latitude,pickup_longitude",
    ),
    ({"fare_amount": "#ERR"}, "fare_amount"),
    ({"tip_amount": None}, "tip_amount"),
    (
        {"total_amount": "n/a", "dropoff_longitude": 73.96},
        "dropoff_longitude,total_amount",
    ),
]
UNCHANGED_CASES = [
    {},
    {"tolls_amount": None},
    {"pickup_longitude": 12.5},
    {"pickup_longitude": 40.75},
    {"seconds": -600},
    {"seconds": 3 * 86_400 + 600},
    {"seconds": 86_400},
    {"fare_amount": None, "tip_amount": None},
    {"fare_amount": None, "surcharge_amount": None},
    {"tip_amount": None, "total_amount": 1.0},
    {"pickup_longitude": 73.98, "passenger_count": 0},
]


@pytest.mark.parametrize(("fault", "repaired_columns"), REPAIRABLE_CASES)
def test_repair_restores_original_values(spark, fault, repaired_columns):
    repaired_df = repair_rejected_rows(create_raw_df(spark, [trip(**fault)]))
    original_values = (trip()[name] for name in SOURCE_TYPES)
    assert values(repaired_df, *SOURCE_TYPES, "repaired_columns") == [
        (*original_values, repaired_columns)
    ]


def test_repair_skips_valid_ambiguous_and_unrepairable_rows(spark):
    assert repair_rejected_rows(
        create_raw_df(spark, [trip(**fault) for fault in UNCHANGED_CASES])
    ).isEmpty()


def test_repaired_trips_are_deduplicated_and_flagged_in_silver(spark, tmp_path):
    missing_total = trip(seconds=60.5, total_amount=None)
    corrupt_duplicate = trip(pickup_longitude=73.98)
    raw_dir = add_to_raw(
        spark,
        tmp_path / "raw",
        [trip(), corrupt_duplicate, missing_total, missing_total],
    )
    repaired_dir = str(tmp_path / "repaired")
    silver_dir = str(tmp_path / "silver")
    build_silver(spark, raw_dir, silver_dir)
    report = repair_raw(spark, raw_dir, repaired_dir)
    assert report.rows_per_repair == {"pickup_longitude": 1, "total_amount": 2}

    backfill_months(spark, repaired_dir, silver_dir)
    trips = values(
        read_silver_all_columns(spark, silver_dir), "repaired_columns", DROPOFF_TIME
    )
    assert trips == [
        (None, trip()[DROPOFF_TIME]),
        ("total_amount", missing_total[DROPOFF_TIME]),
    ]
