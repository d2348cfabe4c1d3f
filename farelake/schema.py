"""Trip columns and schemas for the source files and each lake layer."""

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"

# Source columns, keyed by canonical name. Timestamps are wall-clock values, amounts are in
# dollars, distances in miles and coordinates in degrees.
SOURCE_TYPES = {
    "vendor_id": IntegerType(),
    PICKUP_TIME: TimestampNTZType(),
    DROPOFF_TIME: TimestampNTZType(),
    "passenger_count": IntegerType(),
    "trip_distance": DoubleType(),
    "pickup_longitude": DoubleType(),
    "pickup_latitude": DoubleType(),
    "ratecode_id": IntegerType(),
    "dropoff_longitude": DoubleType(),
    "dropoff_latitude": DoubleType(),
    "payment_type": IntegerType(),
    "fare_amount": DoubleType(),
    "surcharge_amount": DoubleType(),
    "tip_amount": DoubleType(),
    "tolls_amount": DoubleType(),
    "total_amount": DoubleType(),
    "trip_note": StringType(),
}

LINEAGE_TYPES = {
    "source_file": StringType(),
    "ingestion_timestamp": TimestampNTZType(),
    "ref_month": StringType(),
}

DERIVED_TYPES = {
    "trip_duration_min": DoubleType(),
    "pickup_hour": IntegerType(),
    "pickup_dayofweek": IntegerType(),
    "pickup_date": DateType(),
    "avg_speed_mph": DoubleType(),
    "pickup_month": StringType(),
}

# Maps canonical column names to their lowercase source header names, where the two differ.
HEADER_ALIASES = {"vendor_id": "vendorid", "ratecode_id": "ratecodeid"}

OPTIONAL_COLUMNS = ("ratecode_id", "surcharge_amount", "trip_note")
REQUIRED_COLUMNS = tuple(name for name in SOURCE_TYPES if name not in OPTIONAL_COLUMNS)
NUMERIC_COLUMNS = tuple(
    name
    for name, dtype in SOURCE_TYPES.items()
    if dtype in (IntegerType(), DoubleType())
)
COORDINATES = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
TOTAL_AMOUNT_COMPONENTS = (
    "fare_amount",
    "surcharge_amount",
    "tip_amount",
    "tolls_amount",
)

# Deduplication key: rows that match on these columns (null-safe) are duplicates of one trip.
TRIP_KEY = ("vendor_id", PICKUP_TIME, DROPOFF_TIME, "trip_distance", "total_amount")

# Non-key numeric columns, which can differ between duplicates.
TRIP_DETAIL_COLUMNS = tuple(name for name in NUMERIC_COLUMNS if name not in TRIP_KEY)


def raw_name(name: str) -> str:
    """The name that a standard column has in the raw layer."""
    return HEADER_ALIASES.get(name, name)


def build_schema(column_types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, preserving the mapping's order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


RAW_SOURCE_COLUMNS = tuple(raw_name(name) for name in SOURCE_TYPES)
RAW_SCHEMA = build_schema(
    dict.fromkeys(RAW_SOURCE_COLUMNS, StringType()) | LINEAGE_TYPES
)
SILVER_SCHEMA = build_schema(SOURCE_TYPES | LINEAGE_TYPES | DERIVED_TYPES)

# Some silver layers include a trip ID. The jobs preserve existing IDs but never generate them.
NUMBERED_SILVER_SCHEMA = StructType(
    [StructField("trip_id", LongType()), *SILVER_SCHEMA]
)
