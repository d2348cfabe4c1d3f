"""Gold table definitions: schemas, sort orders and storage paths."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.sources.layers import is_table_complete
from farelake.sources.storage import Storage, base_name

# Partition by a copy of `pickup_month`, since Spark omits partition columns from the data files.
MONTH_PARTITION_COLUMN = "month"


@dataclass(frozen=True)
class GoldTable:
    """A gold table stored as month-partitioned Parquet in `<name>` and one CSV in `<name>_csv`.

    Each file is sorted and contains all columns, so it can be read independently.
    """

    name: str
    columns: dict[str, str]
    ascending: tuple[str, ...]
    busiest_first: bool = False

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def order(self) -> list[Column]:
        """Return the sort expressions for rows within a file. The ordering has no ties."""
        leading_keys = [F.desc("trip_count")] if self.busiest_first else []
        return leading_keys + [F.asc_nulls_first(name) for name in self.ascending]

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add `MONTH_PARTITION_COLUMN` and sort within partitions for a partitioned write."""
        with_month_df = df.withColumn(MONTH_PARTITION_COLUMN, F.col("pickup_month"))
        return with_month_df.sortWithinPartitions(MONTH_PARTITION_COLUMN, *self.order())

    def folder(self, gold_dir: str) -> str:
        """Return the directory of the Parquet table."""
        return f"{gold_dir}/{self.name}"

    def csv_folder(self, gold_dir: str) -> str:
        """Return the directory of the CSV copy."""
        return f"{gold_dir}/{self.name}_csv"

    def read(self, spark: SparkSession, gold_dir: str) -> DataFrame:
        """Read the Parquet table, regardless of its partition layout."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.folder(gold_dir))
            .select(*self.columns)
        )

    def read_csv(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a CSV copy or export of the table. Fails if the header doesn't match the schema."""
        return spark.read.csv(
            path, schema=self.schema, header=True, enforceSchema=False
        )


def _monthly_schema(**columns: str) -> dict[str, str]:
    return {"pickup_month": "string", **columns}


_TABLES = (
    GoldTable(
        "trips_by_hour",
        _monthly_schema(
            pickup_hour="int", trip_count="bigint", avg_total_amount="double"
        ),
        ascending=("pickup_month", "pickup_hour"),
    ),
    GoldTable(
        "trips_by_weekday",
        _monthly_schema(
            pickup_dayofweek="int", trip_count="bigint", weekday_name="string"
        ),
        ascending=("pickup_month", "pickup_dayofweek"),
    ),
    GoldTable(
        "revenue_by_period",
        _monthly_schema(
            trip_count="bigint",
            total_revenue="double",
            total_fare="double",
            total_tips="double",
            total_tolls="double",
            avg_tip="double",
        ),
        ascending=("pickup_month",),
    ),
    GoldTable(
        "distance_duration_stats",
        _monthly_schema(
            avg_trip_distance_miles="double",
            avg_trip_duration_min="double",
            avg_speed_mph="double",
        ),
        ascending=("pickup_month",),
    ),
    GoldTable(
        "demand_by_region",
        _monthly_schema(
            pickup_lat_grid="double",
            pickup_lon_grid="double",
            trip_count="bigint",
            avg_total_amount="double",
        ),
        ascending=("pickup_month", "pickup_lat_grid", "pickup_lon_grid"),
        busiest_first=True,
    ),
    GoldTable(
        "payment_type_distribution",
        _monthly_schema(
            payment_type="int",
            trip_count="bigint",
            avg_tip="double",
            total_revenue="double",
            payment_type_label="string",
        ),
        ascending=("pickup_month", "payment_type"),
    ),
    GoldTable(
        "peak_hours",
        _monthly_schema(pickup_hour="int", trip_count="bigint", rank="int"),
        ascending=("pickup_month", "rank"),
    ),
)

GOLD_TABLES = {table.name: table for table in _TABLES}


def missing_tables(spark: SparkSession, gold_dir: str) -> list[str]:
    """Return the names of tables that are missing or incomplete in `gold_dir`."""
    return [
        table.name
        for table in _TABLES
        if not is_table_complete(spark, table.folder(gold_dir))
    ]


def can_replace_months(spark: SparkSession, gold_dir: str) -> bool:
    """Return whether every table is complete and stores data only in month partitions."""
    storage = Storage(spark)
    table_dirs = [table.folder(gold_dir) for table in _TABLES]
    subdirs = (
        base_name(path)
        for table_dir in table_dirs
        for path in storage.folders(table_dir)
    )
    return (
        not missing_tables(spark, gold_dir)
        and not any(storage.files(table_dir, ".parquet") for table_dir in table_dirs)
        and all(
            name.startswith((f"{MONTH_PARTITION_COLUMN}=", "_", "."))
            for name in subdirs
        )
    )
