"""Read and write Parquet tables partitioned by month."""

import logging
import re
import secrets
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.columns import fingerprint, quoted
from farelake.schema import (
    COORDINATES,
    DROPOFF_TIME,
    LINEAGE_TYPES,
    NUMBERED_SILVER_SCHEMA,
    PICKUP_TIME,
    RAW_SCHEMA,
    SILVER_SCHEMA,
    TRIP_KEY,
)
from farelake.session import run_concurrently
from farelake.sources.storage import Storage, base_name

log = logging.getLogger(__name__)

# Skip dictionary encoding for these columns: Parquet would build a dictionary only to discard it.
_HIGH_CARDINALITY_COLUMNS = (
    "trip_id",
    PICKUP_TIME,
    DROPOFF_TIME,
    *COORDINATES,
    "avg_speed_mph",
)

PARQUET_OPTIONS = {
    "maxRecordsPerFile": 10_000_000,
    **{
        f"parquet.enable.dictionary#{name}": False for name in _HIGH_CARDINALITY_COLUMNS
    },
}

# Schema of Spark's `binaryFile` source. Files are only listed unless `content` is selected.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\\[\]^{]""")


class IncompleteTableError(FileNotFoundError):
    """Raised when a table is missing, or its overwrite was interrupted or is still running."""


@dataclass(frozen=True)
class WriteResult:
    """Row count and partition values produced by a write."""

    rows: int
    partitions: list[str]


def _partition_folder(folder: str, column: str, value: str) -> str:
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{folder}/{column}={escaped}"


def is_table_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` holds a complete table with no unfinished overwrite or rewrite.

    Spark deletes old files before committing new ones, so a partial table silently lacks rows.
    """
    if _is_being_rebuilt(spark, folder) or _list_pending_rewrites(spark, folder):
        return False
    storage = Storage(spark)
    if storage.exists(f"{folder}/_SUCCESS"):
        return True
    has_content = bool(storage.folders(folder) or storage.files(folder))
    return has_content and not storage.exists(f"{folder}/_temporary")


@contextmanager
def rebuilding(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark a table as incomplete until the block succeeds.

    The marker file is outside the table directory, so the rebuild and later writes can't delete it.
    """
    storage = Storage(spark)
    storage.write_json(_rebuild_marker_path(storage, folder), True)
    yield
    storage.write_json(_rebuild_marker_path(storage, folder), False)


def _rebuild_marker_path(storage: Storage, folder: str) -> str:
    parent, _, name = storage.qualified(folder).rpartition("/")
    return f"{parent}/_rebuilding_{name}.json"


def _is_being_rebuilt(spark: SparkSession, folder: str) -> bool:
    storage = Storage(spark)
    return storage.read_json(_rebuild_marker_path(storage, folder), default=False)


def ensure_table_complete(spark: SparkSession, folder: str) -> None:
    """Fail on an unfinished rebuild, else recover rewrites. Call before any partial update."""
    if _is_being_rebuilt(spark, folder):
        raise IncompleteTableError(
            f"A rebuild of {folder} has not finished; run it again first"
        )
    recover_interrupted_rewrites(spark, folder)


def read_raw(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Read the raw layer, or a single delivery month, with all source columns."""
    return _read_raw(spark, raw_dir, None if month is None else [month])


def read_raw_months(
    spark: SparkSession, raw_dir: str, months: Iterable[str]
) -> DataFrame:
    """Read the given delivery months, skipping missing ones. Others are not listed or opened."""
    return _read_raw(
        spark, raw_dir, _find_existing_partitions(spark, raw_dir, "ref_month", months)
    )


def _read_raw(
    spark: SparkSession, raw_dir: str, months: Sequence[str] | None
) -> DataFrame:
    """Read raw partitions, including those written by another tool with inferred types.

    If the monthly schemas can't be merged, each month is read separately and cast back to strings.
    """
    try:
        return _read_all_columns(spark, raw_dir, "ref_month", months, RAW_SCHEMA)
    except Py4JJavaError as error:
        if len(months or ()) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    dfs = (
        read_raw(spark, raw_dir, month)
        for month in months or list_delivery_months(spark, raw_dir)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(_cast_to_strings, dfs),
    )


def _cast_to_strings(raw: DataFrame) -> DataFrame:
    source_columns = (name for name in raw.columns if name not in LINEAGE_TYPES)
    return raw.withColumns(
        {name: F.col(quoted(name)).cast("string") for name in source_columns}
    )


def read_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The standard columns of the silver layer. No file is opened to learn the schema."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_dir)


def read_complete_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Read the silver layer, raising if it is incomplete so jobs never publish partial data."""
    if not is_table_complete(spark, silver_dir):
        raise IncompleteTableError(
            f"{silver_dir} holds no finished silver layer; build it first"
        )
    return read_silver(spark, silver_dir)


def read_numbered_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Read the silver layer with `trip_id`, filling missing IDs with a 64-bit trip key hash."""
    trips = spark.read.schema(NUMBERED_SILVER_SCHEMA).parquet(silver_dir)
    return trips.withColumn("trip_id", F.coalesce("trip_id", fingerprint(*TRIP_KEY)))


def read_silver_all_columns(
    spark: SparkSession, silver_dir: str, months: Iterable[str] | None = None
) -> DataFrame:
    """Read the silver layer with all stored columns, for jobs that write its rows back.

    If `months` is given, schema inference lists and opens only those partitions.
    """
    partitions = (
        None
        if months is None
        else _find_existing_partitions(spark, silver_dir, "pickup_month", months)
    )
    return _read_all_columns(
        spark, silver_dir, "pickup_month", partitions, SILVER_SCHEMA
    )


def _find_existing_partitions(
    spark: SparkSession, folder: str, column: str, values: Iterable[str]
) -> list[str]:
    exists = Storage(spark).exists
    return sorted(
        {value for value in values if exists(_partition_folder(folder, column, value))}
    )


def _read_all_columns(
    spark: SparkSession,
    folder: str,
    column: str,
    values: Sequence[str] | None,
    when_empty: StructType,
) -> DataFrame:
    reader, paths = spark.read, [folder]
    if values is not None:
        reader = reader.option("basePath", folder)
        paths = [_partition_folder(folder, column, value) for value in values]
    if not paths:
        return spark.createDataFrame([], when_empty).limit(0)
    try:
        return reader.parquet(*paths, mergeSchema=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return reader.schema(when_empty).parquet(*paths)


def get_partition_sizes(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Return `file_count` and `byte_count` per partition without opening any files."""
    size_aggs = F.count("*").alias("file_count"), F.sum("length").alias("byte_count")
    return _list_files(spark, folder, column).groupBy(column).agg(*size_aggs)


def get_partition_bytes(
    spark: SparkSession, folder: str, column: str, values: Iterable[str]
) -> dict[str, int]:
    """Return byte sizes of the given partitions that exist, using only their file metadata."""
    get_size = Storage(spark).folder_size
    existing = _find_existing_partitions(spark, folder, column, values)
    return {
        value: get_size(_partition_folder(folder, column, value)) for value in existing
    }


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without scanning any data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def compute_partition_versions(
    spark: SparkSession, folder: str, column: str
) -> dict[str, int]:
    """Hash each partition's file metadata for change detection, without opening any files."""
    version = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return dict(
        _list_files(spark, folder, column).groupBy(column).agg(version).collect()
    )


def _list_files(spark: SparkSession, folder: str, column: str) -> DataFrame:
    files = spark.read.load(folder, "binaryFile", FILE_LISTING_SCHEMA)
    has_partitions = column in files.columns
    return files if has_partitions else files.limit(0).withColumn(column, F.lit(""))


def count_by(rows: DataFrame, column: str) -> dict[str, int]:
    """Count rows by a low-cardinality column, such as month or file name."""
    return dict(sorted(rows.groupBy(column).count().collect()))


def list_delivery_months(spark: SparkSession, raw_dir: str) -> list[str]:
    """Return the non-empty delivery months in the raw layer, in ascending order."""
    return list(count_by(spark.read.schema(RAW_SCHEMA).parquet(raw_dir), "ref_month"))


def cluster_by_day(trips: DataFrame, runs: int | None = None) -> DataFrame:
    """Repartition silver trips by pickup date before writing.

    Otherwise every task would write a small file to every month. Rebalancing splits skewed days
    and coalesces small ones, and files covering few days allow data skipping on pickup date.
    However, it can send duplicates to different partitions. Data not yet deduplicated carries a
    `_run` ID from `DayRangePartitioner` instead, and is split into `runs` partitions so that each
    task can deduplicate without another shuffle.
    """
    if runs:
        return trips.repartitionById(runs, "_run")
    return trips.hint("rebalance", "pickup_date")


def _write(
    rows: DataFrame, folder: str, column: str, mode: str, options: dict
) -> WriteResult:
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count("*").alias("rows"),
        F.collect_set(column).alias("partitions"),
    )
    writer = observed_df.write.options(**PARQUET_OPTIONS | options)
    writer.parquet(folder, mode=mode, partitionBy=column)
    metrics = observation.get
    return WriteResult(metrics["rows"], sorted(metrics["partitions"]))


def replace_table(rows: DataFrame, folder: str, column: str) -> WriteResult:
    """Overwrite all of `folder` with a table partitioned by `column`."""
    return _write(
        rows, folder, column, "overwrite", {"partitionOverwriteMode": "static"}
    )


def append_rows(rows: DataFrame, folder: str, column: str) -> WriteResult:
    """Append rows to a table partitioned by `column`.

    Hadoop stages task output in a directory named after the attempt ID (0 by default) and commits
    everything in it. A random ID avoids committing rows left by an earlier append that was killed.
    """
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    return _write(rows, folder, column, "append", attempt_options)


def replace_partitions(
    rows: DataFrame, folder: str, column: str, even_if_empty: Iterable[str] = ()
) -> WriteResult:
    """Overwrite the partitions present in `rows`, leaving other partitions untouched.

    Partitions listed in `even_if_empty` are truncated if they receive no new rows.
    """
    result = _write(
        rows, folder, column, "overwrite", {"partitionOverwriteMode": "dynamic"}
    )
    for value in set(even_if_empty).difference(result.partitions):
        partition_dir = _partition_folder(folder, column, value)
        if Storage(rows.sparkSession).exists(partition_dir):
            rows.drop(column).limit(0).write.parquet(partition_dir, mode="overwrite")
    return result


def rewrite_partitions(
    rows: DataFrame,
    folder: str,
    column: str,
    even_if_empty: Iterable[str] = (),
    **options: int,
) -> WriteResult:
    """Overwrite partitions with crash recovery, even if `rows` is read from those partitions.

    With `replace_partitions`, Spark deletes the old partition before moving in the new one, so a
    crash in between would lose data. Here the new files are staged under `_rewrites` first, then
    moved into place. `recover_interrupted_rewrites` completes an interrupted rewrite.
    """
    spark = rows.sparkSession
    storage = Storage(spark)
    with storage.recovery_folder(f"{folder}/_rewrites") as staging_dir:
        result = _write(rows, f"{staging_dir}/rows", column, "error", options)
        outdated = _find_existing_partitions(
            spark, folder, column, [*result.partitions, *even_if_empty]
        )
        storage.write_json(
            f"{staging_dir}/pending.json", {"column": column, "outdated": outdated}
        )
        _publish_rewrite(spark, staging_dir, folder)
    return result


def recover_interrupted_rewrites(spark: SparkSession, folder: str) -> None:
    """Complete any `rewrite_partitions` calls on the table that were interrupted after staging."""
    for staging_dir in _list_pending_rewrites(spark, folder):
        _publish_rewrite(spark, staging_dir, folder)
        log.warning("Finished a stopped rewrite; %s is no longer needed", staging_dir)


def _list_pending_rewrites(spark: SparkSession, folder: str) -> list[str]:
    storage = Storage(spark)
    staging_dirs = storage.folders(f"{folder}/_rewrites")
    return [path for path in staging_dirs if storage.read_json(f"{path}/pending.json")]


def _publish_rewrite(spark: SparkSession, saved: str, folder: str) -> None:
    """Truncate outdated partitions and record that step before moving in the staged files."""
    storage = Storage(spark)
    marker_path = f"{saved}/pending.json"
    pending = storage.read_json(marker_path)
    empty_df = spark.range(0, numPartitions=1).selectExpr("id", "id AS part")

    def truncate_partition(value: str) -> None:
        partition_dir = _partition_folder(folder, pending["column"], value)
        writer = empty_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(partition_dir, mode="overwrite", partitionBy="part")

    run_concurrently(spark, truncate_partition, pending["outdated"])
    storage.write_json(marker_path, pending | {"outdated": []})
    move_partitions(spark, f"{saved}/rows", folder)
    storage.write_json(marker_path, False)


def move_partitions(spark: SparkSession, source: str, folder: str) -> None:
    """Move a partitioned table's files into another table. A retry moves any remaining files."""
    storage = Storage(spark)
    targets = {
        file.path: f"{folder}/{base_name(partition_dir)}/{base_name(file.path)}"
        for partition_dir in storage.folders(source)
        for file in storage.files(partition_dir, ".parquet")
    }
    run_concurrently(spark, lambda path: storage.move(path, targets[path]), targets)
