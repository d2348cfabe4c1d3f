"""Streaming ingestion into the raw and silver layers."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from farelake.functions.file_names import DELIVERY_SUFFIX
from farelake.operators.cleaning import DEFAULT_LIMITS, QualityLimits
from farelake.operators.declared import DeclaredColumns, parse_declared_columns
from farelake.plans.append import append_new_trips
from farelake.schema import RAW_SCHEMA, build_schema
from farelake.sources.landing import read_delivery
from farelake.sources.layers import (
    FILE_LISTING_SCHEMA,
    move_partitions,
    read_raw,
    replace_table,
)
from farelake.sources.storage import Storage, base_name, escape_glob_path
from farelake.sources.text_files import is_hidden
from farelake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    create_file_stream_reader,
    start,
)


def stream_landing_to_raw(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    checkpoint_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Watch the landing directory and append each new CSV file to the raw layer exactly once.

    A CSV stream would need one schema for all files. This stream only tracks paths, and each batch
    is read like any delivery, using the files' own headers. Files must arrive atomically: upload
    them under a name that doesn't end in `.csv`, then rename them. Spark's file source ignores
    names starting with `_` or `.`, so those files are listed at startup and with every batch.
    """
    storage = Storage(spark)
    landing_dir = storage.qualified(landing_dir)
    batches_dir = f"{raw_dir}/_batches/{_get_stream_id(storage, checkpoint_dir)}"
    new_files_df = create_file_stream_reader(spark, pace).load(
        f"{escape_glob_path(landing_dir)}/*{DELIVERY_SUFFIX}",
        format="binaryFile",
        schema=FILE_LISTING_SCHEMA,
        recursiveFileLookup=True,
    )

    def ingest_hidden_files() -> None:
        for file in storage.files(landing_dir, DELIVERY_SUFFIX):
            if is_hidden(file.path):
                _append_idempotently(
                    spark, [file.path], f"{batches_dir}/{base_name(file.path)}", raw_dir
                )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [
            path
            for (path,) in batch_df.collect()
            if path == f"{landing_dir}/{base_name(path)}"
        ]
        if paths:
            _append_idempotently(
                spark, sorted(paths), f"{batches_dir}/{batch_id}", raw_dir
            )
        ingest_hidden_files()

    ingest_hidden_files()
    return start(new_files_df.select("path"), write_batch, checkpoint_dir, pace)


def _get_stream_id(storage: Storage, checkpoint_dir: str) -> str:
    """Get or create an ID stored with the checkpoint, as batch IDs start at 0 in every stream."""
    id_file = f"{checkpoint_dir}/stream_id.json"
    if not storage.exists(id_file):
        storage.write_json(id_file, uuid.uuid4().hex)
    return storage.read_json(id_file)


def _append_idempotently(
    spark: SparkSession, paths: list[str], batch_dir: str, raw_dir: str
) -> None:
    """Stage a batch and move its files to the raw layer. A replay moves only the remaining files.

    Raw rows have no key, so a plain append could not tell a replayed row from a duplicate line.
    """
    storage = Storage(spark)
    marker_path = f"{batch_dir}/written.json"
    if not storage.exists(marker_path):
        replace_table(read_delivery(spark, paths), f"{batch_dir}/rows", "ref_month")
        storage.write_json(marker_path, paths)
    move_partitions(spark, f"{batch_dir}/rows", raw_dir)


def stream_raw_to_silver(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    checkpoint_dir: str,
    pace: Pace = AVAILABLE_NOW,
    limits: QualityLimits = DEFAULT_LIMITS,
    declared: DeclaredColumns = (),
) -> StreamingQuery:
    """Clean raw rows as they arrive, and append each valid trip to the silver layer once.

    A duplicate can arrive months after the original, so streaming deduplication would need
    unbounded state. Each batch is deduplicated against the stored trips for the same days
    instead. Extra columns present in the raw layer at startup are passed through, as are
    declared columns, whenever they first appear.
    """
    existing_columns = read_raw(spark, raw_dir).columns
    column_names = [
        *existing_columns,
        *(alias for column in declared for alias in column.spellings),
    ]
    extra_columns = {
        name.lower(): StringType()
        for name in column_names
        if name.lower() not in RAW_SCHEMA.names
    }
    schema = StructType([*build_schema(extra_columns), *RAW_SCHEMA])
    raw_df = parse_declared_columns(
        create_file_stream_reader(spark, pace).schema(schema).parquet(raw_dir), declared
    )
    return start(
        raw_df,
        lambda batch_df, _: append_new_trips(batch_df, silver_dir, limits),
        checkpoint_dir,
        pace,
    )
