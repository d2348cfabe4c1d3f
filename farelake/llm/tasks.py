"""Helpers for running NumPy and Arrow code on size-bounded chunks of data in Spark tasks.

The wrapped functions return `Columns`: arrays or lists in the field order of a DDL schema.
"""

import ctypes
import math
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.functions.columns import as_column
from farelake.llm.arrays import lengths_to_offsets, run_offsets

# Small enough that a block's intermediate arrays stay in the CPU cache.
BLOCK_BYTES = 2**19

# Maximum tasks per stage. Above this limit, each task processes several buckets sequentially.
MAX_TASKS = 100_000

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23

Columns = Sequence[Any]


def iter_text_blocks(
    texts: pa.Array, size: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) for each block of about `size` bytes.

    Texts are never split across blocks. Nulls are treated as empty text.
    """
    texts = texts.fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, end in pairwise(run_offsets(offsets // size).tolist()):
        yield slice(start, end), texts[start:end].to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def as_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, the format that task functions expect."""
    return as_column(text).cast("string").cast("binary")


def make_text_udf(
    function: Callable[..., Columns], schema: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap a per-block function as an Arrow UDF that maps text and extra columns to a struct."""
    _limit_arrow_batch_size(SparkSession.active())
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                function(texts, *(column[row_slice] for column in columns[1:])),
                arrow_schema,
            )
            for row_slice, texts in iter_text_blocks(columns[0], block_bytes)
        ]
        _release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    udf = F.arrow_udf(apply, StructType.fromDDL(schema))
    return lambda text, *extra_cols: udf(as_bytes(text), *extra_cols)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through a function."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in function(batches)
        )
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch, list[bytes]], Iterable[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a function to blocks of rows and their `text`. It may yield any number of rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_text_blocks(batch["text"], block_bytes):
                yield from function(batch[row_slice], texts)

    return map_batches(df.withColumn("text", as_bytes("text")), apply, schema)


def map_buckets(
    df: DataFrame,
    key: Column,
    buckets: int,
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Bucket rows by an integer key and pass each bucket to a function as a single batch.

    The caller derives the bucket count from the measured data size so each bucket fits in memory.
    """

    def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                run_offsets(batch["_bucket"].to_numpy()).tolist()
            ):
                yield batch[start:end]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, bucket_batches in groupby(
            split_by_bucket(batches), lambda batch: batch["_bucket"][0]
        ):
            yield from function(
                pa.concat_batches(list(bucket_batches)).drop_columns("_bucket")
            )

    bucketed = df.withColumn("_bucket", F.pmod(key, F.lit(buckets)).cast("int"))
    partitioned = bucketed.repartitionById(min(buckets, MAX_TASKS), "_bucket")
    if buckets > MAX_TASKS:
        partitioned = partitioned.sortWithinPartitions("_bucket")
    return map_batches(partitioned, apply, schema)


def hash_repartition(
    df: DataFrame, num_partitions: int, *keys: Column | str
) -> DataFrame:
    """Hash-partition rows by `keys` into at most `MAX_TASKS` partitions, for tasks to stream."""
    return df.repartition(min(num_partitions, MAX_TASKS), *keys)


def num_partitions_for(amount: int | None, per_partition: int) -> int:
    """Return the number of partitions needed to hold `amount`, with a minimum of one."""
    return max(1, math.ceil((amount or 0) / per_partition))


def num_tasks_for(spark: SparkSession, amount: int | None, per_task: int) -> int:
    """Return the larger of `num_partitions_for` and the session's shuffle partition count."""
    return max(
        num_partitions_for(amount, per_task),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    The JVM and the worker hold several off-heap copies of each text batch. The setting is not
    restored because Spark reads it when the job runs, after the operator has returned.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS, so reused workers don't retain each step's peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
