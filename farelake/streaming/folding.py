"""Merge micro-batches into a Parquet table with exactly-once semantics.

The table holds the stream's state. Each batch reads and rewrites only the affected partitions, so
its cost does not grow with the stream's history and no state is held in executor memory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.layers import count_by, replace_partitions, replace_table
from farelake.sources.storage import Storage

PERIOD = "period"


def publish_batch(
    df: DataFrame,
    batch_id: int,
    table_dir: str,
    column: str,
    even_if_empty: Sequence[str] = (),
) -> None:
    """Overwrite a batch's partitions. The first batch also clears any earlier stream's output."""
    if batch_id == 0:
        replace_table(df, table_dir, column)
    else:
        replace_partitions(df, table_dir, column, even_if_empty)


def merge_batch(
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
    table_dir: str,
    checkpoint_dir: str,
    shared_periods: Sequence[str] = (),
) -> list[str]:
    """Merge batch aggregates into a table partitioned by `period`; return the rewritten periods.

    `merge_fn` receives the union of `batch_df` and the existing rows for the batch's periods and
    `shared_periods`, and returns the replacement rows. The first batch of a checkpoint
    overwrites the whole table.

    The merged rows are staged in `checkpoint_dir` before the table is modified. A replayed batch
    only republishes the staged rows, which prevents double counting and restores any partition
    lost during an interrupted overwrite.
    """
    if batch_id == 0:
        return replace_table(merge_fn(batch_df), table_dir, PERIOD).partitions

    spark = batch_df.sparkSession
    storage = Storage(spark)
    staging_dir = f"{checkpoint_dir}/last_batch"
    metadata_path = f"{checkpoint_dir}/last_batch.json"
    metadata = storage.read_json(metadata_path, default={})
    if metadata.get("batch_id") != batch_id:
        batch_df.persist()
        try:
            periods = sorted({*count_by(batch_df, PERIOD), *shared_periods})
            state_df = spark.read.schema(batch_df.schema).parquet(table_dir)
            merged_df = merge_fn(
                batch_df.unionByName(state_df.filter(F.col(PERIOD).isin(periods)))
            )
            merged_df.write.parquet(staging_dir, mode="overwrite")
        finally:
            batch_df.unpersist()
        metadata = {"batch_id": batch_id, "periods": periods}
        storage.write_json(metadata_path, metadata)

    staged_df = spark.read.schema(batch_df.schema).parquet(staging_dir)
    replace_partitions(staged_df, table_dir, PERIOD, even_if_empty=metadata["periods"])
    return metadata["periods"]
