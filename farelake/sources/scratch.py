"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from farelake.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temp directory deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_dir and not is_local:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _create_temp_dir())
    return sc.getCheckpointDir()


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="farelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return Storage(spark).folder_until_exit(get_shared_dir(spark), f"{prefix}-")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def measured_checkpoint(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Checkpoint a DataFrame and collect named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(df.observe(observation, *metric_exprs)), Row(**observation.get)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted on application exit.

    Compared with `checkpoint`, this is compact, supports column pruning, and gives the optimizer
    accurate sizes for choosing a join strategy. Pass `reader` to load it in another session.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "table")
    df.write.parquet(scratch_dir, mode="append")
    return (reader or spark).read.schema(df.schema).parquet(scratch_dir)
