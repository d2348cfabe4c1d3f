"""Helpers to materialize intermediate results and join them back to DataFrames of any schema."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from farelake.operators.joins import Lookup
from farelake.session import changed_settings
from farelake.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its shuffle files."""
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Materialize the DataFrame with `store` and compute the named aggregates in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return store(df.observe(observation, *metric_cols)), Row(**observation.get)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def version_key() -> dict[str, Column]:
    """Return a non-null key for joining results back to the exact text they were computed from.

    The key distinguishes different texts even when their ids are duplicated or null.
    """
    doc_id = F.col("doc_id").cast("long")
    return {
        "id_or_zero": F.coalesce(doc_id, F.lit(0)),
        "version": F.xxhash64(doc_id.isNull(), F.col("text").cast("string")),
    }


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_helper_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def join_results(
    df: DataFrame,
    results: DataFrame,
    join_keys: Mapping[str, Column],
    build_output: Callable[[Column], Column],
) -> DataFrame:
    """Left join `results` and add the fields of the struct returned by `build_output`.

    `build_output` receives each row's matching result as a struct, or null if there is no match.
    `join_keys` maps the key columns of `results` to expressions on `df`; `results` must be unique
    on that key. `Lookup` chooses a broadcast join based on measured size, or a shuffle join that
    splits hot keys.
    """
    payload = F.struct(*(name for name in results.columns if name not in join_keys))
    lookup = Lookup(results.select(*join_keys, payload.alias("found")))
    positional_cols = [f"column_{index}" for index in range(len(df.columns))]
    keyed = df.select("*", *join_keys.values()).toDF(*positional_cols, *join_keys)
    result_col = temp_column_name()
    joined = (
        lookup.attach(keyed, list(join_keys))
        .select(*positional_cols, "found")
        .toDF(*df.columns, result_col)
    )
    return with_struct_fields(joined, build_output(F.col(result_col))).drop(result_col)
