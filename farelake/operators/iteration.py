"""Helpers for iterative graph algorithms that join static links to a changing node table."""

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farelake.session import clone_session
from farelake.sources.scratch import checkpoint, materialize

LINKS_PER_TASK = 250_000

# Omitting the stage ID from generated class names lets later iterations reuse the codegen cache.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
}

Algorithm = Callable[..., DataFrame]


def iterative(algorithm: Algorithm) -> Algorithm:
    """Run the decorated algorithm in an isolated session, with partitions sized for its `links`.

    Adaptive query execution suits a single pass over data of unknown size. In a loop it launches a
    job per shuffle and loses checkpoint partitioning, so the links would be reshuffled in every
    iteration. The result is returned in the caller's session, whose settings are unchanged.
    """

    @wraps(algorithm)
    def wrapper(links: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        caller_session = links.sparkSession
        session = clone_session(caller_session, _LOOP_SETTINGS)
        metrics = Observation()
        inputs = [
            materialize(value, session) if isinstance(value, DataFrame) else value
            for value in (links.observe(metrics, F.count("*").alias("links")), *args)
        ]
        session.conf.set(
            "spark.sql.shuffle.partitions", metrics.get["links"] // LINKS_PER_TASK + 1
        )
        return materialize(algorithm(*inputs, **kwargs), caller_session)

    return wrapper


def checkpoint_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by `key`, then checkpoint, so joins on it skip the shuffle and sort."""
    return checkpoint(df.repartition(key).sortWithinPartitions(key))
