"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 16


def build_session(
    app_name: str = "farelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session, leaving cluster size and memory to `spark-submit` or `settings`.

    The jobs also run on any other session: none depends on the session time zone or ANSI mode.
    """
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


def clone_session(parent: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the parent's config (e.g. for storage), overridden by `settings`."""
    session = parent.newSession()
    for key, value in (
        parent.conf.getAll | dict(settings)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring them on exit."""
    original_conf = spark.conf.getAll
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item in a thread pool so small, independent jobs share the cluster.

    Results are returned in input order. Exceptions are raised only after all actions have finished,
    so a retry never overlaps with an in-flight write.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run zero-argument callables with `run_concurrently`."""
    return run_concurrently(spark, operator.call, actions)
