"""Publish anonymized trip-level open data, without IDs, exact timestamps or exact locations."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics.anonymity import MIN_GROUP_TRIPS, anonymize_trips
from farelake.sources.layers import count_by, read_complete_silver

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReleaseReport:
    """Released trip counts per detail level. Levels with no trips are omitted."""

    trips_per_level: dict[int, int]


def release_open_data(
    spark: SparkSession,
    silver_dir: str,
    release_dir: str,
    min_trips: int = MIN_GROUP_TRIPS,
) -> ReleaseReport:
    """Publish trips generalized to a period and grid cells shared by at least `min_trips` trips."""
    return write_release(
        read_complete_silver(spark, silver_dir), release_dir, min_trips
    )


def write_release(
    trips: DataFrame, release_dir: str, min_trips: int = MIN_GROUP_TRIPS
) -> ReleaseReport:
    """Overwrite the release, sorting by all columns so that row order doesn't leak trip times."""
    anonymized = anonymize_trips(trips, min_trips)
    reordered = anonymized.hint("rebalance", *anonymized.columns).sortWithinPartitions(
        *anonymized.columns
    )
    reordered.write.parquet(release_dir, mode="overwrite")
    written = trips.sparkSession.read.schema(anonymized.schema).parquet(release_dir)
    report = ReleaseReport(count_by(written, "detail_level"))
    log.info("Released %s: %s", release_dir, report)
    return report
