"""Tests for small-file compaction in the silver layer."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.plans.compact import CompactionReport, compact_silver
from farelake.schema import PICKUP_TIME
from farelake.session import changed_settings
from farelake.sources import layers
from farelake.sources.layers import get_partition_sizes, read_silver_all_columns
from tests.support import (
    NOON,
    add_to_silver,
    get_parquet_mtimes,
    create_silver_df,
    trip,
    values,
)


@pytest.fixture
def silver(spark, tmp_path):
    """Create a silver layer with 12 January files (with an extra column) and one February file."""
    january_trips = [trip(NOON - timedelta(minutes=minute)) for minute in range(240)]
    fragmented_df = (
        create_silver_df(spark, january_trips)
        .withColumn("meter_model", F.lit("m3"))
        .repartition(12)
    )
    fragmented_df.write.parquet(str(tmp_path), "append", "pickup_month")
    return add_to_silver(spark, tmp_path, [trip(datetime(2016, 2, 1), vendor_id=None)])


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, silver
):
    expected_rows = values(read_silver_all_columns(spark, silver))
    february_mtimes = get_parquet_mtimes(f"{silver}/pickup_month=2016-02")

    assert compact_silver(spark, silver) == CompactionReport(["2016-01"], 12)
    sizes_df = get_partition_sizes(spark, silver, "pickup_month")
    assert values(sizes_df, "pickup_month", "file_count") == [
        ("2016-01", 1),
        ("2016-02", 1),
    ]
    assert values(read_silver_all_columns(spark, silver)) == expected_rows
    assert get_parquet_mtimes(f"{silver}/pickup_month=2016-02") == february_mtimes
    assert compact_silver(spark, silver) == CompactionReport([], 0)


def test_large_partition_is_split_into_files_by_pickup_time_range(spark, silver):
    partition_bytes = max(
        values(get_partition_sizes(spark, silver, "pickup_month"), "byte_count")
    )
    compact_silver(spark, silver, target_file_bytes=partition_bytes // 3 + 1)
    files = get_parquet_mtimes(f"{silver}/pickup_month=2016-01")
    pickups_per_file = sorted(
        pq.read_table(file)[PICKUP_TIME].to_pylist() for file in files
    )
    pickups = [pickup for file_pickups in pickups_per_file for pickup in file_pickups]
    assert (
        len(pickups_per_file) == 3
        and len(pickups) == 240
        and pickups == sorted(pickups)
    )


def test_interrupted_compaction_completes_on_retry(spark, silver, monkeypatch):
    expected_rows = values(read_silver_all_columns(spark, silver))

    def fail(*args):
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(layers, "_publish_rewrite", fail)
        compact_silver(spark, silver)
    assert values(read_silver_all_columns(spark, silver)) == expected_rows
    assert compact_silver(spark, silver) == CompactionReport([], 0)
    assert len(get_parquet_mtimes(f"{silver}/pickup_month=2016-01")) == 1
    assert values(read_silver_all_columns(spark, silver)) == expected_rows


def test_compaction_is_idempotent_when_target_size_far_exceeds_split_size(
    spark, silver
):
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 4096,
        "parquet.block.size": 1024,
    }
    with changed_settings(spark, small_split_conf):
        assert compact_silver(spark, silver).months == ["2016-01"]
        assert compact_silver(spark, silver) == CompactionReport([], 0)
    (file,) = get_parquet_mtimes(f"{silver}/pickup_month=2016-01")
    assert pq.read_metadata(file).num_row_groups > 1
