"""Tests that each micro-batch is merged into a table exactly once, even after a stream failure."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farelake.streaming import folding
from tests.support import get_parquet_mtimes, values


@pytest.fixture
def fold(spark, tmp_path):
    """Provide a function that merges per-period counts into a table and returns its totals."""

    def aggregate_totals(df):
        return df.groupBy("period").agg(F.sum("trips").alias("trips"))

    def merge_counts(batch_id, checkpoint="checkpoint", **counts):
        batch_df = spark.createDataFrame(
            list(counts.items()), "period string, trips long"
        )
        table_dir = f"{tmp_path}/table"
        folding.merge_batch(
            batch_df, aggregate_totals, batch_id, table_dir, f"{tmp_path}/{checkpoint}"
        )
        return dict(
            values(
                spark.read.schema(batch_df.schema).parquet(table_dir), "period", "trips"
            )
        )

    return merge_counts


def test_merge_batch_is_idempotent_and_skips_unaffected_partitions(fold, tmp_path):
    assert fold(0) == {}
    assert fold(1, january=1, february=2) == {"january": 1, "february": 2}
    january_mtimes = get_parquet_mtimes(tmp_path / "table" / "period=january")
    for _ in range(2):
        assert fold(2, february=10, march=5) == {
            "january": 1,
            "february": 12,
            "march": 5,
        }
    assert fold(3) == {"january": 1, "february": 12, "march": 5}
    assert get_parquet_mtimes(tmp_path / "table" / "period=january") == january_mtimes


def test_retry_recovers_partition_lost_during_overwrite(fold, tmp_path, monkeypatch):
    fold(0, january=1, february=2)

    def delete_january_and_fail(*args, **kwargs):
        for file in get_parquet_mtimes(tmp_path / "table" / "period=january"):
            Path(file).unlink()
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folding, "replace_partitions", delete_january_and_fail)
        fold(1, january=10)
    assert fold(1, january=10) == {"january": 11, "february": 2}


def test_new_checkpoint_resets_table(fold):
    fold(0, january=1)
    fold(1, february=2)
    assert fold(0, checkpoint="other", february=7) == {"february": 7}
