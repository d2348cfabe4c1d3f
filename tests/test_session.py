"""Test scratch storage, temporary Spark config overrides and concurrent actions."""

import threading
from types import SimpleNamespace

import pytest

from farelake.operators.iteration import iterative
from farelake.session import changed_settings, run_concurrently
from farelake.sources.scratch import CHECKPOINT_SETTING, materialize, get_shared_dir


class UnconfiguredContext:
    """SparkContext stub that starts without a checkpoint directory."""

    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def make_stub_session(master, conf):
    return SimpleNamespace(sparkContext=UnconfiguredContext(master), conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///work"}))
        == "hdfs:///work"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_stub_session(master, {}))


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    shared_dir = get_shared_dir(spark).rpartition(":")[2]
    assert all(shared_dir in file for file in materialized_df.inputFiles())


def test_settings_are_restored_after_failure(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(OSError), changed_settings(spark, {key: 77}):
        assert spark.conf.get(key) == "77"
        raise OSError
    assert spark.conf.get(key) == original_value


def test_iterative_inherits_caller_settings_without_modifying_them(spark):
    def check_settings(df):
        conf = df.sparkSession.conf
        assert conf.get("spark.sql.files.maxPartitionBytes") == "7m"
        assert conf.get("spark.sql.adaptive.enabled") == "false"
        return df

    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "7m"}):
        assert iterative(check_settings)(spark.range(3)).count() == 3
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    failure_event, results = threading.Event(), []

    def action(name):
        if name == "failing":
            failure_event.set()
            raise OSError
        assert failure_event.wait(timeout=10)
        results.append(spark.range(5).count())

    with pytest.raises(OSError):
        run_concurrently(spark, action, ["failing", "slow"])
    assert results == [5]
