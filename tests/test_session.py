"""Tests for checkpoint directories, temporary config overrides and background tasks."""

from threading import Event
from types import SimpleNamespace

import pytest

from askloom.session import (
    materialize_as_parquet,
    meanwhile,
    settings_for_now,
    get_checkpoint_dir,
)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize_as_parquet(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session)


def test_config_is_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), settings_for_now(spark, overrides):
        raise KeyError
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]


def test_background_task_runs_concurrently_and_inherits_local_properties(spark):
    block_entered, observed = Event(), []
    spark.sparkContext.setLocalProperty("load", "nightly")
    with meanwhile(
        spark,
        lambda: observed.append(
            (block_entered.wait(30), spark.sparkContext.getLocalProperty("load"))
        ),
    ):
        block_entered.set()
    spark.sparkContext.setLocalProperty("load", None)
    assert observed == [(True, "nightly")]


def test_background_task_propagates_errors_and_is_awaited_when_block_fails(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass
    counts = []
    with pytest.raises(KeyError), meanwhile(
        spark, lambda: counts.append(spark.range(3).count())
    ):
        raise KeyError
    assert counts == [3]
