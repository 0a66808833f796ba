"""Tests for scratch directories and concurrent Spark jobs."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from spendmill.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    materialize,
    new_scratch_path,
    temporary_scratch,
)


def test_scratch_uses_checkpoint_dir_and_removes_only_temporary_data(spark, tmp_path):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    retained_dir = get_data_dir(materialize(spark.range(3)))
    with temporary_scratch(spark):
        temp_dir = get_data_dir(materialize(spark.range(3)))
        assert temp_dir.exists()
    assert retained_dir.exists() and not temp_dir.exists()
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert new_scratch_path(session, "any").startswith(str(tmp_path))


def test_sessions_use_non_utc_time_zone_in_tests(spark):
    for session in (spark, spark.newSession()):
        assert session.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "any")


def test_concurrent_actions_inherit_job_properties_without_sharing_them(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def set_and_read_properties(name: str) -> tuple[str, str]:
        context.setLocalProperty("own", name)
        barrier.wait()
        return context.getLocalProperty("inherited"), context.getLocalProperty("own")

    context.setLocalProperty("inherited", "yes")
    assert run_concurrently(
        spark,
        partial(set_and_read_properties, "a"),
        partial(set_and_read_properties, "b"),
    ) == [("yes", "a"), ("yes", "b")]
