"""Tests for the shared working directory, checkpointing and concurrent steps."""

from __future__ import annotations

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from ninefold.runtime import checkpoint, map_concurrently, row_count, get_shared_dir
from ninefold.sources.store import Store


def test_checkpoints_and_default_output_use_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert (
        row_count(checkpointed_df) == 5
        and checkpoint(checkpointed_df) is checkpointed_df
    )
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert Path(Store(spark).root).parent == checkpoint_dir


def test_shared_dir_is_required_except_in_local_mode():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.sparkContext.master = "local[2]"
    shared_dir = get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_map_concurrently_waits_for_running_steps_before_raising(spark):
    results = []

    def step(delay: float) -> None:
        time.sleep(delay)
        results.append(1 / delay)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, step, [0, 0.25])
    assert results == [4]


def test_concurrent_steps_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert (
            map_concurrently(spark, sc.getLocalProperty, ["spark.jobGroup.id"] * 2)
            == ["nightly"] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
