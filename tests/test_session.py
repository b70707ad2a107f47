"""Tests for session configuration, checkpoint and scratch directories, and concurrent jobs."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from stintlab import schemas
from stintlab.session import (
    CHECKPOINT_SETTING,
    SKEWED_JOIN_SETTING,
    run_concurrently,
    create_scratch_dir,
    configure_checkpoint_dir,
)
from stintlab.sources.tables import TableReader


def create_mock_session(master: str, **settings: str) -> Mock:
    """Create a mock SparkSession whose SparkContext has no checkpoint directory yet."""
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_cluster_session_requires_checkpoint_dir_setting():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        configure_checkpoint_dir(create_mock_session("yarn"))

    cluster_session = create_mock_session(
        "yarn", **{CHECKPOINT_SETTING: "hdfs:///scratch"}
    )
    assert configure_checkpoint_dir(cluster_session) == "hdfs:///scratch"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///scratch"
    )


def test_local_session_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(configure_checkpoint_dir(create_mock_session("local[2]"))).parent
        == tmp_path
    )


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    first_dir = create_scratch_dir(spark, "job")
    second_dir = create_scratch_dir(spark, "job")
    assert first_dir != second_dir
    assert second_dir.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )


def test_skew_join_optimization_is_enabled_unless_overridden(spark, hostile):
    default_session = spark.newSession()
    override_session = spark.newSession()
    override_session.conf.set(SKEWED_JOIN_SETTING, "false")
    for session, expected in ((default_session, "true"), (override_session, "false")):
        TableReader(session, hostile).read(schemas.RACES)
        assert session.conf.get(SKEWED_JOIN_SETTING) == expected


def test_run_concurrently_raises_after_other_jobs_complete(spark):
    completed_results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: completed_results.append(spark.range(3).count()),
        )
    assert completed_results == [3]
