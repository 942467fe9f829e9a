"""Tests for shared storage paths and concurrent Spark actions."""

import time
from unittest.mock import Mock

import pytest

from airledger import folders
from airledger.session import run_concurrently, get_shared_folder, resolve_shared_path


def _mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = _mock_cluster_session("hdfs:///scratch")
    assert get_shared_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_mock_cluster_session(None))


def test_rejects_executor_local_paths_on_cluster(monkeypatch):
    monkeypatch.setattr(folders, "qualified", lambda _, path: path)
    assert (
        resolve_shared_path(
            _mock_cluster_session("file:/mounted/scratch"), "file:/mounted/out"
        )
        == "file:/mounted/out"
    )
    with pytest.raises(ValueError, match="local to each executor"):
        resolve_shared_path(_mock_cluster_session("hdfs:///scratch"), "file:/out")


def test_unsupported_filesystem_fails_fast(monkeypatch):
    monkeypatch.setattr(folders, "qualified", lambda _, path: path)
    with pytest.raises(ValueError, match="through PyArrow"):
        resolve_shared_path(
            _mock_cluster_session("hdfs:///scratch"), "unknown://host/out"
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_action() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished
