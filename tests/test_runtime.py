"""Test that shared storage is resolved from the session and concurrent execution matches sequential behavior."""

from unittest.mock import Mock

import pytest

from tastemill.runtime import resolve_output_folder, run_concurrently, get_shared_folder


def cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    return session


def test_output_folder_defaults_to_configured_checkpoint_dir():
    session = cluster_session("hdfs:///shared")

    assert resolve_output_folder(session, None, "lists").startswith(
        "hdfs:///shared/lists-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_default_and_explicit_output_folders_are_logged(caplog):
    with caplog.at_level("INFO", "tastemill"):
        folders = [
            resolve_output_folder(cluster_session("hdfs:///shared"), output, "lists")
            for output in (None, "/mine")
        ]
    assert all(
        folder in message
        for folder, message in zip(folders, caplog.messages, strict=True)
    )


def test_cluster_without_shared_storage_raises_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session(None))


def test_run_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "taste")

    results = run_concurrently(
        spark, lambda item: (item, sc.getLocalProperty("team")), range(9)
    )

    assert results == [(item, "taste") for item in range(9)]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda item: 1 / item, [1, 0, 2])
