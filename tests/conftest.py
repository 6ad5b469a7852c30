import os

import pytest
from pyspark.sql import SparkSession

from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a time zone far from UTC, with a DST transition in March, to catch dates computed in local time.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """A dataset with enough plays for a factor model to learn user preferences."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("odd"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def untrained_dir(tmp_path_factory):
    """The edge-case dataset with no valid training rows or track vectors."""
    tables = datasets.generate_edge_case_tables() | {
        "plays_train": [("u1", "t1", None)],
        "track_factors": [("t1", 0, None)],
    }
    return datasets.write(tmp_path_factory.mktemp("untrained"), tables)
