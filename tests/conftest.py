from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import NO_BROADCAST_CONF, write_tables
from tidemark.folders import Folder
from tidemark.session import build_session, settings

# Use a JVM time zone that differs from the session's. The other options tune for many short jobs.
JAVA_OPTIONS = [
    "-Duser.timezone=America/Los_Angeles",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a DST transition on 2024-03-10, during the sample runs.

    Failed tasks are retried, as they would be on a cluster.
    """
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast so jobs use staging, salting and slicing as they do on a cluster."""
    with settings(spark, NO_BROADCAST_CONF):
        yield
