"""Shared pytest fixtures: the Spark session and the test data directories."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ninefold.session import build_session
from ninefold.sources.store import Store
from tests.awkward_data import build_edge_case_tables
from tests.support import (
    TINY_TASK_SETTINGS,
    get_data_dir,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        build_edge_case_tables(get_data_dir("sf0.001")),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on the standard dataset and on a small one with nulls, duplicates and malformed values."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Force skew handling for small groups and a shuffle for every join."""
    with session_settings(spark, TINY_TASK_SETTINGS):
        yield


@pytest.fixture(params=["ordinary", "oversized"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with the default settings and again with `tiny_tasks`."""
    if request.param == "oversized":
        request.getfixturevalue("tiny_tasks")
