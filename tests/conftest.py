"""Shared pytest fixtures: the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from marketgraph.session import session_builder
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_no_slow_operator,
    assert_no_metrics_before_shuffle,
    get_physical_plan,
    write_tables,
)

# Far from UTC, with a half-hour offset and DST, to expose any dependence on the session time zone.
TIME_ZONE = "America/St_Johns"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        session_builder("marketgraph-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", TIME_ZONE)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture and validate the physical plan of every write, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def patched_init(writer, df) -> None:
        plans.append(get_physical_plan(df))
        assert_no_slow_operator(plans[-1])
        assert_no_metrics_before_shuffle(plans[-1])
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    return plans


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
