"""Shared fixtures: Spark sessions and the datasets used to test the built-in queries."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from chartreach.session import build_session
from tests.datasets import Dataset, edge_case_tables, messy_tables, write_tables
from tests.helpers import create_session_with_config

CONCURRENT_QUERIES = 5


def pytest_addoption(parser) -> None:
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to check the queries on",
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a session setting",
    )


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory) -> Iterator[SparkSession]:
    config = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        **dict(
            setting.split("=", 1)
            for setting in pytestconfig.getoption("spark_conf", [])
        ),
    }
    session = build_session(config)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast and AQE partition coalescing disabled, to mimic plans for large tables."""
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return create_session_with_config(spark, config)


@pytest.fixture(scope="session", params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark) -> SparkSession:
    return create_session_with_config(spark, {"spark.sql.ansi.enabled": request.param})


@pytest.fixture(scope="session")
def sample_dir(pytestconfig) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("sample", "sf0.01")
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), messy_tables())


@pytest.fixture(scope="session")
def messy(spark, messy_dir) -> Iterator[Dataset]:
    with ThreadPoolExecutor(1) as pool:
        yield Dataset(spark, messy_dir, pool)


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("extreme"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "messy", "extreme", "empty"])
def dataset(request, spark) -> Iterator[Dataset]:
    """Yield a dataset, submitting the selected tests' marked queries to a bounded thread pool up front."""
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    data = Dataset(spark, request.getfixturevalue(f"{request.param}_dir"), pool)
    for item in request.session.items:
        if (
            hasattr(item, "callspec")
            and item.callspec.params.get("dataset") == request.param
        ):
            for marker in item.iter_markers("queries"):
                data.start(*marker.args)
    yield data
    pool.shutdown(cancel_futures=True)
