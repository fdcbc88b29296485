"""Shared fixtures for Spark sessions and test data folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cytotally.session import create_session
from tests.awkward_study import generate_edge_case_tables, make_sparse_tables
from tests.support import create_cluster_like_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Query planning dominates on these tiny inputs, and it finishes sooner with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    return create_cluster_like_session(spark)


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def one_each(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("one_each"), make_sparse_tables((5, 4, 3, 2, 2))
    )


@pytest.fixture(scope="session")
def one_sided(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("one_sided"), make_sparse_tables((0, 0, 0, 0, 0))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
