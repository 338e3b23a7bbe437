"""Shared pytest fixtures for the Spark session and source datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from candlemill.runtime import build_session
from tests.awkward_tables import build_edge_case_rows
from tests.building import write_tables
from tests.comparing import ExpectedResults
from tests.random_tables import generate_random_rows

DEFAULT_TABLES = "awkward,sf0.001"


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    """Parametrize tests that use ``tables`` with each dataset named in TEST_TABLES.

    'awkward', 'empty' and 'random-<seed>' are built here; other names are folders in TEST_DATA_DIR.
    """
    if "tables" in metafunc.fixturenames:
        dataset_names = os.environ.get("TEST_TABLES", DEFAULT_TABLES).split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone or on Arrow batch boundaries.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_rows())


@pytest.fixture(scope="session")
def tables(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    if request.param.startswith("random-"):
        rows = generate_random_rows(int(request.param.removeprefix("random-")))
        return write_tables(tmp_path_factory.mktemp("random"), **rows)
    return str(request.getfixturevalue("data_dir") / request.param)


@pytest.fixture(scope="session")
def expected(tables: str) -> ExpectedResults:
    return ExpectedResults(tables)
