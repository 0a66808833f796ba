"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from spendmill.session import build_session
from spendmill.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.results import Results


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a non-UTC time zone, since results must not depend on the zone."""
    session = build_session(
        {
            # Retry failed tasks once to mimic a cluster.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "6g",
            "spark.local.dir": str(tmp_path_factory.mktemp("spark")),
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class DataDirs(dict):
    """Resolve the sample directory lazily, so only tests that use it need ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        if name != "sample" or "TEST_DATA_DIR" not in os.environ:
            raise LookupError(
                f"No {name} tables. Is TEST_DATA_DIR the folder that holds sf0.01?"
            )
        return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> DataDirs:
    """Provide data directories by name: ``sample``, ``awkward`` (edge cases) and ``empty``."""
    return DataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def results(request, spark, data_dirs):
    """Provide query results, precomputing those the selected tests need in the background."""
    selected_tests = request.session.items
    parameters = [
        test.callspec.params for test in selected_tests if hasattr(test, "callspec")
    ]
    query_results = Results(spark.newSession(), data_dirs)
    query_results.start(
        (p["query"], p["data"]) for p in parameters if {"query", "data"} <= set(p)
    )
    yield query_results
    query_results.close()
