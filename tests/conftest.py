"""Shared fixtures for the Spark session and the test table directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from footfall import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparison")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the ready-made jobs on this folder of tables instead, or on 'empty' tables",
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a DST transition in the test period to expose any use of local time.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def empty_tables(sample_data, tmp_path_factory) -> str:
    return odd_tables.write_empty_tables(
        sample_data / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def small_tables(request, sample_data, empty_tables, tmp_path_factory) -> str:
    """Return the path to the smallest sample tables, with many edge-case rows added."""
    tables_option = request.config.getoption("--tables")
    if tables_option:
        return empty_tables if tables_option == "empty" else tables_option
    return odd_tables.write(sample_data / "sf0.001", tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def large_tables(request, sample_data) -> str:
    """Return the path to sample tables large enough to test models and estimates."""
    return request.config.getoption("--tables") or str(sample_data / "sf0.1")
