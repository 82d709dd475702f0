"""Shared fixtures."""

from __future__ import annotations

import os

import pytest

from neighborframe.operators.search.broadcast import BROADCAST_BYTES_SETTING
from neighborframe.operators.search.cells import CELL_ROWS_SETTING
from neighborframe.session import build_session
from neighborframe.sources.folders import Folder
from tests.helpers import settings
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset so that jobs that depend on the session time zone fail.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def in_cells(spark):
    """Force cell-partitioned search, even for training sets small enough to broadcast."""
    with settings(spark, {BROADCAST_BYTES_SETTING: "0", CELL_ROWS_SETTING: "64"}):
        yield


@pytest.fixture(params=["broadcast", "cells"])
def either_layout(request):
    """Run a test with both the broadcast and the cell-partitioned search strategy."""
    if request.param == "cells":
        request.getfixturevalue("in_cells")
