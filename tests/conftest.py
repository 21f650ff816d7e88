"""Fixtures shared by all tests."""

from __future__ import annotations

from itertools import count

import pytest

from barrelbook.session import build_session
from barrelbook.sources.outputs import OutputFolder
from tests.awkward import generate_edge_case_tables
from tests.support import sample_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def tables(tmp_path):
    """Factory that writes rows to a new input directory and returns its path. Omitted tables are written empty."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"input{next(counter)}", **rows_by_table
    )


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))
