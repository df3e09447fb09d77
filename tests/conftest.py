"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from jobloom.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Lets the sessions of concurrent queries share their generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to a sample dataset of a few thousand realistic jobs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Write a small edge-case dataset with nulls, ties, orphaned foreign keys, malformed HTML and special characters."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
