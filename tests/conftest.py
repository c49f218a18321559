"""Shared fixtures for the Spark session and test registries."""

import os
from pathlib import Path

import pytest

from holdgraph.session import local_session
from tests.awkward import write_edge_case_registry


@pytest.fixture(scope="session")
def spark():
    # Use a zone far from UTC to expose results that depend on the session time zone.
    session = local_session(8, "4g", {"spark.sql.session.timeZone": "Pacific/Auckland"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated registries sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest registry with edge cases added to every table."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_registry(data_root / "sf0.001", folder)
    return str(folder)
