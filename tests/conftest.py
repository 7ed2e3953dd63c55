"""Shared Spark session and input table fixtures."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import copy_with_edge_case_rows
from tests.support import data_dir, create_local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture(scope="session")
def inputs(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest shared tables, add edge-case rows to each and return the directory."""
    return copy_with_edge_case_rows(
        data_dir("sf0.001"), tmp_path_factory.mktemp("inputs")
    )


@pytest.fixture
def lake_root(tmp_path) -> str:
    return str(tmp_path / "lake")
