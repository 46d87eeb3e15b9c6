"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from leadlight.runtime import CHECKPOINT_SETTING, build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


def require_data_folder(name: str) -> str:
    """Return a dataset's path under TEST_DATA_DIR, or skip the test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in an unusual time zone to catch time-zone-dependent results."""
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to input tables with a few hundred rows."""
    return require_data_folder("sf0.001")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Return the path to input tables large enough to evaluate models and sketches."""
    return require_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write input tables with nulls, ties, duplicates, skewed keys and malformed values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())
