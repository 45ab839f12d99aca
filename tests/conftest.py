import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapledger.session import build_session, temporary_settings
from tests.support.awkward import make_edge_case_data
from tests.support.data import DataBuilder
from tests.support.frames import TINY_PARTITION_SETTINGS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.log.level": "ERROR",
        # A large UTC offset and a DST transition in the test period expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tapledger tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Use tiny partitions so the test exercises the query plans for large datasets."""
    with temporary_settings(spark, TINY_PARTITION_SETTINGS):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_edge_case_data(tmp_path_factory.mktemp("awkward")).write()


@pytest.fixture
def data(tmp_path: Path) -> DataBuilder:
    """Return a builder with empty stored tables for the test to populate."""
    return DataBuilder(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")
