"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from aeromart.session import build_session
from tests import awkward

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a non-UTC Spark session to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf: Callable[[str, str], None]) -> None:
    """Force the large-data code paths."""
    for key, value in awkward.LARGE_DATA_SETTINGS.items():
        set_conf(key, value)


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with 7,000 listings."""
    return _sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of sample tables with 70,000 listings."""
    return _sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with ties, nulls, hot keys and malformed records."""
    return awkward.write(tmp_path_factory.mktemp("awkward"))


def _sample_tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
