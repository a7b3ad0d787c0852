"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.builders import SMALL_LIMITS, configured, zone_features
from tripscope.operators.zones import ZoneMap
from tripscope.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session whose non-UTC time zone and ASCII charset must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the medium test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Return the directory of the smallest test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def zones(spark) -> ZoneMap:
    """Return a small zone map built from ``zone_features``."""
    return ZoneMap(zone_features(spark))


@pytest.fixture(params=["small_data_plan", "large_data_plan"])
def either_plan(request, spark) -> Iterator[None]:
    """Run a test with default limits and with low ones that split groups and disable broadcasts."""
    with configured(spark, SMALL_LIMITS if request.param == "large_data_plan" else {}):
        yield
