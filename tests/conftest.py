"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from casecast.operators.skew import MAX_BROADCAST_BYTES_SETTING, MAX_GROUP_ROWS_SETTING
from casecast.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving to catch any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Lower the limits so a few dozen rows count as a skewed group and no table is broadcast."""
    limits = {
        MAX_GROUP_ROWS_SETTING: "25",
        MAX_BROADCAST_BYTES_SETTING: "0",
        # Otherwise AQE would coalesce the partitions of such a small group back into one.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with builders.settings(spark, limits):
        yield


@pytest.fixture(params=["ordinary", "oversized"])
def either_limits(request) -> None:
    """Run a test twice: with the default query plans and with the skew-handling plans."""
    if request.param == "oversized":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
