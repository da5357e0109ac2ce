"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from storepulse.operators.skew import MAX_GROUP_ROWS_SETTING
from storepulse.session import build_session
from storepulse.sources.tables import ALL_TABLES
from tests.awkward_tables import write_edge_case_tables
from tests.support import session_settings, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    output_dir = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        write_table(output_dir, table, [])
    return output_dir


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Treat any key with more than three rows as skewed and disable automatic broadcast joins."""
    with session_settings(
        spark,
        {MAX_GROUP_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
