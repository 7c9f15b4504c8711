"""Shared Spark session and capture fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapetalk.session import build_session
from tapetalk.settings import MAX_BROADCAST_BYTES, MAX_INLINE_WORDS, SLICE_ROWS
from tapetalk.sources.capture import Capture
from tests.support.market import TABLES, write_capture


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that forces small inputs through the code paths for large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(MAX_BROADCAST_BYTES.name, -1)
    session.conf.set(SLICE_ROWS.name, 25)
    return session


@pytest.fixture(scope="session")
def joining(spark: SparkSession) -> SparkSession:
    """Return a session that joins every lexicon and dictionary instead of inlining it in the query."""
    session = spark.newSession()
    session.conf.set(MAX_INLINE_WORDS.name, 0)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest supplied capture."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def market_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic market data as a capture and return its path."""
    return write_capture(tmp_path_factory.mktemp("market"), TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a capture with empty tables and return its path."""
    return write_capture(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLES}
    )


@pytest.fixture(scope="session")
def market(spark: SparkSession, market_dir: str) -> Capture:
    return Capture(spark, market_dir)
