"""Shared fixtures for the Spark session and sample data."""

import os
from pathlib import Path

import pytest
from hypothesis import settings

from tillgate.session import build_session

JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-Xmn400m",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=256m",
)

# Disable Hypothesis deadlines, since load from the JVM makes per-example timings unreliable.
settings.register_profile("beside_spark", deadline=None)
settings.load_profile("beside_spark")


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillgate-tests",
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # The tests run thousands of tiny jobs, which gain nothing from large memory pages or
            # from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.buffer.pageSize": "1m",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose accidental shifts of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture
def data_dir(tmp_path):
    """Return a fresh directory path for input tables written by the test."""
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
