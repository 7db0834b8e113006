"""Shared fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridestitch import runtime
from tests.builders import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a non-UTC SparkSession with a DST transition within the sample data's time range.

    Results must not depend on the session time zone.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Helsinki")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    if request.param == "odd":
        return odd_data
    return str(request.getfixturevalue("samples") / "sf0.01")


@pytest.fixture
def tasks_needed(spark, data_dir, monkeypatch) -> int:
    """Lower the bytes per task so `ride_events` needs more tasks than cores; return the count."""
    num_tasks = spark.sparkContext.defaultParallelism + 9
    file_size = Path(data_dir, "ride_events.parquet").stat().st_size
    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", file_size / (num_tasks - 0.5))
    return num_tasks
