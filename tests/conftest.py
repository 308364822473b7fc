"""Shared fixtures for the Spark session and test datasets."""

import os
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logflow import get_session
from logflow.operators.ordering import MIN_BLOCK_ROWS_SETTING
from logflow.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.work import measure_work

CONFIG_TABLES = ("destinations", "partition_outages", "pattern_lines", "match_rules")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Query plan tests read scan and shuffle metrics from the event log.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.eventLog.excludedPatterns": "SparkListenerJobStart,SparkListenerStageSubmitted,SparkListenerTaskStart",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Split even tiny keys into blocks, as happens to large keys in production data.
        MIN_BLOCK_ROWS_SETTING: "1",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def idle_dir(tmp_path_factory, small_dir) -> str:
    """Create a dataset in which only the config tables contain rows."""
    data_dir = tmp_path_factory.mktemp("idle")
    for table in SCHEMAS:
        source_path = f"{small_dir}/{table}.parquet"
        if table in CONFIG_TABLES:
            shutil.copy(source_path, data_dir)
        else:
            pq.write_table(
                pq.read_schema(source_path).empty_table(), data_dir / f"{table}.parquet"
            )
    return str(data_dir)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def work_of(spark):
    """Return a function that runs a query to completion and reports its scan and shuffle metrics."""
    return partial(measure_work, spark)
