"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_feeds
from tests.comparison import KEY_SECRET
from tests.feeds import add_to_feeds
from txnlake import settings
from txnlake.session import CHECKPOINT_DIR, create_session
from txnlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    options = {
        CHECKPOINT_DIR: str(tmp_dir / "shared"),
        settings.KEY_SECRET: KEY_SECRET,
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset with daylight saving time exposes code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("local[*, 2]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session with thresholds low enough that small feeds exercise the large-data code paths."""
    session = spark.newSession()
    session.conf.set(settings.MAX_BROADCAST_BYTES.key, 0)
    session.conf.set(settings.MAX_GROUP_ROWS.key, 20)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return add_to_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return add_to_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
