"""Shared pytest fixtures."""

import os

import pytest

from paysieve.session import build_session
from tests import crowded_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Use a zone with daylight saving time to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "Europe/Berlin",
    # Tests inspect the event log to check which data was scanned and which operators ran.
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxMetadataStringLength": "400",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folders = {"spark.eventLog.dir": "events", "spark.sql.warehouse.dir": "warehouse"}
    path_settings = {
        name: tmp_path_factory.mktemp(folder).as_uri()
        for name, folder in folders.items()
    }
    session = build_session("local[*]", TEST_SETTINGS | path_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def crowded_data(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("crowded")
    crowded_tables.write_tables(folder, seed=0)
    return str(folder)


@pytest.fixture
def setting(spark):
    """Override session configs for the duration of a test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(setting):
    """Disable automatic broadcast joins so that small inputs exercise the large-data code paths."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
