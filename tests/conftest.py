from __future__ import annotations

import os

import pytest

from junctura.operators.skew import MAX_BROADCAST_SETTING, MIN_BYTES_SETTING
from junctura.operators.social.hubs import HUB_LINKS_SETTING
from junctura.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # This zone has a DST gap on 2025-03-09, which exposes any use of the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("junctura-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the generated tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def generated_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths: disable broadcasts and trigger salting and hub handling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_BYTES_SETTING: "0",
        MAX_BROADCAST_SETTING: "-1",
        HUB_LINKS_SETTING: "4",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def as_if_wide(spark):
    """Use 24 shuffle partitions without AQE coalescing so tests can check row distribution."""
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield
