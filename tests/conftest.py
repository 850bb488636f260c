"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from rosterflow.operators import components
from rosterflow.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from rosterflow.session import build_session
from tests.support import Topic, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rosterflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test inputs are too small to justify the overhead of the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Tests run the same plans repeatedly, so cache the generated code to avoid recompiling it.
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "TEST_DATA_DIR is unset: name the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def topic(spark, tmp_path) -> Topic:
    return Topic(spark, tmp_path / "topic")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the large-input code paths, with a non-UTC session time zone."""
    overrides = {
        BROADCAST_BYTES_SETTING: "0",
        HOT_KEY_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    monkeypatch.setattr(components, "MOST_EDGES_IN_A_TASK", 20)
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once on the default code paths and once on the large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
