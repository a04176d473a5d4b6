"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from feltlake import build_session
from feltlake.plans.ordered import MAX_GROUP_ROWS
from feltlake.plans.pairs import MAX_TILE_MEMBERS
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, write_tables

# Force small datasets through the large-group code paths, in a time zone that observes DST.
STRESS_CONF = {
    MAX_GROUP_ROWS: "6",
    MAX_TILE_MEMBERS: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, spark):
    """Yield the sample directory (default config) or the edge-case directory (stress config)."""
    with settings(spark, STRESS_CONF if request.param == "odd" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "out [1] 100%")
