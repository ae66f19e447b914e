"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from tests import made_up
from wardlight import limits
from wardlight.runtime import build_session

# Low enough that a few hundred rows trigger the plans intended for very large groups and lookup tables.
_TINY_LIMITS = {
    limits.BLOCK_ROWS: 8,
    limits.BROADCAST_BYTES: 0,
    limits.SEARCH_ROWS: 25,
    limits.TRAINING_ROWS: 100,
    limits.LEVELS_PER_STAGE: 23,
    limits.COMMITS_PER_COMPACTION: 2,
    limits.MERGES_PER_REWRITE: 1,
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": os.environ.get("TEST_MASTER", "local[*]"),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.log.level": "ERROR",
    }
    return build_session("wardlight tests", settings)


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that forces every operator to use its split plan."""
    session = spark.newSession()
    for limit, value in _TINY_LIMITS.items():
        session.conf.set(limit.setting, value)
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    """Run a test once with the simple plans and once with the split plans."""
    return request.getfixturevalue(request.param)


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_edge_case_tables(data_dir)
    return str(data_dir)
