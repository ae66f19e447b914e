"""Spark session fixtures that exercise the large-corpus plans with only a few small documents."""

import pytest

from wardlight import limits as general
from wardlight.llm import limits

_TINY_LIMITS = {
    general.BLOCK_ROWS: 8,
    general.BROADCAST_BYTES: 0,
    limits.BLOCK_BYTES: 3_000,
    limits.SHARD_ENTRIES: 4_000,
    limits.FAN_OUT: 5,
    limits.BUCKET_BYTES: 60_000,
    limits.TASK_EDGES: 100,
    limits.VECTOR_BYTES: 8_000,
    limits.BENCHMARK_BYTES: 300,
}


@pytest.fixture(scope="session")
def piecemeal_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    for limit, value in _TINY_LIMITS.items():
        session.conf.set(limit.setting, value)
    return session


@pytest.fixture(params=["spark", "piecemeal_spark"])
def any_spark(request):
    """Run a test once with the default limits, and once with tiny limits and broadcast joins disabled."""
    return request.getfixturevalue(request.param)
