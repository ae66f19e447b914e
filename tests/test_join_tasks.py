"""Tests that patient lookup joins scale by adding tasks while task size stays bounded."""

import pytest

from tests.compare import assert_same_rows
from wardlight import limits
from wardlight.operators.joins import attach, null_safe_join


@pytest.fixture
def shuffling(spark):
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_BYTES.setting, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_with_explicit_task_count_matches_null_safe_join(shuffling, how):
    shuffling.conf.set(limits.BLOCK_ROWS.setting, 50)
    df = shuffling.range(600).selectExpr(
        "id AS row_id", "if(id % 3 = 0, NULL, id DIV 10) AS key"
    )
    lookup_df = df.filter("key IS NULL OR key > 9").groupBy("key").count()
    joined_df = attach(df, lookup_df, ["key"], how, tasks=11)
    assert joined_df.rdd.getNumPartitions() == 11
    assert_same_rows(joined_df, null_safe_join(df, lookup_df, ["key"], how))
