"""Test physical plan properties and job recovery after cache loss."""

import numpy as np
import pytest
from wardlight.operators.passes import CachedBlocks, to_blocks
from wardlight.queries import cohort, evaluation, fills, profiles, splits
from wardlight.sources.tables import read_table


def _explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cohort.bedside_scores, 0),
        (splits.repeated_stratified_kfold, 0),
        (cohort.patient_strata, 1),
        (fills.interpolate_linear, 1),
        (fills.carry_labs, 1),
        (fills.day_mean, 1),
        (fills.knn_uniform, 1),
    ],
)
def test_plan_has_expected_shuffle_count(spark, tiny_dir, capsys, query, shuffles):
    assert (
        _explain_plan(query(spark, tiny_dir), capsys).count(") Exchange\n") == shuffles
    )


@pytest.mark.parametrize(
    "query",
    [fills.carry_labs, profiles.gap_lengths, evaluation.roc_curve, splits.group_kfold],
)
def test_split_plans_run_in_jvm_and_use_equi_joins(
    splitting_spark, awkward_dir, capsys, query
):
    plan = _explain_plan(query(splitting_spark, awkward_dir), capsys)
    assert not [
        node
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
        if node in plan
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir, capsys):
    plan = _explain_plan(evaluation.roc_curve(spark, tiny_dir), capsys)
    assert "ReadSchema: struct<run_id:bigint,true_label:int,score:double>" in plan
    assert "In(true_label, [0,1])" in plan


def test_cached_blocks_recover_from_cache_eviction(spark):
    id_blocks = to_blocks(
        spark.range(0, 1000, 1, 4), lambda table: table["id"].to_numpy()
    )
    with CachedBlocks(id_blocks) as cached_blocks:
        for iteration in range(1, 14):
            cached_blocks.update(lambda block: block + 1)
            assert cached_blocks.total(np.sum, np.add) == 499_500 + 1000 * iteration
            if iteration % 4 == 0:
                for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                    rdd.unpersist(True)
        assert b"ReliableCheckpointRDD" in cached_blocks.blocks.toDebugString()
