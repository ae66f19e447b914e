"""Test splits and folds for exact sizes, reproducibility and agreement with sequential reference implementations."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, run_sql
from tests.expected import assert_quotas_met, greedy_folds
from tests.made_up import column, series
from wardlight.operators import splits
from wardlight.queries import splits as queries
from wardlight.sources.tables import read_hours


def test_quotas_use_largest_remainder_method():
    assert splits.allocate_train_quotas({"a": 5, "b": 3, "c": 2}) == {
        "a": 4,
        "b": 2,
        "c": 1,
    }
    assert splits.allocate_train_quotas({"b": 1, "a": 1}) == {"a": 1, "b": 0}


@settings(derandomize=True, database=None, deadline=None)
@given(st.dictionaries(st.integers(0, 7), st.integers(1, 10**13)))
def test_quotas_sum_to_train_size_and_are_proportional(sizes):
    quotas = splits.allocate_train_quotas(sizes)
    total = sum(sizes.values())
    assert sum(quotas.values()) == 7 * total // 10
    assert all(
        abs(quotas[name] * total - size * (7 * total // 10)) < total
        for name, size in sizes.items()
    )


def test_strict_split_rejects_single_member_stratum(spark):
    with pytest.raises(ValueError, match="single member"):
        splits.split_rows(series(spark, sepsislabel=[0, 0, 1]), strict=True)


def test_patient_split_meets_quotas(spark, awkward_dir):
    rows = queries.split_patients(spark, awkward_dir).collect()
    assert (
        len(rows)
        == run_sql(awkward_dir, "SELECT DISTINCT paciente FROM icu_hours").num_rows
    )
    assert_quotas_met(rows, "stratum")


def test_row_split_is_persisted_and_reused(spark, awkward_dir, tiny_dir, tmp_path):
    first_split = queries.split_rows(spark, awkward_dir, tmp_path).toArrow()
    assert (
        first_split.num_rows
        == run_sql(awkward_dir, "FROM icu_hours WHERE sepsislabel IN (0, 1)").num_rows
    )
    assert_quotas_met(first_split.to_pylist(), "sepsislabel")
    assert_same_rows(queries.split_rows(spark, tiny_dir, tmp_path), first_split)


def test_hash_split_is_stable_across_snapshots(spark, small_dir):
    rows = queries.split_patients_by_hash(spark, small_dir).collect()
    before, after = (
        {r.paciente: r.side for r in rows if r.snapshot_name == name}
        for name in ("before", "after")
    )
    assert before.items() < after.items()
    assert abs(Counter(after.values())["test"] - 0.3 * len(after)) < 2 * math.sqrt(
        len(after)
    )


def test_extend_manifest_preserves_saved_assignments(spark, awkward_dir):
    extended_df = queries.extend_manifest(spark, awkward_dir)
    saved_splits_sql = """
        SELECT row_id, min(side) FILTER (side IN ('train', 'test')) AS saved_side
        FROM icu_hours LEFT JOIN saved_splits USING (row_id) WHERE sepsislabel IN (0, 1) GROUP BY row_id
    """
    assert_same_rows(
        extended_df.select("row_id", "saved_side"),
        run_sql(awkward_dir, saved_splits_sql),
    )
    assert extended_df.where("side != saved_side").isEmpty()
    assert_quotas_met(extended_df.where("saved_side IS NULL").collect(), "sepsislabel")
    rerun_df = splits.extend_manifest(read_hours(spark, awkward_dir), extended_df)
    assert_same_rows(
        rerun_df.select("row_id", "side"), extended_df.select("row_id", "side")
    )


def test_invalid_manifest_entries_are_reported_with_reason(spark):
    entries = [(1, "train"), (1, "Train"), (2, None), (9, "test")]
    manifest_df = spark.createDataFrame(entries, "row_id bigint, side string")
    invalid_df = splits.unusable_entries(series(spark, hr=[1, 2]), manifest_df)
    assert column(invalid_df, "reason") == ["unknown_side", "unknown_side", "row_gone"]


def test_group_kfold_excludes_holdout_patients(spark, awkward_dir):
    sizes = run_sql(
        awkward_dir,
        "SELECT paciente, count(*) FROM icu_hours ANTI JOIN holdout_patients USING (paciente) GROUP BY 1",
    )
    expected = greedy_folds(dict(zip(*sizes.to_pydict().values())))
    assert {
        row.paciente: row.fold_no
        for row in queries.group_kfold(spark, awkward_dir).collect()
    } == expected


def test_repeated_folds_are_balanced_and_independent(spark, tiny_dir):
    pdf = queries.repeated_stratified_kfold(spark, tiny_dir).toPandas()
    for _, repeat in pdf.groupby("repeat_no"):
        for subset in (
            repeat,
            repeat[repeat.sepsislabel == 0],
            repeat[repeat.sepsislabel == 1],
        ):
            sizes = subset.fold_no.value_counts()
            assert sorted(sizes.index) == [0, 1, 2] and sizes.max() - sizes.min() <= 1
    by_repeat = pdf.pivot(index="row_id", columns="repeat_no", values="fold_no")
    assert 0.25 < (by_repeat[0] == by_repeat[1]).mean() < 0.42


def test_class_weights(spark):
    weighted_df = splits.with_class_weights(
        series(spark, sepsislabel=[0] * 8 + [1, 1, None])
    )
    assert column(weighted_df, "sample_weight") == [1] * 8 + [4, 4]
    assert column(
        splits.with_class_weights(series(spark, sepsislabel=[0, 0])), "sample_weight"
    ) == [1, 1]
