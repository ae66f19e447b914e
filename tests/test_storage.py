"""Test persisted tables, CSV files and the jobs that write them."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from tests.made_up import column, series, to_frame
from wardlight.limits import MERGES_PER_REWRITE
from wardlight.plans.imputations import (
    FILLED_COLUMNS,
    open_imputation_store,
    load_or_compute_collections,
    load_or_compute_imputation,
)
from wardlight.schema import OBSERVATION_TYPES
from wardlight.sources import store
from wardlight.sources.buckets import BucketedTable
from wardlight.sources.store import KeyedTable, Table, to_dir_name, to_dir_name_sql
from wardlight.sources.tables import data_version, read_table


def _fail_on_recompute():
    raise AssertionError("a stored result was computed again")


def _ids(table):
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_replace_overwrites_and_append_keeps_duplicates(spark, tmp_path, file_format):
    table = Table(spark, tmp_path / "my table", file_format=file_format)
    table.replace(spark.range(3).selectExpr("id", "'x' AS old"))
    table.replace(table.read().filter("id > 0").select("id"))
    table.append(spark.range(2))
    assert table.read().columns == ["id"]
    assert _ids(table) == [0, 1, 1, 2]
    assert len(list((tmp_path / "my table").iterdir())) == 2


def test_replace_from_another_instance_removes_old_data(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(5).selectExpr("id", "'x' AS old"))
    Table(spark, tmp_path).replace(spark.range(3))
    raw_df = spark.read.option("mergeSchema", True).parquet(str(tmp_path))
    assert raw_df.count() == 3 and "old" not in raw_df.columns


def test_replace_retains_commits_from_other_runs_as_superseded(
    spark, tmp_path, monkeypatch
):
    Table(spark, tmp_path).replace(spark.range(3))
    paths_before, (old_commit,) = (
        set(tmp_path.rglob("*")),
        Table(spark, tmp_path).commits(),
    )
    monkeypatch.setattr(store, "_own_commits", {})
    Table(spark, tmp_path).replace(spark.range(1))
    assert paths_before < set(tmp_path.rglob("*"))
    assert _ids(Table(spark, tmp_path)) == [0] and Table(
        spark, tmp_path
    ).superseded() == [old_commit.path]


def test_compaction_keeps_recent_snapshots_readable_and_deletes_older_commits(
    splitting_spark, tmp_path
):
    keyed_table = KeyedTable(splitting_spark, tmp_path / "plain", ["id"])
    for table in (
        keyed_table,
        BucketedTable(splitting_spark, tmp_path / "bucketed", ["id"], "0"),
    ):
        snapshots = []
        for step in range(6):
            table.merge(splitting_spark.range(step, step + 1))
            snapshots.append(table.read())
            assert [df.count() for df in snapshots[-3:]] == list(range(1, step + 2))[
                -3:
            ]
    assert [
        len(list(tmp_path.glob(f"{name}/commit=*")))
        for name in ("plain", "bucketed/buckets")
    ] == [4, 4]


def test_merge_reads_and_compacts_only_affected_buckets(splitting_spark, tmp_path):
    table = BucketedTable(splitting_spark, tmp_path / "my table", ["id"], "id DIV 10")
    table.merge(splitting_spark.range(50).selectExpr("id", "0 AS step"))
    for step in (1, 2, 3):
        table.merge(
            splitting_spark.range(20, 20 + step).selectExpr("id", f"{step} AS step")
        )
    assert dict(table.read().collect()) == dict.fromkeys(range(50), 0) | {
        20: 3,
        21: 3,
        22: 3,
    }
    assert [
        path.name for path in tmp_path.glob("*/buckets/commit=000000000[2-9]*/bucket=*")
    ] == ["bucket=2"] * 3
    assert len(table.read([2]).inputFiles()) == 2 and table.read([]).count() == 0


def test_persisted_result_is_reused_across_applications(tmp_path):
    script = """
import sys
from wardlight.runtime import build_session, lasting_folder
from wardlight.sources.store import Table
spark = build_session(settings={"spark.master": "local[1]"})
spark.sparkContext.setCheckpointDir(sys.argv[1])
print(Table(spark, lasting_folder(spark, "job")).read_or_compute(lambda: spark.range(int(sys.argv[2]))).count())
"""
    env_without_defaults = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}
    for row_count in ("3", "99"):
        command = [sys.executable, "-c", script, str(tmp_path), row_count]
        result = subprocess.run(
            command,
            env=env_without_defaults,
            cwd=Path(__file__).parents[1],
            capture_output=True,
        )
        assert result.stdout.split()[-1:] == [b"3"], result.stderr
    assert (tmp_path / "wardlight/jobs/job").is_dir()


def test_result_without_success_marker_is_recomputed(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(5))
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert Table(spark, tmp_path).read_or_compute(lambda: spark.range(2)).count() == 2
    assert Table(spark, tmp_path).read_or_compute(_fail_on_recompute).count() == 2


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('made to fail'), id) AS id"
            )
        )
    assert _ids(table) == [0, 1]


def test_merge_replaces_all_rows_per_key_across_compactions_and_retries(
    spark, tmp_path
):
    spark = spark.newSession()
    spark.conf.set(MERGES_PER_REWRITE.setting, 2)
    table = KeyedTable(spark, tmp_path, ["key"])
    expected = {}
    for step, keys in enumerate([[1, 1, 2, None], [1], [None, 3], [2, 2], [3], []]):
        rows = [{"key": key, "step": step} for key in keys]
        for _ in range(2):
            table.merge(
                to_frame(spark, rows, {"key": "int", "step": "int"}), f"step-{step}"
            )
        expected |= {key: (step, keys.count(key)) for key in keys}
        actual = table.read().groupBy("key", "step").count().collect()
        assert {key: (step, count) for key, step, count in actual} == expected and len(
            actual
        ) == len(expected)
    assert len(table.commits()) == 3


def test_dir_names_match_in_python_and_sql(spark):
    names = ["a", "A", "a ", "", "a/b=%", "búsqueda 😀", "x" * 500, "007"]
    sql_df = to_frame(
        spark, [{"name": name} for name in names], {"name": "string"}
    ).selectExpr(to_dir_name_sql("name"))
    assert [row[0] for row in sql_df.collect()] == [to_dir_name(name) for name in names]
    assert len({to_dir_name(name).lower() for name in names}) == len(names)


def test_collection_is_computed_only_once(spark, tmp_path):
    imputation_store = open_imputation_store(spark, tmp_path)
    hours_df = series(spark, hr=[1, 2]).select(*FILLED_COLUMNS)
    computed_df = load_or_compute_collections(
        imputation_store, ["mine", "unknown"], {"mine": lambda: hours_df}
    )
    assert column(computed_df, "from_store") == [False, False]
    assert column(
        load_or_compute_collections(
            imputation_store, ["mine"], {"mine": _fail_on_recompute}
        ),
        "from_store",
    ) == [True, True]
    assert "Mine" not in imputation_store


def test_stored_imputation_is_reused_only_for_same_version_and_settings(
    spark, tmp_path
):
    def impute_heart_rates(heart_rate, version, fill_value=None):
        return column(
            load_or_compute_imputation(
                series(spark, hr=[heart_rate, None]),
                "custom-mean",
                tmp_path,
                version,
                fill_value,
            ),
            "hr",
        )

    assert (
        impute_heart_rates(70, "monday") == impute_heart_rates(99, "monday") == [70, 0]
    )
    assert impute_heart_rates(99, "tuesday") == [99, 0]
    assert impute_heart_rates(99, "tuesday", 5) == [99, 5]


def test_data_version_changes_only_when_files_change(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/t.parquet")
    initial_version = data_version(spark, tmp_path, "t")
    assert data_version(spark, tmp_path, "t") == initial_version
    spark.range(2).write.parquet(f"{tmp_path}/t.parquet", mode="append")
    assert data_version(spark, tmp_path, "t") != initial_version


def _write_csv(path, **overrides):
    """Write a synthetic CSV with two data rows; ``overrides`` sets column values, and None omits a column."""
    row = {
        name: text
        for name, text in (dict.fromkeys(OBSERVATION_TYPES, "1") | overrides).items()
        if text is not None
    }
    path.write_text("\n".join([",".join(row).upper(), *[",".join(row.values())] * 2]))
    return path
