"""Tests for long append histories, compaction and dropping collections."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from wardlight.limits import COMMITS_PER_COMPACTION, COMPACTION_BYTES
from wardlight.sources import files, store
from wardlight.sources.named import CollectionStore
from wardlight.sources.store import Table
from wardlight.sources.tags import TagSet

_TAGS = st.builds(
    "{}{}".format,
    st.sampled_from(["", "a", "a0", "b-"]),
    st.integers(0, 12) | st.just(""),
)


def _ids(df):
    return sorted(row.id for row in df.collect())


def _ids_on_disk(root):
    return {
        row_id
        for path in root.rglob("*.parquet")
        for row_id in pq.ParquetFile(path).read()["id"].to_pylist()
    }


def _local_path(path):
    return Path(path.removeprefix("file:"))


def _write_locally(spark, path, content):
    _local_path(path).parent.mkdir()
    _local_path(path).write_bytes(content)


def _track_opened_commits(monkeypatch):
    """Return a set that records the commit directories accessed by subsequent file lookups."""
    opened_commits = set()
    original_locate = files._locate

    def locate_spy(spark, path):
        opened_commits.update(
            part for part in Path(path).parts if part.startswith("commit=")
        )
        return original_locate(spark, path)

    monkeypatch.setattr(files, "_locate", locate_spy)
    return opened_commits


@given(st.lists(_TAGS), st.lists(_TAGS))
def test_tag_set_membership_is_exact_for_any_insertion_order(added, queried):
    tags = TagSet()
    for tag in added:
        tags.add(tag)
    assert all(
        (tag in TagSet(bytes(tags))) == (tag in set(added) - {""})
        for tag in added + queried
    )


def test_append_after_many_batches_opens_few_commits_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path)
    original_save = DataFrameWriter.save
    single_row_df = spark.range(1)

    def fake_save(writer, path):
        """Write appends with PyArrow to avoid 1,000 single-row Spark jobs. Compactions still run in Spark."""
        if "_added_" not in path:
            return original_save(writer, path)
        pq.write_table(pa.table({"id": [batch_id]}), f"{path}/part.parquet")
        Path(path, "_SUCCESS").touch()

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", fake_save)
        patch.setattr(files, "exists", lambda _, path: _local_path(path).exists())
        patch.setattr(files, "write_bytes", _write_locally)
        for batch_id in range(1_000):
            table.append(single_row_df, f"batch-{batch_id}")
    opened_commits = _track_opened_commits(monkeypatch)
    for batch_id in (1_000, 1_000, 999, 500, 0):
        Table(spark, tmp_path).append(
            spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}"
        )
    assert len(opened_commits) <= 17 and len(list(tmp_path.iterdir())) <= 3 * 15 + 16
    assert len(table.commits()) == len(table.read().inputFiles()) == 3 + 14 + 9
    assert _ids(table.read()) == list(range(1_001))
    assert max(path.stat().st_size for path in tmp_path.glob("*/_tags")) < 40


def test_job_restarted_per_batch_reads_few_commits_and_deletes_none(
    splitting_spark, tmp_path, monkeypatch
):
    for batch_id in (*range(8), 3):
        monkeypatch.setattr(store, "_own_commits", {})
        Table(splitting_spark, tmp_path).append(
            splitting_spark.range(batch_id, batch_id + 1), f"batch-{batch_id}"
        )
    table = Table(splitting_spark, tmp_path)
    opened_commits = _track_opened_commits(monkeypatch)
    assert _ids(table.read()) == list(range(8)) and len(opened_commits) == 1
    assert len(table.superseded()) == len(list(tmp_path.iterdir())) - 1 == 8 + 4 + 2


def test_compaction_preserves_duplicates_added_columns_and_partition_values(
    splitting_spark, tmp_path
):
    table = Table(
        splitting_spark,
        tmp_path / "a b",
        partition_by=["code"],
        schema="id long, x double, code string",
    )
    df = splitting_spark.range(2).selectExpr("id", "if(id = 0, '007', NULL) AS code")
    for batch_df in (
        df.limit(0),
        df.limit(0),
        df,
        df.selectExpr("*", "-9999D AS x"),
        df,
        df,
    ):
        table.append(batch_df)
    assert len(table.commits()) == 2
    null_rows = [(0, None, "007"), (1, None, None)]
    sentinel_rows = [(0, -9999, "007"), (1, -9999, None)]
    assert Counter(map(tuple, table.read().collect())) == Counter(
        3 * null_rows + sentinel_rows
    )


def test_dataframe_survives_one_compaction_and_interrupted_compaction_loses_no_data(
    splitting_spark, tmp_path
):
    table = Table(splitting_spark, tmp_path)
    table.append(splitting_spark.range(2), "monday")
    snapshot_df = table.read()
    table.append(splitting_spark.range(2, 3), "tuesday")
    next(tmp_path.glob("*_from1_*/_SUCCESS")).unlink()
    assert (
        _ids(snapshot_df) == [0, 1]
        and _ids(table.read()) == [0, 1, 2]
        and table.superseded() == []
    )
    for tag in ("wednesday", "monday", "tuesday"):
        table.append(splitting_spark.range(3, 4), tag)
    assert _ids(table.read()) == [0, 1, 2, 3] and len(table.commits()) == 1
    table.replace(splitting_spark.range(9, 10))
    assert _ids_on_disk(tmp_path) == {9} and not table.holds("monday")


def test_later_appends_do_not_rewrite_or_open_large_commits(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(COMMITS_PER_COMPACTION.setting, 2)
    session.conf.set(COMPACTION_BYTES.setting, 100)
    table = Table(session, tmp_path)
    for batch_id in range(6):
        table.append(session.range(1), f"batch-{batch_id}")
    opened_commits = _track_opened_commits(monkeypatch)
    table.append(session.range(1), "batch-0")
    assert (
        len(opened_commits) == 2 and table.read().count() == len(table.commits()) == 6
    )


def _load_two_collections(spark, root):
    df = spark.range(6).selectExpr("id", "if(id < 3, 'a b', 'A b') AS name")
    CollectionStore(spark, root).load(df, "name")


def test_drop_deletes_collection_files_and_recreated_collection_starts_empty(
    either_spark, tmp_path
):
    _load_two_collections(either_spark, tmp_path)
    collections = CollectionStore(either_spark, tmp_path)
    collections.append("A b", either_spark.range(6, 7))
    other_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/collection=a-b-*/*")
    }
    assert [
        collections.drop(name) for name in ("A b", "A b", "a b ", "*", "../..")
    ] == [[]] * 5
    assert "A b" not in collections and _ids_on_disk(tmp_path) == {0, 1, 2}
    assert other_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in other_mtimes.items()
    )

    collections.append("A b", either_spark.range(7, 8))
    assert dict(collections.read_all("name").collect()) == {
        0: "a b",
        1: "a b",
        2: "a b",
        7: "A b",
    }
    assert collections.drop("a b") == collections.drop("A b") == []
    assert (
        collections.read_all("name").columns == ["id", "name"]
        and collections.read_all("name").isEmpty()
    )


def test_drop_soft_deletes_data_from_another_application_and_returns_its_paths(
    splitting_spark, tmp_path, monkeypatch
):
    _load_two_collections(splitting_spark, tmp_path)
    monkeypatch.setattr(store, "_own_commits", {})
    collections = CollectionStore(splitting_spark, tmp_path)
    (retained_path,) = collections.drop("A b")
    assert "A b" not in collections and _ids(
        splitting_spark.read.parquet(retained_path)
    ) == [3, 4, 5]
    collections.append("A b", splitting_spark.range(7, 8))
    assert _ids(collections.read("A b")) == [7] and _ids(
        collections.read_all("name")
    ) == [0, 1, 2, 7]
