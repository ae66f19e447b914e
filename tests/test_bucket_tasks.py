"""Tests that merges into a bucketed table scale by adding tasks while task size stays bounded."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from wardlight import limits
from wardlight.sources.buckets import BucketedTable


@pytest.mark.parametrize("bucket", ["if(id < 5000, 0, id % 3)", "id DIV 200"])
def test_rows_per_write_task_are_bounded_regardless_of_compression(
    spark, tmp_path, bucket
):
    session = spark.newSession()
    session.conf.set(limits.WINDOW_CELLS.setting, 2_000)
    table = BucketedTable(session, str(tmp_path), ["id"], bucket)
    df = session.range(6_000).selectExpr("id", "1 AS reading")
    table.merge(df)
    rows_per_task = Counter()
    for path in (tmp_path / "buckets").rglob("part-*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert rows_per_task.total() == 6_000 and max(rows_per_task.values()) < 600
    assert sorted(table.read().collect()) == [(n, 1) for n in range(6_000)]
