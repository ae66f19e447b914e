"""A bucketed keyed table whose merge cost scales with the affected buckets rather than the table size."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from wardlight.limits import MERGES_PER_REWRITE
from wardlight.operators.joins import null_safe_join
from wardlight.runtime import (
    checkpoint_dataframe,
    create_small_dataframe,
    estimate_num_partitions,
)
from wardlight.sources import files
from wardlight.sources.store import (
    COMMIT,
    Table,
    split_into_generations,
    get_latest_rows,
    delete_owned_commit,
    anti_join_on_key,
)

_PART_DIR_PATTERN = re.compile(r"(.*)/(bucket=(\d+))/whole=(true|false)")
_BUCKET_RANGE_TYPES = {
    "bucket": "int",
    "_bucket_rows": "bigint",
    "_rows_before": "bigint",
}


class _BucketPart(NamedTuple):
    """The data one commit wrote to one bucket. A ``whole`` part is a full snapshot that supersedes earlier parts."""

    commit: str
    folder: str
    whole: bool


class BucketedTable:
    """Like :class:`~wardlight.sources.store.KeyedTable`, but each bucket is read and rewritten independently.

    ``bucket`` is a SQL expression mapping the key to a bounded integer range. It must never change for a given table.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], bucket: str):
        self._spark = spark
        self._key = tuple(key)
        self._bucket = expr(f"int({bucket})")
        self._columns = Table(spark, f"{path}/columns")
        self._rows = Table(spark, f"{path}/buckets", partition_by=["bucket", "whole"])

    def version(self) -> int:
        """Return the number of completed merges."""
        return self._rows.version()

    def buckets_of(self, keys_df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the given keys."""
        return [
            bucket_id
            for (bucket_id,) in keys_df.select(self._bucket).distinct().collect()
        ]

    def read(self, bucket_ids: Iterable[int] | None = None) -> DataFrame:
        """Return the most recently merged rows for each key in the given buckets (all buckets by default)."""
        current_generations = [
            split_into_generations(parts)[-1]
            for parts in self._parts(bucket_ids).values()
        ]
        df = self._load([part for parts in current_generations for part in parts])
        if delta_parts := [part for parts in current_generations for part in parts[1:]]:
            df = get_latest_rows(df, self._load(delta_parts), self._key)
        return df.drop(COMMIT, "bucket", "whole")

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df`` in a single commit, also compacting any affected buckets that are due for it."""
        if not self.version():
            self._columns.replace(df.limit(0))
        else:
            df = checkpoint_dataframe(df)
        row_counts = self._sizes(df)
        max_merges = MERGES_PER_REWRITE.of(self._spark)
        existing_parts = self._parts(row_counts) if self.version() else {}
        if buckets_to_compact := [
            bucket_id
            for bucket_id, parts in existing_parts.items()
            if len(split_into_generations(parts)[-1]) > max_merges
        ]:
            df = anti_join_on_key(
                self.read(buckets_to_compact), df, self._key
            ).unionByName(df)
            row_counts = self._sizes(df)
        bucketed_df = df.withColumns(
            {"bucket": self._bucket, "whole": self._bucket.isin(buckets_to_compact)}
        )
        self._rows.append(self._dealt(bucketed_df, row_counts), compact=False)
        for parts in self._parts(buckets_to_compact).values():
            for part in (
                part
                for generation in split_into_generations(parts)[:-2]
                for part in generation
            ):
                is_last_bucket = (
                    len(files.glob_paths(self._spark, part.commit, "bucket=*")) == 1
                )
                delete_owned_commit(
                    part.commit, None if is_last_bucket else part.folder
                )

    def _sizes(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per bucket."""
        return dict(df.groupBy(self._bucket).count().collect())

    def _dealt(self, bucketed_df: DataFrame, row_counts: dict[int, int]) -> DataFrame:
        """Repartition into evenly sized ranges of rows grouped by bucket, since the write sorts within each task."""
        total_rows = sum(row_counts.values())
        num_partitions = estimate_num_partitions(
            self._spark, total_rows * len(bucketed_df.columns)
        )
        if not num_partitions:
            return bucketed_df.hint("rebalance", "bucket")
        bucket_ranges = [
            dict(zip(_BUCKET_RANGE_TYPES, values))
            for values in zip(
                row_counts,
                row_counts.values(),
                accumulate(row_counts.values(), initial=0),
            )
        ]
        joined_df = null_safe_join(
            bucketed_df,
            broadcast(
                create_small_dataframe(self._spark, bucket_ranges, _BUCKET_RANGE_TYPES)
            ),
            ["bucket"],
            "left",
        )
        row_offset_sql = (
            f"_rows_before + pmod(xxhash64({', '.join(self._key)}), _bucket_rows)"
        )
        partition_id = expr(
            f"int(({row_offset_sql}) * {num_partitions} DIV {total_rows})"
        )
        return joined_df.repartitionById(num_partitions, partition_id).drop(
            "_bucket_rows", "_rows_before"
        )

    def _parts(self, bucket_ids: Iterable[int] | None) -> dict[int, list[_BucketPart]]:
        """Return the committed parts of each requested bucket, oldest first, omitting buckets that have none."""
        committed_paths = {commit.path for commit in self._rows.commits()}
        parts = defaultdict(list)
        bucket_glob = (
            "*" if bucket_ids is None else f"{{{','.join(map(str, bucket_ids))}}}"
        )
        for path in files.glob_paths(
            self._spark, self._rows.path, f"{COMMIT}=*/bucket={bucket_glob}/whole=*"
        ):
            commit_path, bucket_dir, bucket_id, snapshot_flag = (
                _PART_DIR_PATTERN.fullmatch(path).groups()
            )
            if commit_path in committed_paths:
                parts[int(bucket_id)].append(
                    _BucketPart(commit_path, bucket_dir, snapshot_flag == "true")
                )
        return parts

    def _load(self, parts: Sequence[_BucketPart]) -> DataFrame:
        schema = (
            self._columns.read()
            .schema.add(COMMIT, "string")
            .add("bucket", "integer")
            .add("whole", "boolean")
        )
        reader = self._spark.read.schema(schema).options(
            **{"basePath": self._rows.path} if parts else {}
        )
        return reader.parquet(
            *(files.escape_glob(f"{part.commit}/{part.folder}") for part in parts)
        )
