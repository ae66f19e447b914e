"""File-based tables with atomic, crash-safe writes.

Each write is a regular Spark write to a new numbered subdirectory, a *commit*, which becomes visible only once
Spark has written its ``_SUCCESS`` marker. Readers therefore never see partial results, a table can be overwritten
from its own contents, and writes with a ``tag`` are idempotent.
Small append commits are compacted in tiers, so a table with n appends is read from about log n directories.
Tables assume a single writer at a time. Only commits written by the current application are ever deleted.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wardlight.limits import (
    COMMITS_PER_COMPACTION,
    COMPACTION_BYTES,
    MERGES_PER_REWRITE,
)
from wardlight.runtime import run_concurrently, checkpoint_dataframe
from wardlight.sources import files
from wardlight.sources.tags import TagSet, parse_tag

COMMIT = "commit"
_COMMIT_FOLDER = re.compile(
    rf".*/{COMMIT}=(\d+)_(whole|added|from\d+)_([\w-]*)_[0-9a-f]+"
)
_TAGS_FILE = "_tags"
_UNSAFE_IN_FOLDER_NAME = "[^A-Za-z0-9]+"

# Self-describing formats, whose files embed their schema and can therefore be rewritten losslessly.
_TYPED_FORMATS = ("parquet", "orc")

# Commits written by this run across all Table instances, keyed by their unique directory names.
_own_commits: dict[str, files.OwnedDirectory] = {}

Write = TypeVar("Write")


def to_dir_name(name: str) -> str:
    """Convert a string to a readable directory name. A hash suffix keeps names distinct even if case is ignored."""
    slug = re.sub(_UNSAFE_IN_FOLDER_NAME, "-", name)[:40]
    return f"{slug}-h{hashlib.sha256(name.encode()).hexdigest()[:24]}"


def to_dir_name_sql(column: str) -> str:
    """Return the SQL equivalent of :func:`to_dir_name` for a string column. Nulls map to a dedicated directory."""
    slug_sql = f"left(regexp_replace({column}, '{_UNSAFE_IN_FOLDER_NAME}', '-'), 40)"
    return (
        f"coalesce(concat({slug_sql}, '-h', left(sha2({column}, 256), 24)), 'unnamed')"
    )


class Commit(NamedTuple):
    """A directory covering versions ``first`` through ``number``. It is a full snapshot if ``first`` is 0."""

    path: str
    first: int
    number: int
    tag: str

    def tier(self, fan_in: int) -> int:
        """Return the compaction tier: the base-``fan_in`` logarithm of the number of writes covered, rounded down."""
        num_writes = self.number - self.first + 1
        return next(
            tier for tier in range(num_writes) if num_writes < fan_in ** (tier + 1)
        )


def split_into_generations(writes: Sequence[Write]) -> list[list[Write]]:
    """Split writes (oldest first) before each full snapshot (``whole``). The last generation is the current one."""
    starts = [
        0,
        *(index for index, write in enumerate(writes) if index and write.whole),
    ]
    return [
        list(writes[start:end])
        for start, end in zip(starts, [*starts[1:], len(writes)])
    ]


def delete_owned_commit(commit_path: str, subdir: str | None = None) -> None:
    """Delete a commit, or only its ``subdir``, if the commit was written by this run."""
    name = commit_path.rpartition("/")[2]
    if name in _own_commits:
        (_own_commits[name] if subdir else _own_commits.pop(name)).remove(subdir)


def anti_join_on_key(
    stored_df: DataFrame, newer_df: DataFrame, key: Sequence[str], *conditions: str
) -> DataFrame:
    """Return the rows of ``stored_df`` with no match in ``newer_df`` on ``key`` (null-safe) and ``conditions``."""
    join_condition = expr(
        " AND ".join(
            [*(f"stored.{name} <=> newer.{name}" for name in key), *conditions]
        )
    )
    return stored_df.alias("stored").join(
        newer_df.alias("newer"), join_condition, "left_anti"
    )


def get_latest_rows(rows: DataFrame, added: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key does not appear in a later commit in ``added``."""
    latest_commits_df = added.groupBy(*key).agg(F.max(COMMIT).alias(COMMIT))
    return anti_join_on_key(
        rows, latest_commits_df, key, f"stored.{COMMIT} < newer.{COMMIT}"
    )


class Table:
    """A directory-backed table in any Spark file format that supports overwrite and append.

    Reading before the first write returns an empty DataFrame if ``schema`` is declared, and raises otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._partition_by = tuple(partition_by)
        self._schema = schema
        self._format = file_format

    def commits(self) -> list[Commit]:
        """Return the table's active commits, oldest first."""
        return list(self._current(self._listed()))[::-1]

    def version(self) -> int:
        """Return the version of the latest completed write, or 0 if there is none."""
        return next((commit.number for commit in self._current(self._listed())), 0)

    def superseded(self, spared: int = 0) -> list[str]:
        """Return the paths of superseded commits, excluding the ``spared`` most recently replaced generations."""
        all_commits = self._listed()
        retained = list(self._current(all_commits))
        if not retained:
            return []
        for _ in range(spared):
            retained += self._current(
                all_commits[all_commits.index(retained[-1]) + 1 :]
            )
        # Skip entries listed before the latest completed commit, as they may be writes still in progress.
        return sorted(
            commit.path
            for commit in set(all_commits[all_commits.index(retained[0]) :])
            - set(retained)
        )

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self.version() > 0

    def holds(self, tag: str) -> bool:
        """Return whether the table contains a write with this tag."""
        return bool(tag) and tag in self._latest()[1]

    def folders(self, commits: Sequence[Commit]) -> list[str]:
        """Return the data directories of the given commits."""
        return [commit.path for commit in commits]

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._load(self.commits()).drop(COMMIT)

    def replace(self, df: DataFrame, tag: str = "", *, spared: int = 0) -> None:
        """Overwrite the table's data and schema with ``df``.

        This run's earlier commits are deleted, except the last ``spared`` generations, which active readers may still
        need. Commits from previous runs are never read again; :meth:`superseded` lists them for their owner to expire.
        """
        self._write(df, self.version() + 1, "whole", tag, TagSet())
        self._clear_away(spared)

    def append(self, df: DataFrame, tag: str = "", *, compact: bool = True) -> None:
        """Append ``df`` without modifying existing rows, skipping the write if ``tag`` was already committed.

        The latest commit records all previous tags, so older commits are not opened regardless of history length.
        """
        version, tags = self._latest()
        if tag not in tags:
            self._write(df, version + 1, "added", tag, tags)
        if compact:
            self.compact()

    def compact(self) -> None:
        """Compact the latest commits into one with few files, repeating while a tier has enough small commits.

        The source directories are retained until the next compaction, so existing DataFrames stay valid until then.
        """
        if commits_to_compact := self._due():
            self._clear_away()
        while commits_to_compact:
            df = self._as_written(commits_to_compact).hint(
                "rebalance", *self._partition_by
            )
            self._write(
                df,
                commits_to_compact[0].number,
                f"from{commits_to_compact[-1].first}",
                "",
                self._latest()[1],
            )
            commits_to_compact = self._due()

    def read_or_compute(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first populating it from ``compute`` if no write has completed."""
        if not self.exists():
            self.replace(compute())
        return self.read()

    def _listed(self) -> list[Commit]:
        """Parse all commits, complete or not, from directory names: newest first, compactions before their inputs."""
        commits = []
        for match in filter(
            None, map(_COMMIT_FOLDER.fullmatch, files.list_paths(self.spark, self.path))
        ):
            version, kind, tag = match.groups()
            first_version = {"whole": "0", "added": version}.get(
                kind, kind.removeprefix("from")
            )
            commits.append(Commit(match[0], int(first_version), int(version), tag))
        return sorted(commits, key=lambda commit: (-commit.number, commit.first))

    def _current(self, commits: Sequence[Commit]) -> Iterator[Commit]:
        """Yield completed commits that are not superseded, newest first. Success markers are checked lazily."""
        min_covered_version = None
        for commit in commits:
            if (
                min_covered_version is None or commit.number < min_covered_version
            ) and files.exists(self.spark, f"{commit.path}/_SUCCESS"):
                min_covered_version = commit.first
                yield commit

    def _latest(self) -> tuple[int, TagSet]:
        """Return the current version and all committed tags, read from the latest commit's name and tags file."""
        visited, tags = [], TagSet()
        for commit in self._current(self._listed()):
            visited.append(commit)
            if files.exists(self.spark, f"{commit.path}/{_TAGS_FILE}"):
                tags = TagSet(
                    files.read_bytes(self.spark, f"{commit.path}/{_TAGS_FILE}")
                )
                break
        for commit in visited:
            tags.add(commit.tag)
        return visited[0].number if visited else 0, tags

    def _due(self) -> list[Commit]:
        """Return the latest commits if they are due for compaction, or an empty list otherwise."""
        fan_in = max(2, COMMITS_PER_COMPACTION.of(self.spark))
        all_commits = self._listed()
        if self._format not in _TYPED_FORMATS or len(all_commits) < fan_in:
            return []
        candidates = []
        for commit in islice(self._current(all_commits), fan_in):
            if not commit.first or (
                candidates and commit.tier(fan_in) > candidates[0].tier(fan_in)
            ):
                return []
            candidates.append(commit)
        sizes = (files.get_dir_size(self.spark, commit.path) for commit in candidates)
        return (
            candidates
            if len(candidates) == fan_in
            and sum(sizes) <= COMPACTION_BYTES.of(self.spark)
            else []
        )

    def _as_written(self, commits: Sequence[Commit]) -> DataFrame:
        """Read ``commits`` with the merged schema of all their files, keeping partition values as strings."""
        non_empty_dirs = (
            path
            for path in self.folders(commits)
            if files.glob_paths(self.spark, path, "[!_.]*")
        )
        paths = list(map(files.escape_glob, non_empty_dirs))
        reader = self.spark.read.format(self._format)
        if not paths:
            return (
                self.spark.range(0)
                .toDF("_none")
                .withColumns(dict.fromkeys(self._partition_by, lit("")))
            )
        schema = reader.load(paths, mergeSchema=True, recursiveFileLookup=True).schema
        for name in (COMMIT, *self._partition_by):
            schema.add(name, "string")
        return reader.load(
            paths, schema=schema, basePath=self.path, recursiveFileLookup=False
        ).drop(COMMIT)

    def _clear_away(self, spared: int = 0) -> None:
        for path in self.superseded(spared):
            delete_owned_commit(path)

    def _write(
        self, df: DataFrame, number: int, kind: str, tag: str, previous_tags: TagSet
    ) -> None:
        parse_tag(tag)
        name = f"{COMMIT}={number:010d}_{kind}_{tag}_{uuid.uuid4().hex[:12]}"
        _own_commits[name] = commit_dir = files.OwnedDirectory(
            self.spark, f"{self.path}/{name}"
        )
        if kind != "whole":
            files.write_bytes(
                self.spark, f"{commit_dir.path}/{_TAGS_FILE}", bytes(previous_tags)
            )
        writer = df.write.format(self._format).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self._partition_by).mode("append").save(commit_dir.path)

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.format(self._format)
        if self._schema:
            reader = reader.schema(f"{self._schema}, {COMMIT} string")
        if commits:
            reader = reader.option("basePath", self.path)
        elif not self._schema:
            raise FileNotFoundError(f"no finished write in {self.path}")
        return reader.load(list(map(files.escape_glob, self.folders(commits))))


def replace_tables(
    spark: SparkSession, folder: str, frames: Mapping[str, DataFrame]
) -> None:
    """Concurrently overwrite one :class:`Table` under ``folder`` for each named DataFrame in ``frames``."""
    run_concurrently(
        spark,
        [
            partial(Table(spark, f"{folder}/{name}").replace, df)
            for name, df in frames.items()
        ],
    )


class KeyedTable(Table):
    """A merge-on-read table in which upserted rows replace all existing rows with the same key.

    A merge writes only the new rows, and reads filter out the rows they supersede. The table is
    periodically rewritten in full to keep reads cheap. A DataFrame read before a rewrite stays valid
    until the following rewrite.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], **options):
        super().__init__(spark, path, **options)
        self._key = tuple(key)

    def read(self) -> DataFrame:
        """Return the most recently merged rows for each key."""
        commits = self.commits()
        df = self._load(commits)
        if len(commits) > 1:
            df = get_latest_rows(df, self._load(commits[1:]), self._key)
        return df.drop(COMMIT)

    def merge(self, df: DataFrame, tag: str = "") -> None:
        """Upsert ``df`` by key. Retrying the most recently committed ``tag`` is a no-op."""
        if len(self.commits()) <= MERGES_PER_REWRITE.of(self.spark):
            self.append(df, tag, compact=False)
        elif not self.holds(tag):
            updates_df = checkpoint_dataframe(df)
            self.replace(
                anti_join_on_key(self.read(), updates_df, self._key).unionByName(
                    updates_df
                ),
                tag,
                spared=1,
            )
