"""A store of named collections that can be loaded, appended to, read and dropped independently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from wardlight.sources import files
from wardlight.sources.store import (
    COMMIT,
    Commit,
    Table,
    to_dir_name,
    to_dir_name_sql,
    delete_owned_commit,
)

_FOLDER = "collection"
_NAME = "_collection_name"
_DROPPED = "_dropped"


class _SharedTable(Table):
    """The backing table for all collections, with each commit partitioned by collection.

    A drop writes a tombstone with the latest commit number, hiding the collection's partitions through that commit.
    """

    def folders(
        self, commits: Sequence[Commit], collection_glob: str = "*"
    ) -> list[str]:
        """Return the partition directories in ``commits`` for one or all collections, excluding dropped ones."""
        tombstones = (
            path.rpartition("/")[2]
            for path in files.list_paths(self.spark, f"{self.path}/{_DROPPED}")
        )
        drop_versions = {
            dir_name: int(version)
            for dir_name, version in (tombstone.split(".") for tombstone in tombstones)
        }
        return [
            path
            for commit in commits
            for path in files.glob_paths(
                self.spark, commit.path, f"{_FOLDER}={collection_glob}"
            )
            if commit.number > drop_versions.get(path.rpartition("=")[2], 0)
        ]


class CollectionStore:
    """Named collections of rows that share a schema. Names are arbitrary strings and are matched exactly.

    If ``schema`` is omitted, it is taken from the first write, so a store can be opened from its ``path``
    alone. A collection exists only while it has rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark, self._declared = spark, schema
        self._rows = _SharedTable(spark, path, partition_by=[_FOLDER])
        self._columns = Table(spark, f"{path}/_columns")

    def load(self, df: DataFrame, name_column: str) -> None:
        """Append each row to the collection named in its ``name_column``, in a single pass."""
        self._add(
            df.withColumnRenamed(name_column, _NAME), expr(to_dir_name_sql(_NAME))
        )

    def append(self, name: str, df: DataFrame, tag: str = "") -> None:
        """Append rows to one collection, skipping the write if ``tag`` was already committed to the store."""
        self._add(df.withColumn(_NAME, lit(name)), lit(to_dir_name(name)), tag)

    def __contains__(self, name: str) -> bool:
        return bool(self._rows.folders(self._rows.commits(), to_dir_name(name)))

    def read(self, name: str) -> DataFrame:
        """Read a collection, listing and scanning only its own files. An unknown name returns an empty DataFrame."""
        return self._read(to_dir_name(name)).drop(_NAME)

    def read_all(self, name_column: str) -> DataFrame:
        """Read all collections, with each row's collection name in ``name_column``."""
        return self._read("*").withColumnRenamed(_NAME, name_column)

    def drop(self, name: str) -> list[str]:
        """Drop a collection, if it exists, without affecting the others. Reusing the name starts an empty collection.

        Partitions written by the current application are deleted. Those written by other applications are never read
        again, and their paths are returned for the storage owner to delete.
        """
        dir_name = to_dir_name(name)
        table_path = self._rows.path
        if name in self:
            files.write_bytes(
                self._spark,
                f"{table_path}/{_DROPPED}/{dir_name}.{self._rows.version():010d}",
                b"",
            )
        partition_glob = f"{COMMIT}=*/{_FOLDER}={dir_name}"
        for partition_path in files.glob_paths(self._spark, table_path, partition_glob):
            delete_owned_commit(*partition_path.rsplit("/", 1))
        return files.glob_paths(self._spark, table_path, partition_glob)

    def _add(self, df: DataFrame, partition_col: Column, tag: str = "") -> None:
        if not self._columns.exists():
            self._columns.replace(df.drop(_NAME).limit(0))
        self._rows.append(df.withColumn(_FOLDER, partition_col), tag)

    def _read(self, collection_glob: str) -> DataFrame:
        schema = (
            StructType.fromDDL(self._declared)
            if self._declared
            else self._columns.read().schema
        )
        paths = self._rows.folders(self._rows.commits(), collection_glob)
        return self._spark.read.schema(schema.add(_NAME, "string")).parquet(
            *map(files.escape_glob, paths)
        )
