"""DataFrame helpers shared by the corpus operators: intermediate tables, lookup joins and Arrow UDFs over text."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Self
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from wardlight.llm.words import slices_by_size
from wardlight.operators.joins import attach
from wardlight.runtime import create_scratch_dir, get_shared_dir, ship_package
from wardlight.sources.files import OwnedDirectory

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_lock = threading.Lock()

# Rows may be megabytes long, so row groups are small and their size is checked after every row.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Writes may be concurrent, so the last to exit restores the setting."""
    with _lock:
        saved_values = _saved_settings.setdefault(spark, [])
        saved_values.append(spark.conf.get(_RELEASE_SHUFFLES))
        spark.conf.set(_RELEASE_SHUFFLES, True)
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_RELEASE_SHUFFLES, saved_values.pop())


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, cleaning up its shuffle files since they will not be read again."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.options(**_TABLE_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Workspace:
    """Intermediate tables in the cluster's shared directory, which truncate lineage and survive executor loss."""

    def __init__(self, spark: SparkSession, purpose: str):
        ship_package(spark)
        self._spark, self._purpose = spark, purpose
        self._folder = OwnedDirectory(
            spark,
            f"{get_shared_dir(spark)}/wardlight/scratch/{purpose}-{uuid.uuid4().hex}",
        )

    def table(self, frame: DataFrame) -> DataFrame:
        """Materialise ``frame`` as a table that is deleted when the ``with`` block exits."""
        return _write_and_read(frame, f"{self._folder.path}/{uuid.uuid4().hex}")

    def result(self, frame: DataFrame) -> DataFrame:
        """Materialise ``frame`` as a table kept for the application's lifetime, so returned plans can read it."""
        return _write_and_read(
            frame, f"{create_scratch_dir(self._spark, self._purpose)}/table"
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


def unused_name(frame: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    name: str,
    spread_by: Column,
) -> DataFrame:
    """Add the struct column ``name`` with the single row of ``lookup`` that matches the join ``keys``, or null.

    The join is null-safe. The lookup table is broadcast if its measured size is small enough; otherwise skewed keys
    are salted by ``spread_by``. The columns of ``rows`` are packed into a struct to avoid name collisions.
    """
    keyed = rows.select(
        struct("*").alias("row"),
        spread_by.alias("spread"),
        *(c.alias(k) for k, c in keys.items()),
    )
    joined = attach(
        keyed,
        lookup.select(*keys, struct("*").alias("found")),
        list(keys),
        spread_by=["spread"],
    )
    return joined.select("row.*", col("found").alias(name))


def row_keys() -> dict[str, Column]:
    """Return keys that identify a document even if its ``doc_id`` is null or reused. Duplicate rows share keys."""
    return {"doc_id": col("doc_id").cast("long"), "text_hash": xxhash64("text")}


def aliased_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, frames)


def chunked_arrow_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], kind: pa.DataType
) -> Callable[..., Column]:
    """Wrap ``compute`` in an Arrow UDF that calls it on chunks of about a megabyte, measured by the first argument.

    The UDF is marked non-deterministic only to keep the optimizer from evaluating it once per use of its result.
    """
    ship_package(spark)

    def compute_in_chunks(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for columns in (
            batch if isinstance(batch, tuple) else (batch,) for batch in batches
        ):
            for chunk in slices_by_size(columns[0]):
                yield compute(*(column[chunk] for column in columns)).cast(kind)

    return arrow_udf(compute_in_chunks, from_arrow_type(kind)).asNondeterministic()
