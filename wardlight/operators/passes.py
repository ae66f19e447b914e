"""Iterative aggregation over cached data for model training.

Training makes hundreds of short passes in which each task reduces its rows to a few sums. Query planning
and row conversion would cost more than the pass itself, so the rows are converted to NumPy blocks
once and cached as a partitioned RDD.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable
from functools import cache, partial
from typing import Any, Self, TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.arrow import Batches, coalesce_batches
from wardlight.limits import TRAINING_ROWS
from wardlight.runtime import get_shared_dir, ship_package

T = TypeVar("T")

_BLOCK_ROWS = 30_000
_MAX_PARTITION_ROWS = 4_000_000
_UPDATES_PER_CHECKPOINT = 10
_MERGE_FAN_IN = 32


def choose_num_partitions(df: DataFrame, num_rows: int, num_models: int = 1) -> int:
    """Choose a partition count for training: up to one per core, or more if partitions would be too large.

    Fitting several models at once takes more compute and memory per row, but also produces more sums to merge.
    """
    spark = df.sparkSession
    workload = num_rows * math.sqrt(num_models)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(workload / TRAINING_ROWS.of(spark)),
    )
    return max(1, parallelism, math.ceil(workload / _MAX_PARTITION_ROWS))


def to_blocks(
    df: DataFrame, convert: Callable[[pa.Table], Any], batch_size: int = _BLOCK_ROWS
) -> RDD:
    """Build an RDD of blocks by applying ``convert`` to each batch of about ``batch_size`` rows of ``df``."""
    ship_package(df.sparkSession)
    get_shared_dir(df.sparkSession)

    def serialize_blocks(batches: Batches) -> Batches:
        for table in coalesce_batches(batches, batch_size):
            yield pa.record_batch({"block": [pickle.dumps(convert(table))]})

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def to_partitioned_blocks(
    df: DataFrame,
    split: Callable[[pa.Table], Iterable[tuple[int, Any]]],
    num_partitions: int,
    batch_size: int = _BLOCK_ROWS,
) -> RDD:
    """Split each batch of about ``batch_size`` rows into blocks and send each to the partition ``split`` assigns it.

    Only the blocks are shuffled, and nothing is sorted. A row's partition must depend on that row alone, or a
    task retry could send it to a different partition.
    """
    ship_package(df.sparkSession)
    get_shared_dir(df.sparkSession)

    def serialize_blocks(batches: Batches) -> Batches:
        for table in coalesce_batches(batches, batch_size):
            partition_ids, blocks = zip(*split(table))
            yield pa.record_batch(
                {
                    "home": pa.array(partition_ids, pa.int32()),
                    "piece": list(map(pickle.dumps, blocks)),
                }
            )

    partitioned_df = df.mapInArrow(
        serialize_blocks, "home int, piece binary"
    ).repartitionById(num_partitions, "home")
    return partitioned_df.rdd.map(lambda row: pickle.loads(row.piece))


def from_blocks(spark: SparkSession, batches: RDD, schema: str) -> DataFrame:
    """Convert an RDD of Arrow batches to a DataFrame."""

    def deserialize_blocks(serialized: Batches) -> Batches:
        return (
            pickle.loads(block.as_buffer())
            for blocks in serialized
            for block in blocks["block"]
        )

    blocks = spark.createDataFrame(
        batches.map(lambda batch: (pickle.dumps(batch),)), "block binary"
    )
    return blocks.mapInArrow(deserialize_blocks, schema)


@cache
def _freeze_loaded_modules() -> None:
    """Exclude this worker's existing objects from cyclic garbage collection. Reference counting still frees them.

    Workers run GC after every task, and traversing NumPy, pandas and Arrow objects takes longer than a short pass.
    """
    gc.collect()
    gc.freeze()


def _summarize_block(condense: Callable[[Any], T], block: Any) -> T:
    _freeze_loaded_modules()
    return condense(block)


class CachedBlocks:
    """Context manager that keeps an RDD of blocks cached until exit.

    Updates are checkpointed periodically to truncate the lineage needed to recompute a lost partition.
    """

    def __init__(self, blocks: RDD):
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
        self._merge_levels = max(
            1, math.ceil(math.log(max(1, blocks.getNumPartitions()), _MERGE_FAN_IN))
        )
        self._updates = 0

    @property
    def blocks(self) -> RDD:
        """The current RDD of blocks."""
        return self._cached[-1]

    def update(self, transform: Callable[[Any], Any]) -> None:
        """Apply ``transform`` to each block lazily, during the next pass."""
        self.replace(self.blocks.map(transform))

    def replace(self, blocks: RDD) -> None:
        """Replace the current RDD with ``blocks``, which is derived from it."""
        self._release(keep=1)
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()

    def total(self, condense: Callable[[Any], T], merge: Callable[[T, T], T]) -> T:
        """Run one pass: aggregate each block with ``condense``, then tree-reduce the results with ``merge``."""
        return self.blocks.map(partial(_summarize_block, condense)).treeReduce(
            merge, self._merge_levels
        )

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release(keep=0)
