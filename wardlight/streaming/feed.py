"""Shared streaming utilities for writing streams to tables and resuming after a restart."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.arrow import Batches
from wardlight.sources.store import KeyedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and to ``read`` the output so far.

    The checkpoint is stored in ``folder``, alongside the tables. After a restart, Spark replays the interrupted
    micro-batch with the same tag, so ``store_batch`` must be idempotent.
    """

    stream: DataFrame
    folder: str
    store_batch: Callable[[DataFrame, str], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the query. ``trigger_options`` are passed to Spark and default to a one-minute interval."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.store_batch(
                    batch_df, f"batch-{batch_id}"
                )
            )
            .trigger(**(trigger_options or {"processingTime": "1 minute"}))
        )
        with _use_rocksdb_state_store(self.stream.sparkSession):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def materialize_aggregate(
    aggregate_df: DataFrame, key: Sequence[str], output_dir: str
) -> StreamJob:
    """Materialize a streaming aggregation as a table. Each micro-batch upserts only the groups that changed."""
    table = KeyedTable(
        aggregate_df.sparkSession,
        f"{output_dir}/table",
        key,
        schema=aggregate_df.schema.toNullable().toDDL(),
    )

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        if table.holds(tag):
            # The rows are already committed, but the batch must still run for Spark to save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, tag)

    return StreamJob(aggregate_df, output_dir, upsert_batch, table.read, "update")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Spark shuffles all duplicates of a row to the single task that holds its state, so each Arrow batch
    is deduplicated before the shuffle.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured.

    These jobs accept arbitrarily late data, so their state never expires and would outgrow the JVM heap.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
