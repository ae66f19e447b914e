"""Compute corpus-wide counts for the keys in each block of a corpus.

The counts grow with the corpus, so they cannot be broadcast, and one row per word would shuffle many times the input
size. Instead, each block sends one packed message to each key range, or *shard*. A shard aggregates its messages and
responds with a total for every entry. If the number of shards exceeds the fan-out limit, blocks send to intermediate
*relays*, each of which merges messages from several blocks for a range of shards and forwards them. This bounds the
number of messages per sender, and a frequent word or passage takes only one entry per message.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr

from wardlight.llm.blocks import pack, unpack
from wardlight.llm.limits import FAN_OUT, SHARD_ENTRIES
from wardlight.llm.words import counts_to_offsets, sorted_unique

MESSAGE_SCHEMA = "block long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard long, totals binary, tally array<long>"

# Above this limit, each task processes several shards sequentially.
_MAX_PARTITIONS = 100_000

# Maps a shard's keys and counts to the total for each entry's key, plus any shard-level statistics.
AggregateFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, Sequence[int]]]


@dataclass(frozen=True)
class Shards:
    """Range partitioning of 64-bit hashes into ``count`` equal shards, with ``key_bits`` key bits within each shard.

    ``spans`` holds the number of shards covered by one message at each hop. The last span is always 1.
    """

    count: int
    key_bits: int
    spans: tuple[int, ...]

    @classmethod
    def holding(cls, spark: SparkSession, num_entries: int, key_bits: int) -> Self:
        """Create enough shards to use every core and fit each shard in a task, with as few hops as possible."""
        num_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_entries / SHARD_ENTRIES.of(spark)),
        )
        num_hops = max(1, math.ceil(math.log(num_shards, max(2, FAN_OUT.of(spark)))))
        fan_out = math.ceil(num_shards ** (1 / num_hops))
        return cls(
            num_shards,
            key_bits,
            tuple(fan_out**hops_left for hops_left in reversed(range(num_hops))),
        )

    @property
    def _bits(self) -> int:
        return min(63, self.key_bits + (self.count - 1).bit_length())

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the leading bits of ``hashes``. Keys widen with the shard count to keep the collision rate stable."""
        return hashes >> (64 - self._bits)

    def messages(
        self, keys: np.ndarray, counts: np.ndarray, block: int
    ) -> pa.RecordBatch:
        """Pack a block's ascending ``keys`` and their ``counts`` into one row per first-hop destination."""
        destinations = (keys // -(-(1 << self._bits) // self.count)).view(
            np.int64
        ) // self.spans[0]
        starts = np.flatnonzero(np.diff(destinations, prepend=-1))
        parts = list(map(slice, starts, [*starts[1:], len(keys)]))
        columns = {
            "block": np.full(len(parts), block),
            "shard": destinations[starts],
            "keys": pa.array(
                [pack(np.diff(keys[part], prepend=np.uint64(0))) for part in parts],
                pa.binary(),
            ),
            "counts": pa.array([pack(counts[part]) for part in parts], pa.binary()),
        }
        return pa.record_batch(columns)

    def grouped(self, df: DataFrame, key: str) -> GroupedData:
        """Group by ``key`` with one partition per shard, so tasks stay small regardless of the session's setting."""
        return df.repartition(min(self.count, _MAX_PARTITIONS), key).groupBy(key)

    def answers(self, messages: DataFrame, aggregate_fn: AggregateFn) -> DataFrame:
        """Return one response row per message, with the ``totals`` for its entries.

        Summing the ``tally`` arrays over all rows gives the sum of the shard-level statistics.
        """
        span = self.spans[0]
        downstream = replace(self, spans=self.spans[1:])

        def aggregate_shard(received: pa.Table) -> pa.Table:
            batch = _MessageBatch(received)
            return batch.answers(*aggregate_fn(batch.keys, batch.counts))

        def merge_and_forward(received: pa.Table) -> pa.Table:
            batch = _MessageBatch(received)
            keys, key_indices = np.unique(batch.keys, return_inverse=True)
            counts = np.bincount(key_indices, batch.counts).astype(np.int64)
            return pa.table(
                downstream.messages(keys, counts, received["relay"][0].as_py())
            )

        def route_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            batch = _MessageBatch(received)
            stats = map(sum, zip(*responses["tally"].to_pylist()))
            return batch.answers(
                unpack_totals(responses)[
                    np.searchsorted(sorted_unique(batch.keys), batch.keys)
                ],
                list(stats),
            )

        if not downstream.spans:
            return self.grouped(messages, "shard").applyInArrow(
                aggregate_shard, _RESPONSE_SCHEMA
            )
        relay_id = expr(f"shard * {span} + pmod(xxhash64(block), {span})")
        relays = self.grouped(messages.withColumn("relay", relay_id), "relay")
        responses_df = downstream.answers(
            relays.applyInArrow(merge_and_forward, MESSAGE_SCHEMA), aggregate_fn
        )
        return relays.cogroup(self.grouped(responses_df, "block")).applyInArrow(
            route_responses, _RESPONSE_SCHEMA
        )


class _MessageBatch:
    """The messages received by one shard or relay, concatenated into flat ``keys`` and ``counts`` arrays."""

    def __init__(self, messages: pa.Table):
        keys = [np.cumsum(unpack(deltas.as_py())) for deltas in messages["keys"]]
        self._senders = messages.select(["block", "shard"])
        self._cuts = counts_to_offsets([len(part) for part in keys])[1:-1]
        self.keys = np.concatenate(keys)
        self.counts = np.concatenate(
            [unpack(counts.as_py()) for counts in messages["counts"]]
        ).view(np.int64)

    def answers(self, totals: np.ndarray, stats: Sequence[int]) -> pa.Table:
        """Split ``totals`` into one response per sender. Only the first carries ``stats``, to avoid double counting."""
        packed = pa.array(map(pack, np.split(totals, self._cuts)), pa.binary())
        stats_per_sender = pa.array(
            [stats, *[[0] * len(stats)] * len(self._cuts)], pa.list_(pa.int64())
        )
        return self._senders.append_column("totals", packed).append_column(
            "tally", stats_per_sender
        )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Unpack the totals from one block's responses, in the order of the keys it sent."""
    parts = [unpack(totals.as_py()) for totals in responses.sort_by("shard")["totals"]]
    return np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
