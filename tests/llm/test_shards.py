"""Tests for corpus-wide counts computed with a multi-hop shuffle, against an in-memory count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from wardlight.llm.limits import FAN_OUT, SHARD_ENTRIES
from wardlight.llm.repeated_passages import contest
from wardlight.llm.shards import Shards, unpack_totals
from wardlight.llm.words import mix64
from wardlight.runtime import ship_package


@pytest.mark.parametrize(("count", "hops"), [(1_000, 1), (100_000, 2), (10_000_000, 3)])
def test_fan_out_per_block_stays_bounded_as_shard_count_grows(spark, count, hops):
    shards = Shards.holding(spark, count * SHARD_ENTRIES.default, key_bits=32)
    keys = np.sort(shards.keys(mix64(np.arange(300_000, dtype=np.uint64))))
    assert (shards.count, len(shards.spans)) == (count, hops)
    assert (
        len(shards.messages(keys, np.ones(len(keys), np.int64), block=0))
        <= FAN_OUT.default
    )
    assert all(
        span <= FAN_OUT.default * next_span
        for span, next_span in zip(shards.spans, shards.spans[1:])
    )


def test_three_hop_shuffle_returns_global_totals_to_every_block(spark):
    shards = Shards(count=7, key_bits=40, spans=(4, 2, 1))
    rng = np.random.default_rng(0)
    blocks = [
        np.sort(shards.keys(mix64(rng.zipf(1.3, 3 * block_id).astype(np.uint64))))
        for block_id in range(30)
    ]
    messages = [
        shards.messages(keys, np.full(len(keys), 2**31), block_id)
        for block_id, keys in enumerate(blocks)
    ]

    def sum_by_key(keys, counts):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return np.bincount(inverse, counts).astype(np.int64)[inverse], [
            len(unique_keys)
        ]

    ship_package(spark)
    responses = shards.answers(
        spark.createDataFrame(pa.Table.from_batches(messages)), sum_by_key
    ).toArrow()
    expected = Counter(np.concatenate(blocks).tolist())
    assert pc.sum(pc.list_flatten(responses["tally"])).as_py() == len(expected)
    for block_id, keys in enumerate(blocks):
        assert list(unpack_totals(responses.filter(pc.field("block") == block_id))) == [
            expected[key] << 31 for key in keys
        ]


def test_salted_aggregation_spreads_hot_passage_key(spark):
    columns = (
        "7L AS high",
        "7L AS low",
        "id + 10 AS doc_id",
        "0L AS text_hash",
        "0L AS stretch",
        "false AS beaten",
    )
    partial_df = contest(spark.range(5_000).selectExpr(*columns), heats=50)
    assert (
        partial_df.groupBy("high", "low").count().selectExpr("max(count)").first()[0]
        == 50
    )
    assert [
        row.doc_id
        for row in contest(partial_df, heats=1).filter("NOT beaten").collect()
    ] == [10]
