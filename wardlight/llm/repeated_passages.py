"""Substring deduplication: remove passages that already occur in an earlier document.

1. Each block of the corpus builds a sparse sketch of its word window counts, as short keys with counts.
2. The sketches are merged into one count-min sketch (Cormode and Muthukrishnan, 2005). It is sharded by key and
   scales with the corpus, so it never saturates and no single machine holds all of it. It never underestimates.
3. A second pass computes 128-bit fingerprints of windows with an estimated count of two or more, and groups them exactly.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardlight.functions.arrow import Batches
from wardlight.llm.blocks import Block, count_words, word_blocks
from wardlight.llm.frames import (
    Workspace,
    join_lookup,
    aliased_columns,
    chunked_arrow_udf,
    row_keys,
    unused_name,
)
from wardlight.llm.shards import MESSAGE_SCHEMA, Shards, unpack_totals
from wardlight.llm.words import (
    TokenizedTexts,
    combine_hashes,
    window_hashes,
    window_starts,
)

_KEY_BITS = 32
_SKETCH_DEPTH = 4
_SKETCH_COUNTERS_PER_KEY = 4
_NULL_ID_SENTINEL = np.iinfo(np.int64).max

_CANDIDATE_SCHEMA = "high long, low long, doc_id long, text_hash long, stretch long, starts long, beaten boolean"
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove each word covered by a window of ``width`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the original input. Every
    row is returned with its other columns, the deduplicated ``text``, and ``n_words`` and ``n_removed``, which replace
    columns of those names. A word is removed with its trailing whitespace; all other characters are preserved.

    Null, empty and short texts are unchanged. Repeats within a document are kept, as are passages shared only by
    rows with the same ``doc_id``, such as duplicate rows. A null ``doc_id`` is treated as the largest.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    join_keys = row_keys() | {
        "doc_id": coalesce(row_keys()["doc_id"], lit(_NULL_ID_SENTINEL))
    }
    with Workspace(spark, "repeated-passages") as work:
        blocks = work.table(word_blocks(docs, aliased_columns(join_keys), lower=False))
        shards = Shards.holding(spark, count_words(blocks), _KEY_BITS)
        estimates = work.table(estimate_window_counts(blocks, shards, width))
        duplicates = work.result(
            _find_duplicate_windows(
                _find_candidate_windows(blocks, estimates, shards, width), shards
            )
        )

    temp_col = unused_name(docs, "repeats")
    joined = join_lookup(
        docs, duplicates, join_keys, temp_col, spread_by=spark_partition_id()
    )
    remove_windows_udf = chunked_arrow_udf(
        spark, partial(_remove_windows, width=width), _REMOVAL_RESULT_TYPE
    )
    deduplicated = joined.withColumn(
        temp_col, remove_windows_udf("text", col(temp_col)["windows"])
    )
    return deduplicated.withColumns(
        {field.name: col(temp_col)[field.name] for field in _REMOVAL_RESULT_TYPE}
    ).drop(temp_col)


def count_min_estimates(
    keys: np.ndarray,
    counts: np.ndarray,
    counters_per_key: float = _SKETCH_COUNTERS_PER_KEY,
) -> np.ndarray:
    """Add ``counts`` to a count-min sketch and return each key's estimate, an upper bound on its true total."""
    width_bits = max(1, int(len(keys) * counters_per_key - 1).bit_length())
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for row in range(_SKETCH_DEPTH):
        buckets = (combine_hashes(keys, row) >> (64 - width_bits)).view(np.int64)
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def estimate_window_counts(blocks: DataFrame, shards: Shards, width: int) -> DataFrame:
    """Return the merged sketch's count estimate for each window key in each block, capped at two."""

    def sketch_blocks(batches: Batches) -> Batches:
        for block in Block.each(batches):
            word_hashes = block.vocabulary().hashes()[block.words()]
            hashes = window_hashes(word_hashes, width)[
                window_starts(block.bounds(), width)
            ]
            keys, counts = np.unique(shards.keys(hashes), return_counts=True)
            yield shards.messages(keys, np.minimum(counts, 2), block.number)

    def merge_sketches(
        keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        return (
            np.minimum(
                count_min_estimates(keys, np.minimum(counts, 2).astype(np.uint32)), 2
            ),
            [],
        )

    return shards.answers(
        blocks.drop("docs").mapInArrow(sketch_blocks, MESSAGE_SCHEMA), merge_sketches
    ).drop("tally")


def _find_candidate_windows(
    blocks: DataFrame, estimates: DataFrame, shards: Shards, width: int
) -> DataFrame:
    """Return the fingerprint, document and start position of each window estimated to be a duplicate.

    ``starts`` is a bitmask of start positions within the document's 64-word segment ``stretch``. A block emits a
    fingerprint only for its own earliest document, so even a passage in a third of the corpus yields one row per
    block. Its other occurrences are already flagged as duplicates (``beaten``) and are merged into shared rows.
    """

    def find_block_candidates(
        block_rows: pa.Table, block_estimates: pa.Table
    ) -> pa.Table:
        block = Block(block_rows)
        bounds = block.bounds()
        vocabulary = block.vocabulary()
        words = block.words()
        positions = window_starts(bounds, width)
        high, low = (
            window_hashes(vocabulary.hashes(seed)[words], width) for seed in range(2)
        )
        _, key_indices = np.unique(shards.keys(high[positions]), return_inverse=True)
        positions = positions[unpack_totals(block_estimates)[key_indices] >= 2]

        doc_indices = np.searchsorted(bounds, positions, side="right") - 1
        segment, bit = np.divmod(positions - bounds[doc_indices], 64)
        windows = pa.table(
            {
                "high": high[positions].view(np.int64),
                "low": low[positions].view(np.int64),
                "doc_id": block.carried("doc_id").take(doc_indices),
                "text_hash": block.carried("text_hash").take(doc_indices),
                "stretch": segment,
                "starts": 1 << bit,
            }
        ).to_pandas()
        windows = windows.drop_duplicates(["doc_id", "text_hash", "stretch", "starts"])
        windows = windows.assign(
            beaten=windows.doc_id
            > windows.groupby(["high", "low"]).doc_id.transform("min")
        )
        windows.loc[windows.beaten, ["high", "low"]] = windows.loc[
            windows.beaten, ["doc_id", "stretch"]
        ].to_numpy()
        merged = windows.groupby(
            list(windows.columns.drop("starts")), as_index=False, sort=False
        ).starts.sum()
        return pa.Table.from_pandas(merged, preserve_index=False)

    return (
        shards.grouped(blocks, "block")
        .cogroup(shards.grouped(estimates, "block"))
        .applyInArrow(find_block_candidates, _CANDIDATE_SCHEMA)
    )


def contest(claims: DataFrame, heats: int) -> DataFrame:
    """Salt each window's candidates into ``heats`` buckets and flag all but each bucket's earliest document as duplicates.

    A flagged candidate's fingerprint is overwritten, so it is no longer grouped with that window's other candidates.
    """
    salt = [pmod(xxhash64("doc_id", "text_hash"), lit(heats))] if heats > 1 else []
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low", *salt))
    flagged = claims.withColumn("beaten", col("beaten") | (col("doc_id") > min_doc_id))
    return flagged.withColumns(
        {
            "high": expr("if(beaten, doc_id, high)"),
            "low": expr("if(beaten, stretch, low)"),
        }
    )


def _find_duplicate_windows(claims: DataFrame, shards: Shards) -> DataFrame:
    """Return the start positions of each document's windows that also occur in an earlier document.

    To avoid skew, a large corpus uses several rounds with progressively fewer salt buckets, so a passage that occurs
    in every block is spread over many tasks.
    """
    duplicates = reduce(contest, shards.spans, claims).where("beaten")
    segments = duplicates.groupBy("doc_id", "text_hash", "stretch").agg(
        bit_or("starts").alias("starts")
    )
    return segments.groupBy("doc_id", "text_hash").agg(
        collect_list(struct("stretch", "starts")).alias("windows")
    )


def _merge_overlapping_windows(
    windows: pa.StructArray, width: int
) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent windows into ``(start, end)`` word ranges, with an exclusive end."""
    bits = np.unpackbits(
        windows.field("starts").to_numpy().view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    segment, bit = np.nonzero(bits)
    starts = np.sort(windows.field("stretch").to_numpy()[segment] * 64 + bit)
    gaps = np.flatnonzero(np.diff(starts) > width)
    return zip(
        starts[np.append(0, gaps + 1)].tolist(),
        (starts[np.append(gaps, -1)] + width).tolist(),
    )


def _remove_windows(texts: pa.Array, windows: pa.Array, width: int) -> pa.Array:
    words = TokenizedTexts.split(texts)
    deduplicated = texts.cast(pa.binary()).to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(windows.is_valid()):
        offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]],
            words.origins[row + 1] - 1,
        )
        parts, cursor = [], words.origins[row]
        for start, end in _merge_overlapping_windows(windows[row].values, width):
            parts.append(words.data[cursor : offsets[start]])
            cursor = offsets[end]
            removed_counts[row] += end - start
        deduplicated[row] = b"".join([*parts, words.data[cursor : offsets[-1]]])
    return pa.StructArray.from_arrays(
        [pa.array(deduplicated, pa.string()), words.counts, removed_counts],
        fields=list(_REMOVAL_RESULT_TYPE),
    )
