"""Dictionary-encoded corpus blocks, for operators that need a corpus-wide count at every word (see ``shards``)."""

from collections.abc import Iterator
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, struct

from wardlight.functions.arrow import Batches
from wardlight.llm.limits import BLOCK_BYTES
from wardlight.llm.words import TokenizedTexts, counts_to_offsets, slices_by_size


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes are grouped by significance so that small values compress well."""
    byte_width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    byte_planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into unsigned 64-bit integers."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((byte_planes.shape[1], 8), np.uint8)
    value_bytes[:, : len(byte_planes)] = byte_planes.T
    return value_bytes.view("<u8").ravel()


def word_blocks(
    docs: DataFrame, passthrough_cols: list[Column], lower: bool
) -> DataFrame:
    """Encode ``docs.text`` as one row per block of a few megabytes, without a shuffle.

    ``docs`` holds the ``passthrough_cols`` of each document in the block, and ``lengths`` its word count.
    ``vocabulary`` holds the block's distinct words by descending frequency, and ``words`` the text as indices into it.

    The ``block`` ID is nondeterministic, so write the result before relying on it.
    """
    block_bytes = BLOCK_BYTES.of(docs.sparkSession)
    texts = docs.select("text", struct(*passthrough_cols).alias("doc"))

    def encode(batches: Batches) -> Batches:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slices_by_size(batch["text"], block_bytes)
        ):
            words = TokenizedTexts.split(rows["text"], lower=lower)
            codes, _ = pd.factorize(words.hashes())
            first_idx = np.flatnonzero(
                np.diff(np.maximum.accumulate(codes), prepend=-1)
            )
            entries = {
                "rarity": -np.bincount(codes),
                "word": words.spellings(first_idx),
                "number": codes[first_idx],
            }
            vocabulary = pa.table(entries).sort_by(
                [("rarity", "ascending"), ("word", "ascending")]
            )
            yield pa.record_batch(
                {
                    "docs": pa.ListArray.from_arrays([0, len(rows)], rows["doc"]),
                    "lengths": pa.ListArray.from_arrays([0, len(rows)], words.counts),
                    "n_words": [len(codes)],
                    "vocabulary": [
                        zstandard.compress(b" ".join(vocabulary["word"].to_numpy()), 1)
                    ],
                    "words": [pack(np.argsort(vocabulary["number"].to_numpy())[codes])],
                }
            )

    doc_type = texts.schema["doc"].dataType.simpleString()
    schema = f"docs array<{doc_type}>, lengths array<long>, n_words long, vocabulary binary, words binary"
    return texts.mapInArrow(encode, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def count_words(blocks: DataFrame) -> int:
    """Return the total word count across all blocks."""
    return blocks.agg(F.sum("n_words")).first()[0] or 0


class Block:
    """Executor-side view of one ``word_blocks`` row. Only the columns that are accessed need to be present."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, position: int = 0):
        self._row = {name: rows[name][position] for name in rows.column_names}
        self.number = self._row["block"].as_py()

    @classmethod
    def each(cls, batches: Batches) -> Iterator[Self]:
        """Iterate over the blocks in a partition."""
        return (
            cls(batch, position) for batch in batches for position in range(len(batch))
        )

    def carried(self, name: str) -> pa.Array:
        """Return a passthrough column, with one value per document."""
        return self._row["docs"].values.field(name)

    def bounds(self) -> np.ndarray:
        """Return the offset of each document's first word, followed by the total word count."""
        return counts_to_offsets(self._row["lengths"].values.to_numpy())

    def vocabulary(self) -> TokenizedTexts:
        """Return the block's distinct words."""
        return TokenizedTexts.split(
            pa.array([zstandard.decompress(self._row["vocabulary"].as_py())])
        )

    def words(self) -> np.ndarray:
        """Return all words in order, as indices into the vocabulary."""
        return unpack(self._row["words"].as_py()).view(np.int64)
