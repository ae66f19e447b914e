"""Detect and collapse periodic runs of words, as found in spam and degenerate text generation.

Two occurrences of ``n`` words that start ``q`` words apart form a span of ``n + q`` words with period ``q``. If they
are a maximal pair, no adjacent word extends that period, so runs can be derived from the maximal pairs with enough
overlap. Documents are processed independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlight.llm.frames import chunked_arrow_udf, unused_name
from wardlight.llm.maximal_pairs import overlapping_pairs
from wardlight.llm.words import TokenizedTexts, counts_to_offsets

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_COLLAPSED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_dropped": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
    }
)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length in words (``least_words``) and minimum number of repetitions (``least_turns``) for a run."""

    least_words: int = 6
    least_turns: int = 4

    def __post_init__(self):
        if self.least_words < 1 or self.least_turns < 2:
            raise ValueError(f"out of range: {self}")

    @property
    def shortest_pair(self) -> int:
        """The minimum number of words in a run after its first period."""
        return max(
            self.least_turns - 1,
            self.least_words - self.least_words // self.least_turns,
        )


def collapse_runs(
    docs: DataFrame, repetition: RunThresholds = RunThresholds()
) -> DataFrame:
    """Find all periodic runs in each ``text`` and drop the words that follow the first period within any run.

    Words are split on ASCII whitespace, compared without normalization and indexed from 0. All rows and other columns
    are preserved, ``text`` is shortened, and ``n_words``, ``n_dropped`` and ``runs`` are added or overwritten.
    Each run has a ``start``, a ``length`` and its smallest ``period``. Runs may overlap or nest, and are sorted by
    start, then period. Dropping a word also removes the whitespace before it; all other characters are preserved.

    Null and empty texts are unchanged and have no runs. Rows are independent, so duplicate rows get identical results.
    Each text is processed whole regardless of length, which takes a few hundred bytes of memory per word.
    """
    temp_col = unused_name(docs, "collapsed")
    collapse_udf = chunked_arrow_udf(
        docs.sparkSession, partial(_collapse, repetition=repetition), _COLLAPSED_TYPE
    )
    collapsed = docs.withColumn(temp_col, collapse_udf("text"))
    return collapsed.withColumns(
        {field.name: col(temp_col)[field.name] for field in _COLLAPSED_TYPE}
    ).drop(temp_col)


def find_runs(
    words: TokenizedTexts, repetition: RunThresholds
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start index across all ``words``, its length and its period, sorted by start, then period."""
    encoded = words.spellings(np.arange(len(words.starts))).dictionary_encode()
    # Give each text its own symbol range and end sentinel so that no pair crosses a text boundary.
    text_ids = np.repeat(np.arange(len(words.counts)), words.counts + 1)
    symbols = text_ids * (len(encoded.dictionary) + 1) + np.insert(
        encoded.indices.to_numpy() + 1, words.bounds[1:], 0
    )

    periods: dict[tuple[int, int], int] = {}
    for start, distance, length in overlapping_pairs(
        symbols, repetition.shortest_pair, repetition.least_turns - 1
    ):
        if length + distance >= repetition.least_words:
            # Multiples of a period cover the same span and are yielded later, so the first period is the smallest.
            periods.setdefault((start, length + distance), distance)
    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    starts, min_periods, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    return starts - text_ids[starts], lengths, min_periods


def _collapse(texts: pa.Array, repetition: RunThresholds) -> pa.Array:
    words = TokenizedTexts.split(texts)
    starts, lengths, periods = find_runs(words, repetition)
    num_bins = len(words.starts) + 1
    deltas = np.bincount(starts + periods, minlength=num_bins) - np.bincount(
        starts + lengths, minlength=num_bins
    )
    drop_mask = np.cumsum(deltas) > 0

    # Indices of the word before each dropped span and of the span's last word. A text's first word is never dropped.
    boundaries = np.flatnonzero(np.diff(drop_mask))
    boundary_offsets = np.searchsorted(boundaries, words.bounds)
    collapsed_texts = texts.cast(pa.binary()).to_pylist()
    for text_id in np.flatnonzero(np.diff(boundary_offsets)):
        cut_offsets = words.ends[
            boundaries[boundary_offsets[text_id] : boundary_offsets[text_id + 1]]
        ]
        offsets = [
            words.origins[text_id],
            *cut_offsets.tolist(),
            words.origins[text_id + 1] - 1,
        ]
        collapsed_texts[text_id] = b"".join(
            words.data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    relative_starts = starts - words.bounds[words.texts_of(starts)]
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], fields=list(_RUN_TYPE)
    )
    columns = [
        pa.array(collapsed_texts, pa.string()),
        words.counts,
        np.diff(counts_to_offsets(drop_mask)[words.bounds]),
        pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), runs),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_COLLAPSED_TYPE))
