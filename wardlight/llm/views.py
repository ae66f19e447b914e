"""Extract the two views of hashed features used to score document quality.

The *content* view contains the text's words and punctuation runs. The *page* view has no lexical features. It contains
metadata columns, such as source and language, and layout statistics: size, lines, capitalization, symbols, repetition.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from wardlight.llm.words import (
    ALPHANUMERIC,
    PUNCTUATION,
    TokenizedTexts,
    counts_to_offsets,
    sorted_unique,
)

VIEWS = ("content", "page")
FEATURES_TYPE = pa.struct({view: pa.list_(pa.int32()) for view in VIEWS})

# Thermometer encoding: a metric emits one feature per bin edge it reaches, so a linear model can fit nonlinear trends.
_SIZE_BIN_EDGES = 2.0 ** np.arange(20)
_RATIO_BIN_EDGES = (
    np.array([1, 2, 4, 6, 8, 10, 13, 16, 20, 25, 30, 40, 50, 60, 70, 80, 90, 97]) / 100
)


def metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Return one hashed feature for the value of each of ``columns``. Null is treated as a distinct value."""
    return array(
        *(F.hash(lit(name), docs[name].cast("string")) for name in columns)
    ).cast("array<int>")


def _sum_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


def _distinct_word_features(words: TokenizedTexts) -> np.ndarray:
    """Return one int64 per distinct word per text: the text index in the high 32 bits, the word hash in the low 32."""
    text_indices = np.repeat(
        np.arange(len(words.counts), dtype=np.uint64), words.counts
    )
    return sorted_unique(text_indices << 32 | words.hashes() >> 32).view(np.int64)


def _to_feature_lists(features: Sequence[np.ndarray], texts: int) -> pa.Array:
    sorted_features = np.sort(np.concatenate(features), kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_features >> 32, np.arange(texts + 1)),
        sorted_features.astype(np.int32),
    )


def features_of(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    """Extract the content and page features of each full text. Null is treated as an empty string."""
    words = TokenizedTexts.split(texts, ALPHANUMERIC, lower=True)
    punctuation = TokenizedTexts.split(texts, PUNCTUATION)
    uppercase = TokenizedTexts.split(texts, rb"[A-Z]")
    lines = TokenizedTexts.split(texts, rb"[^\n]")
    distinct_words = _distinct_word_features(words)
    n_bytes = np.diff(words.origins) - 1
    n_words = np.maximum(words.counts, 1)

    def compute_byte_ratio(runs: TokenizedTexts) -> np.ndarray:
        return _sum_per_text(runs.ends - runs.starts, runs.bounds) / np.maximum(
            n_bytes, 1
        )

    sizes = [n_bytes, lines.counts, n_bytes / np.maximum(lines.counts, 1)]
    ratios = [
        compute_byte_ratio(words),
        compute_byte_ratio(punctuation),
        compute_byte_ratio(uppercase),
        punctuation.counts / n_words,
        words.counts / np.maximum(n_bytes, 1),
        np.bincount(distinct_words >> 32, minlength=len(texts)) / n_words,
    ]
    bin_masks = [size[:, None] >= _SIZE_BIN_EDGES for size in sizes] + [
        ratio[:, None] >= _RATIO_BIN_EDGES for ratio in ratios
    ]
    text_indices, bin_indices = np.nonzero(np.hstack(bin_masks))
    metadata_hashes = (
        metadata.flatten().to_numpy().view(np.uint32).reshape(len(texts), -1)
    )
    page_features = [
        text_indices << 32 | bin_indices,
        (np.arange(len(texts))[:, None] << 32 | metadata_hashes).ravel(),
    ]
    columns = [
        _to_feature_lists(
            [distinct_words, _distinct_word_features(punctuation)], len(texts)
        ),
        _to_feature_lists(page_features, len(texts)),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(FEATURES_TYPE))
