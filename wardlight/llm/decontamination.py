"""Benchmark decontamination: find passages from test items in training documents, and remove them.

The hashes of all word windows (n-grams) in the benchmark are broadcast as a set. Each task slides the same windows
over its documents and verifies every hash match by comparing the words. The corpus is never shuffled.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardlight.llm.frames import (
    Workspace,
    join_lookup,
    aliased_columns,
    chunked_arrow_udf,
    row_keys,
    union_all,
    unused_name,
)
from wardlight.llm.limits import BENCHMARK_BYTES
from wardlight.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    sorted_unique,
    window_hashes,
)

_SPAN = pa.struct({"first_word": pa.int64(), "words": pa.int64()})
_SCAN = pa.struct(
    {"n_words": pa.int64(), "spans": pa.list_(_SPAN), "item_ids": pa.list_(pa.string())}
)
_SCAN_WITH_REMAINDER = pa.struct([*_SCAN, pa.field("rest", pa.string())])


def _split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(texts, ALPHANUMERIC, lower=True)


class _WindowSet:
    """Hash index of the benchmark's distinct windows of one ``width``, with each window's position and items."""

    def __init__(self, words: TokenizedTexts, starts: np.ndarray, width: int):
        # A second hash distinguishes windows that collide on the first.
        hashes = {
            seed: window_hashes(words.hashes(seed), width)[starts] for seed in range(2)
        }
        postings = pd.DataFrame(
            hashes | {"item": words.texts_of(starts), "start": starts}
        )
        postings = postings.drop_duplicates([*hashes, "item"]).sort_values(list(hashes))
        first_rows = np.flatnonzero(~postings.duplicated(list(hashes)))
        unique_hashes, self._windows_per_hash = np.unique(
            postings[0].to_numpy()[first_rows], return_counts=True
        )
        self.width = width
        self._words = words
        self._starts = postings["start"].to_numpy()[first_rows]
        self._hashes, self._first_window = pd.Index(unique_hashes), counts_to_offsets(
            self._windows_per_hash
        )
        self._items = postings["item"].to_numpy()
        self._first_item = np.append(first_rows, len(postings))

    def occurrences(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``words`` and the window index of every exact match."""
        entries = self._hashes.get_indexer(window_hashes(hashes, self.width))
        positions = np.flatnonzero(entries >= 0)
        counts = self._windows_per_hash[entries[positions]]
        starts = np.repeat(positions, counts)
        windows = concat_ranges(self._first_window[entries[positions]], counts)
        benchmark_starts = self._starts[windows]
        is_match = starts + self.width <= words.bounds[words.texts_of(starts) + 1]
        for offset in range(self.width if len(starts) else 0):
            is_match &= pc.equal(
                words.spellings(starts + offset),
                self._words.spellings(benchmark_starts + offset),
            ).to_numpy(False)
        return starts[is_match], windows[is_match]

    def items_met(
        self, texts: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (text, window) pairs into (text, item) pairs, one for each item that contains the window."""
        texts, windows = np.divmod(
            sorted_unique(texts * len(self._starts) + windows), len(self._starts)
        )
        counts = self._first_item[windows + 1] - self._first_item[windows]
        return (
            np.repeat(texts, counts),
            self._items[concat_ranges(self._first_item[windows], counts)],
        )


class BenchmarkIndex:
    """Index of the word windows in a set of benchmark items."""

    def __init__(self, items: pa.Table, width: int):
        words = _split_normalised_words(items["text"].combine_chunks())
        counts = words.counts
        starts = words.bounds[:-1]
        widths = np.minimum(words.counts, width)
        self._ids = items["item_id"].combine_chunks()
        self._sets = [
            _WindowSet(
                words,
                concat_ranges(
                    starts[widths == size], counts[widths == size] - size + 1
                ),
                size,
            )
            for size in np.unique(widths[widths > 0]).tolist()
        ]

    def scan(self, texts: pa.Array, earlier: pa.Array | None = None) -> pa.Array:
        """Return each text's word count, matched spans (merged with any ``earlier`` spans) and matching item ids."""
        words = _split_normalised_words(texts)
        hashes = words.hashes()
        is_hit = np.zeros(len(words.starts), np.bool_)
        pairs = [np.empty(0, np.int64)]
        for window_set in self._sets:
            starts, windows = window_set.occurrences(words, hashes)
            is_hit[starts[:, None] + np.arange(window_set.width)] = True
            text_indices, items = window_set.items_met(words.texts_of(starts), windows)
            pairs.append(text_indices * len(self._ids) + items)
        if earlier is not None:
            is_hit[concat_ranges(*_word_ranges(words, earlier))] = True

        positions = np.flatnonzero(is_hit)
        text_range = np.arange(len(texts) + 1)
        hit_texts = words.texts_of(positions)
        run_starts = np.flatnonzero(np.diff(positions + hit_texts, prepend=-2) > 1)
        runs = [
            positions[run_starts] - words.bounds[hit_texts[run_starts]],
            np.diff(run_starts, append=len(positions)),
        ]
        spans = pa.StructArray.from_arrays(runs, fields=list(_SPAN))
        text_indices, items = np.divmod(
            sorted_unique(np.concatenate(pairs)), max(1, len(self._ids))
        )
        columns = [
            pa.array(words.counts),
            pa.ListArray.from_arrays(
                np.searchsorted(hit_texts[run_starts], text_range), spans
            ),
            pa.ListArray.from_arrays(
                np.searchsorted(text_indices, text_range), self._ids.take(items)
            ),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_SCAN))


def _word_ranges(
    words: TokenizedTexts, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans into absolute start positions in ``words`` and lengths."""
    starts, lengths = (column.to_numpy() for column in spans.flatten().flatten())
    return (
        np.repeat(words.bounds[:-1], pc.list_value_length(spans).to_numpy()) + starts,
        lengths,
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, least_percent: float = 5
) -> DataFrame:
    """Flag the words of each ``text`` covered by a window from a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is ``width``
    consecutive words of an item, or all words of a shorter one. Adds ``n_words``, ``n_hit``, ``spans`` (the
    ``first_word`` and number of ``words`` of each run of hits), ``item_ids`` (sorted, as strings) and
    ``contaminated`` (true if there are hits and they make up at least ``least_percent`` of the words). These replace
    columns of the same names; all others pass through.

    Null and empty texts have no words in either input. Each document row is processed independently. Items that share
    an id are listed once, and an item with a null id produces hits but is not listed. An empty benchmark matches
    nothing.

    The benchmark's size is measured first. If it is too large to broadcast, it is hash-partitioned into slices. Each
    slice costs one pass over the documents, and only its hits are stored.
    """
    scan_col = unused_name(docs, "found")
    scanned = _with_benchmark_scan(docs, benchmark, width, scan_col, cut_spans=False)
    return scanned.withColumns(
        _contamination_columns(col(scan_col), least_percent)
    ).drop(scan_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    least_percent: float = 5,
    cut_spans: bool = True,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, keeping exactly the input columns.

    With ``cut_spans``, matched spans are removed from the remaining texts, each up to the start of the next word. A
    ``least_percent`` over 100 therefore keeps every document and only removes spans. Texts without hits, including
    nulls, are unchanged.
    """
    scan_col = unused_name(docs, "found")
    scanned = _with_benchmark_scan(docs, benchmark, width, scan_col, cut_spans)
    uncontaminated = scanned.where(
        ~_contamination_columns(col(scan_col), least_percent)["contaminated"]
    )
    return uncontaminated.withColumn(
        "text", coalesce(col(scan_col)["rest"], "text")
    ).drop(scan_col)


def _with_benchmark_scan(
    docs: DataFrame, benchmark: DataFrame, width: int, scan_col: str, cut_spans: bool
) -> DataFrame:
    """Add the struct column ``scan_col`` with the result of scanning each text against all benchmark slices."""
    spark = docs.sparkSession
    with Workspace(spark, "decontamination") as work:
        items = work.table(
            benchmark.select(
                col("item_id").cast("string"), col("text").cast("string")
            ).distinct()
        )
        total_bytes = (
            items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
            or 1
        )
        num_slices = math.ceil(total_bytes / BENCHMARK_BYTES.of(spark))

        def broadcast_index(slice_id: int) -> Broadcast:
            slice_items = items.where(
                pmod(xxhash64("item_id", "text"), lit(num_slices)) == slice_id
            )
            return spark.sparkContext.broadcast(
                BenchmarkIndex(slice_items.toArrow(), width)
            )

        hits = [
            _find_slice_hits(docs, broadcast_index(slice_id), work)
            for slice_id in range(1, num_slices)
        ]
        scan_udf = chunked_arrow_udf(
            spark,
            partial(_scan_and_cut, broadcast_index(0), cut_spans),
            _SCAN_WITH_REMAINDER,
        )
        if not hits:
            return docs.withColumn(scan_col, scan_udf("text"))
        aggs = (
            flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
        )
        earlier_hits = work.result(union_all(hits).groupBy(*row_keys()).agg(*aggs))

    joined = join_lookup(
        docs, earlier_hits, row_keys(), scan_col, spread_by=spark_partition_id()
    )
    spans, item_ids = (
        coalesce(col(scan_col)[name], array()) for name in ("spans", "item_ids")
    )
    scanned = joined.withColumn(
        scan_col, struct(item_ids.alias("met"), scan_udf("text", spans).alias("scan"))
    )
    scan = col(scan_col)["scan"]
    return scanned.withColumn(
        scan_col,
        scan.withField("item_ids", concat(col(scan_col)["met"], scan["item_ids"])),
    )


def _find_slice_hits(docs: DataFrame, index: Broadcast, work: Workspace) -> DataFrame:
    """Return the keys, spans and item ids of the documents that match one slice, and destroy its broadcast."""
    scan = chunked_arrow_udf(
        docs.sparkSession, lambda texts: index.value.scan(texts), _SCAN
    )("text")
    scanned = docs.select(*aliased_columns(row_keys()), scan.alias("scan")).select(
        *row_keys(), "scan.spans", "scan.item_ids"
    )
    hits = work.table(scanned.where("size(spans) > 0").distinct())
    index.destroy()
    return hits


def _contamination_columns(scan: Column, least_percent: float) -> dict[str, Column]:
    n_hit = aggregate(
        scan["spans"]["words"], lit(0).cast("long"), lambda acc, words: acc + words
    )
    return {
        "n_words": scan["n_words"],
        "n_hit": n_hit,
        "spans": scan["spans"],
        "item_ids": array_sort(array_distinct(array_compact(scan["item_ids"]))),
        "contaminated": (n_hit > 0) & (n_hit * 100 >= scan["n_words"] * least_percent),
    }


def _scan_and_cut(
    index: Broadcast, cut_spans: bool, texts: pa.Array, earlier: pa.Array | None = None
) -> pa.Array:
    """Scan and optionally remove spans in one UDF, because a second would start another Python worker per task."""
    scan = index.value.scan(texts, earlier)
    remainder = (
        _cut(texts, scan.field("spans"))
        if cut_spans
        else pa.nulls(len(texts), pa.string())
    )
    return pa.StructArray.from_arrays(
        [*scan.flatten(), remainder], fields=list(_SCAN_WITH_REMAINDER)
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text. Texts without spans return null to avoid sending them back to the JVM."""
    texts = texts.take(
        pa.array(
            np.arange(len(texts)), mask=pc.list_value_length(spans).to_numpy() == 0
        )
    )
    words = TokenizedTexts.split(texts, ALPHANUMERIC)
    span_starts, lengths = _word_ranges(words, spans)
    text_ends = words.origins[words.texts_of(span_starts) + 1] - 1
    ends = np.minimum(
        np.append(words.starts, len(words.data))[span_starts + lengths], text_ends
    )
    keep_mask = np.ones(len(words.data), np.bool_)
    keep_mask[
        concat_ranges(words.starts[span_starts], ends - words.starts[span_starts])
    ] = False
    data = np.frombuffer(words.data, np.uint8)
    cleaned = [
        data[start:end][keep_mask[start:end]].tobytes()
        for start, end in zip(words.origins, words.origins[1:] - 1)
    ]
    return pa.array(cleaned, pa.string(), mask=texts.is_null().to_numpy(False))
