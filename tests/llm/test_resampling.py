"""Tests for importance resampling against a reference that materialises every n-gram and sorts all documents."""

import math
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import row_counts, documents, edge_case_documents, random_text
from tests.llm.plain import split_alphanumeric_words, digest, null_last, word_ngrams
from wardlight.llm import queries
from wardlight.llm.checksums import ngram_checksums
from wardlight.llm.resampling import (
    ResamplingConfig,
    compute_importance_scores,
    resample,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")
TARGET_TEXT = random_text(77, 30)


def reference_ngram_checksums(text, max_n):
    words = split_alphanumeric_words(text)
    return [
        crc32(" ".join(ngram).encode())
        for n in range(1, max_n + 1)
        for ngram in word_ngrams(words, n)
    ]


def brute_force(rows, target_rows, config, percent):
    def hash_to_buckets(text):
        return [
            checksum % config.buckets
            for checksum in reference_ngram_checksums(text, config.longest_gram)
        ]

    source_counts, target_counts = (
        Counter(bucket for _, text in dataset for bucket in hash_to_buckets(text))
        for dataset in (rows, target_rows)
    )
    source_total = source_counts.total() + config.buckets
    target_total = target_counts.total() + config.buckets
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in hash_to_buckets(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            1, len(ratios)
        )
        uniform = (
            int(digest(f"{config.seed}:{'' if doc_id is None else doc_id}")[:8], 16)
            + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            (
                len(split_alphanumeric_words(text)) < config.least_words,
                doc_id,
                len(ratios),
                weight,
                score,
            )
        )
    scored.sort(key=lambda row: (row[0], -row[4], null_last(row[1])))
    sample_size = percent * sum(not too_short for too_short, *_ in scored) // 100
    return Counter(
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("abAÉé1 \n$#_\x00\x85\xa0😀", max_size=30), max_size=5
    ),
    st.integers(1, 4),
)
@example([f"a {'z' * 1_000_000} b {'é' * 101}", f"{'y' * 200} {'y' * 201}"], 3)
def test_combined_checksums_match_crc32_of_ngram_strings(texts, max_n):
    checksums, offsets = ngram_checksums(pa.array(texts, pa.string()), max_n)
    actual = [checksums[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_ngram_checksums(text, max_n) for text in texts]


@pytest.mark.parametrize(
    ("longest", "buckets", "percent"), [(1, 10_000, 10), (2, 70_000, 29), (3, 7, 100)]
)
def test_scores_and_ranks_match_brute_force_with_many_ties(
    any_spark, longest, buckets, percent
):
    rows = (
        [(seed, random_text(seed, 15 + seed % 20)) for seed in range(400)]
        + [(5, TARGET_TEXT)] * 200
        + edge_case_documents()
    )
    target_rows = [(1, TARGET_TEXT), (1, TARGET_TEXT), (2, None), (None, "")]
    config = ResamplingConfig(longest, buckets, percent / 100)
    scores_df = compute_importance_scores(
        documents(any_spark, rows), documents(any_spark, target_rows), config
    )
    assert scores_df.columns == list(COLUMNS) and row_counts(
        scores_df, *COLUMNS
    ) == brute_force(rows, target_rows, config, percent)


def test_resample_preserves_columns_and_favours_documents_similar_to_target(any_spark):
    rows = [
        (n, TARGET_TEXT if n % 5 == 0 else random_text(n % 5, 30)) for n in range(500)
    ] + [(None, None), (501, "")]
    target_rows = [(n, TARGET_TEXT) for n in range(300)]
    sampled = row_counts(
        resample(documents(any_spark, rows), documents(any_spark, target_rows)),
        "doc_id",
        passes_through=True,
    )
    assert sampled == Counter(
        row[:1]
        for row in brute_force(rows, target_rows, ResamplingConfig(), 10)
        if row[4]
    )
    assert len(sampled) == 50 and sum(doc_id % 5 == 0 for (doc_id,) in sampled) >= 48


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.importance_sample(spark, small_dir),
        run_sql(small_dir, queries.IMPORTANCE_SAMPLE_SQL),
    )


def test_handles_empty_and_small_inputs_and_rejects_invalid_fraction(spark):
    rows = [(seed, random_text(seed, 25)) for seed in range(9)]
    small_df = documents(spark, rows)
    empty_df = documents(spark, [])
    assert resample(empty_df, small_df).collect() == []
    assert row_counts(
        compute_importance_scores(small_df, empty_df), *COLUMNS
    ) == brute_force(rows, [], ResamplingConfig(), 10)
    with pytest.raises(ValueError, match="out of range"):
        ResamplingConfig(share=1.5)
