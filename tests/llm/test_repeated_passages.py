"""Tests for passage deduplication against a brute-force index of all word n-grams."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import row_counts, documents, edge_case_documents, random_text
from tests.llm.plain import null_last, word_ngrams, split_words
from wardlight.llm import queries
from wardlight.llm.repeated_passages import (
    count_min_estimates,
    remove_repeated_passages,
)


def brute_force(rows, width):
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: null_last(row[0])):
        for ngram in word_ngrams(split_words(text), width):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, width))
            if first_doc_ids[ngram] != doc_id
        ]
        removed = {pos for start in starts for pos in range(start, start + width)}
        yield doc_id, len(words), len(removed), tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )


def corpus():
    passage = random_text(0, 130).split()
    texts = [
        f"{random_text(n, n)} {' '.join(passage[n : n + 45 + n])} {random_text(-n - 99, n % 3)}"
        for n in range(1, 60)
    ]
    texts += [
        f"{random_text(70, 50)} {random_text(seed, 1)} {random_text(71, 50)} {random_text(70, 50)}"
        for seed in range(80, 110)
    ]
    texts += [
        " ".join(random.Random(seed).choices("ab", k=70)) for seed in range(5)
    ] + [random_text(70, 50).upper()]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_documents()]


@pytest.mark.parametrize(
    ("session", "width"),
    [("spark", 50), ("piecemeal_spark", 50), ("piecemeal_spark", 7)],
)
def test_removes_only_ngrams_seen_in_earlier_documents(request, session, width):
    deduplicated_df = remove_repeated_passages(
        documents(request.getfixturevalue(session), corpus()), width
    )
    actual = row_counts(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text", passes_through=True
    ).elements()
    assert Counter(
        (*counts, tuple(split_words(text))) for *counts, text in actual
    ) == Counter(brute_force(corpus(), width))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, "\tX\n\na  b\nc\n é \n"),
        (3, " a b c\n"),
        (4, None),
        (5, ""),
    ]
    deduplicated = dict(
        remove_repeated_passages(documents(spark, rows), 3)
        .select("doc_id", "text")
        .collect()
    )
    assert deduplicated == {1: "a b c", 2: "\tX\n\né \n", 3: " ", 4: None, 5: ""}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, tiny_dir, tmp_path):
    documents(spark, corpus()).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (tiny_dir, str(tmp_path)):
        expected = run_sql(data_dir, queries.REPEATED_PASSAGE_REPORT_SQL)
        assert_same_rows(queries.repeated_passage_report(spark, data_dir), expected)


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    keys = np.random.default_rng(0).integers(0, 400_000, 100_000).astype(np.uint64)
    exact = np.bincount(keys.view(np.int64))[keys]
    ones = np.ones(len(keys), np.uint32)
    assert (count_min_estimates(keys, ones, counters_per_key=0.05) >= exact).all() and (
        count_min_estimates(keys, ones) >= exact
    ).all()
    assert np.mean(count_min_estimates(keys, ones)[exact == 1] > 1) < 0.01
