"""Tests for maximal-pair run detection against a brute-force reference that compares each text at every shift."""

import time
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import row_counts, documents, edge_case_documents, random_text
from tests.llm.plain import periodic_runs, run_summary, split_words
from wardlight.llm import maximal_pairs
from wardlight.llm.maximal_pairs import build_suffix_array
from wardlight.llm.periodic_runs import RunThresholds, collapse_runs, find_runs
from wardlight.llm.queries import summarise_runs
from wardlight.llm.words import TokenizedTexts
from wardlight.sources.tables import read_table

_REPEATED = st.builds(
    lambda unit, repeats: unit * repeats, st.text("abc", max_size=5), st.integers(1, 7)
)
_NESTED = st.builds(
    lambda parts, repeats: "".join(parts) * repeats,
    st.lists(_REPEATED, max_size=3),
    st.integers(1, 5),
)
_LETTERS = st.lists(_NESTED, max_size=3).map("".join)


def runs_by_text(texts, repetition=RunThresholds()):
    tokenized = TokenizedTexts.split(pa.array([" ".join(text) for text in texts]))
    runs = [[] for _ in texts]
    starts, lengths, periods = find_runs(tokenized, repetition)
    for text_index, start, length, period in zip(
        tokenized.texts_of(starts), starts, lengths, periods
    ):
        runs[text_index].append((start - tokenized.bounds[text_index], length, period))
    return runs


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 9))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, min_length):
    symbols = [*symbols, 0]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    suffix_array, lcp = build_suffix_array(np.array(symbols), min_length)
    assert [symbols[start:] for start in suffix_array] == suffixes
    lengths = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert list(lcp) == [*(length * (length >= min_length) for length in lengths), 0]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(_LETTERS, min_size=1, max_size=3), st.integers(1, 12), st.integers(2, 5)
)
def test_nested_and_overlapping_runs_match_brute_force(texts, min_words, min_repeats):
    expected = [periodic_runs(list(text), min_words, min_repeats) for text in texts]
    assert runs_by_text(texts, RunThresholds(min_words, min_repeats)) == expected


@settings(deadline=None, max_examples=150)
@given(_LETTERS, st.integers(1, 4))
def test_runs_are_independent_of_page_size(text, page_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(maximal_pairs, "_PAGE_POSITIONS", page_size)
        assert runs_by_text([text], RunThresholds(2, 2)) == [
            periodic_runs(list(text), 2, 2)
        ]


def test_page_size_stays_bounded_for_long_single_word_runs(monkeypatch):
    page_sizes, insort = set(), maximal_pairs.insort
    monkeypatch.setattr(
        maximal_pairs,
        "insort",
        lambda page, pos: page_sizes.add(len(page)) or insort(page, pos),
    )
    text = "".join("a" * 5_000 + end for end in "wxyz")
    assert runs_by_text([text]) == [[(5_001 * i, 5_000, 1) for i in range(4)]]
    assert max(page_sizes) <= 512


def test_fibonacci_word_has_known_run_count():
    previous, word = "a", "ab"
    while len(word) < 4_000:
        previous, word = word, word + previous
    (runs,) = runs_by_text([word], RunThresholds(2, 2))
    assert (
        runs == periodic_runs(list(word), 2, 2)
        and len(runs) == 2 * (len(word) - len(previous)) - 3
    )


def test_long_run_and_frequent_phrase_avoid_quadratic_time():
    frequent_phrase_words = [
        word for i in range(30_000) for word in (str(i), *"phrase")
    ]
    start_time = time.process_time()
    assert runs_by_text(["a" * 200_000, frequent_phrase_words]) == [
        [(0, 200_000, 1)],
        [],
    ]
    assert time.process_time() - start_time < 30


def test_collapse_runs_keeps_one_repetition_and_surrounding_whitespace(spark):
    cases = {
        " Buy\nnow now\tnow now now now\n\nThanks. ": (" Buy\nnow\n\nThanks. ", 8, 5),
        "a b a b a b a b a": ("a b", 9, 7),
        "a b a b a b a": ("a b a b a b a", 7, 0),
        "é é é é é É": ("é é é é é É", 6, 0),
        "x x x x x x y y y y y y": ("x y", 12, 10),
        "": ("", 0, 0),
        None: (None, 0, 0),
    }
    collapsed_df = collapse_runs(
        documents(spark, enumerate(cases)).selectExpr(
            "*", "0 AS runs", "1 AS collapsed"
        )
    )
    actual = row_counts(
        collapsed_df, "collapsed", "text", "n_words", "n_dropped", passes_through=True
    )
    assert actual == Counter((1, *expected) for expected in cases.values())


def test_run_summary_matches_reference_on_sample_and_edge_cases(any_spark, tiny_dir):
    rows = [
        tuple(row)
        for row in read_table(any_spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    tied_runs = f"{random_text(1, 3)} " * 4 + f"{random_text(2, 2)} " * 4
    rows += [
        *edge_case_documents(),
        (1, tied_runs),
        (1, tied_runs),
        (2, f"{'ho ' * 7}{random_text(3, 500)} " * 6),
    ]
    summary_df = summarise_runs(documents(any_spark, rows))
    assert row_counts(summary_df, *summary_df.columns) == Counter(
        (doc_id, *run_summary(split_words(text))) for doc_id, text in rows
    )


def test_handles_empty_input_and_rejects_single_repeat_threshold(spark):
    assert summarise_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="out of range"):
        RunThresholds(least_turns=1)
