"""Tests for the backoff automaton, checked against the language model's recursive formula."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from tests.llm.made_up import documents, edge_case_documents
from tests.llm.plain import ascii_lower, null_last, split_words
from wardlight.llm import queries
from wardlight.llm.automaton import END, BackoffAutomaton, Smoothing, build_ngrams
from wardlight.llm.language_model import score_documents
from wardlight.sources.tables import read_table

BOUNDARY_TOKEN = " "


def tokens_with_history(text, order):
    """Return (history, token) pairs, with each history truncated at the start of the text."""
    tokens = [BOUNDARY_TOKEN, *split_words(ascii_lower(text)), BOUNDARY_TOKEN]
    return [
        (tuple(tokens[max(0, i - order + 1) : i]), tokens[i])
        for i in range(1, len(tokens))
    ]


def brute_force(rows, is_train, order):
    ngram_counts = Counter()
    history_counts = Counter()
    for history, token in (
        ngram
        for doc_id, text in rows
        if is_train(doc_id)
        for ngram in tokens_with_history(text, order)
    ):
        for start in range(len(history) + 1):
            ngram_counts[history[start:], token] += 1
            history_counts[history[start:]] += 1
    vocab_size = sum(not history for history, _ in ngram_counts)

    def probability(history, token):
        if not history:
            return (ngram_counts[(), token] + 0.1) / (
                history_counts[()] + 0.1 * (vocab_size + 1)
            )
        prior_weight = 20 + 8 * history_counts[history] ** 0.7
        return (
            ngram_counts[history, token]
            + prior_weight * probability(history[1:], token)
        ) / (history_counts[history] + prior_weight)

    for doc_id, text in rows:
        ngrams = tokens_with_history(text, order)
        n_known = sum(ngram_counts[(), token] > 0 for _, token in ngrams)
        unigram_score = math.fsum(
            math.log10(probability((), token)) for _, token in ngrams
        )
        score = math.fsum(math.log10(probability(*ngram)) for ngram in ngrams)
        yield doc_id, not is_train(doc_id), len(ngrams), n_known, history_counts[
            ()
        ], unigram_score, score, 10 ** (-score / len(ngrams))


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (null_last(row[0]), row[2]))
        for rows in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9, atol=1e-9
    )


def corpus():
    rng = random.Random(0)
    texts = (
        " ".join(rng.choices(["a", "A", "b", "c", "é", "one"], k=rng.randrange(400)))
        for _ in range(60)
    )
    return [*enumerate(texts), *edge_case_documents()]


@pytest.mark.parametrize(
    ("session", "order"),
    [("spark", 1), ("spark", 2), ("piecemeal_spark", 3), ("spark", 5)],
)
def test_scores_match_brute_force(request, session, order):
    docs = documents(request.getfixturevalue(session), corpus())
    actual = score_documents(docs, pmod("doc_id", lit(3)) != 2, order).collect()
    assert_same_scores(
        actual,
        brute_force(
            corpus(), lambda doc_id: doc_id is not None and doc_id % 3 != 2, order
        ),
    )


def test_sample_scores_match_brute_force_and_beat_unigram_on_held_out_texts(
    spark, tiny_dir
):
    rows = (
        read_table(spark, tiny_dir, "documents")
        .selectExpr("doc_id", "text", "crc32(string(doc_id)) % 10")
        .collect()
    )
    is_train = {doc_id: bucket != 0 for doc_id, _, bucket in rows}
    actual = queries.language_model_scores(spark, tiny_dir).collect()
    assert_same_scores(actual, brute_force([row[:2] for row in rows], is_train.get, 3))
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.8


@pytest.mark.parametrize("history", [[], [1], [1, 2], [2, 2], [3, 4], [4, 1]])
def test_next_token_probabilities_sum_to_one(history):
    train_tokens = [1, 2, 3, 1, 2, 1, END, 3, 3, 1, END]
    unknown_token = 4
    probes = [[*history, token, END] for token in (1, 2, 3, unknown_token, END)]
    tokens = np.array(train_tokens + sum(probes, []))
    levels, ngram_ids = build_ngrams(tokens, 3)
    train_ngram_ids = [ids[: len(train_tokens)] for ids in ngram_ids]
    counts = [
        np.bincount(ids[ids >= 0], minlength=len(level.label))
        for level, ids in zip(levels, train_ngram_ids)
    ]
    log_probs = BackoffAutomaton(
        levels, counts, len(train_tokens), 4, Smoothing(floor=1, scale=0.5)
    ).read(tokens)
    assert np.sum(
        10 ** log_probs[len(train_tokens) :].reshape(5, -1)[:, len(history)]
    ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    actual = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(False)
    ).collect()
    assert_same_scores(
        actual, [(1, True, 3, 0, 0, 0, 0, 1), (2, True, 1, 0, 0, 0, 0, 1)]
    )
    assert score_documents(documents(spark, []), lit(True)).collect() == []
