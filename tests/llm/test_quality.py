"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    row_counts,
    edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)
from wardlight.llm import quality, queries
from wardlight.llm.linear import SetClassifier, sigmoid
from wardlight.llm.quality import CoTrainingSettings, co_train
from wardlight.llm.views import VIEWS, features_of, metadata_features
from wardlight.sources.tables import read_table


def docs_table(spark, rows):
    return with_clashing_columns(
        table(spark, rows, doc_id="long", text="string", source="string", lang="string")
    )


def labels_table(spark, rows):
    return with_clashing_columns(
        table(spark, rows, doc_id="long", quality="int", toxic="int")
    )


def test_predicts_held_out_labels_on_sample(spark, small_dir):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    scored_df = co_train(docs_df, labels_df.where("doc_id % 4 != 0")).score(docs_df)
    held_out = scored_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert np.mean((held_out.quality_score > 0.5) == held_out.quality) >= 0.97
    assert np.mean((held_out.toxic_score > 0.5) == held_out.toxic) >= 0.9
    assert held_out.keep[(held_out.quality == 1) & (held_out.toxic == 0)].mean() >= 0.97


def test_query_scores_every_document(spark, tiny_dir):
    scores = queries.quality_scores(spark, tiny_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(
        read_table(spark, tiny_dir, "documents").toPandas().doc_id
    )
    assert scores.keep.equals(
        (scores.quality_score >= 0.5) & (scores.toxic_score <= 0.5)
    )


def test_co_training_generalises_to_features_absent_from_labelled_data(spark):
    """Labels cover only old words on old sites. New words occur on old sites, and old words on new sites."""
    rng, rows, true_labels = random.Random(0), [], {}
    for vocab, site, count in (
        ("old", "old", 400),
        ("new", "old", 400),
        ("old", "new", 400),
        ("new", "new", 100),
    ):
        for is_good in [True, False] * (count // 2):
            text = " ".join(
                rng.choices(
                    [f"{vocab}{is_good:d}{letter}" for letter in "abcdefghijkl"], k=20
                )
            )
            true_labels[len(rows)] = is_good
            rows.append((len(rows), text, f"{site} {is_good}", f"{site} {is_good}"))
    docs_df = docs_table(spark, rows)
    labels_df = labels_table(
        spark, [(i, int(true_labels[i]), None) for i in range(400)]
    )

    def compute_accuracy(rounds):
        model = co_train(
            docs_df, labels_df, CoTrainingSettings(exchanges=rounds, pseudo_labels=300)
        )
        assert set(model.heads["quality"].pseudo_labels.values()) == {300 * rounds}
        assert set(model.heads["toxic"].pseudo_labels.values()) == {0}
        return np.mean(
            [
                row.keep == true_labels[row.doc_id]
                for row in model.score(docs_df.where("doc_id >= 1200")).collect()
            ]
        )

    assert compute_accuracy(rounds=0) < 0.7
    assert compute_accuracy(rounds=1) > 0.97


def dense_logistic_regression(design, targets, prior_mean):
    """Fit logistic regression with a unit normal prior at ``prior_mean`` by damped Newton steps on the full Hessian."""
    weights = prior_mean
    for _ in range(100):
        probs = sigmoid(design @ weights)
        hessian = design.T * probs * (1 - probs) @ design + np.eye(len(prior_mean))
        weights = weights + 0.3 * np.linalg.solve(
            hessian, design.T @ (targets - probs) + prior_mean - weights
        )
    return weights


def smoothed_log_odds(labels):
    return math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))


def dense_view_log_odds(features, train_labels, calibration_labels):
    """Return calibrated log-odds for each row of a binary feature matrix, given labels keyed by row index."""
    rows = features[list(train_labels)]
    labels = np.array(list(train_labels.values()))
    observed = np.array(
        [
            [(rows[labels == label] == value).sum(axis=0) for value in (0, 1)]
            for label in (0, 1)
        ]
    )
    expected = (
        observed.sum(axis=0, keepdims=True)
        * observed.sum(axis=1, keepdims=True)
        / len(labels)
    )
    g_stat = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    rates = observed[:, 1] / (observed.sum(axis=1) + 1) + 1 / (len(labels) + 2)
    design = np.c_[
        (features * np.log(rates[1] / rates[0]))[
            :, (g_stat > 10.83) & (rows.sum(axis=0) > 1)
        ],
        np.ones(len(features)),
    ]
    prior_mean = np.append(np.zeros(design.shape[1] - 1), smoothed_log_odds(labels))
    uncalibrated = np.c_[
        design
        @ dense_logistic_regression(design[list(train_labels)], labels, prior_mean),
        np.ones(len(features)),
    ]
    y_true = np.array(list(calibration_labels.values()))
    targets = np.where(
        y_true, (y_true.sum() + 1) / (y_true.sum() + 2), 1 / (np.sum(~y_true) + 2)
    )
    return uncalibrated @ dense_logistic_regression(
        uncalibrated[list(calibration_labels)], targets, np.array([1.0, 0.0])
    )


def dense_co_training(feature_matrices, sample_keys, true_labels, settings):
    """Return the scores for all rows and each round's pseudo-labels as (teacher, row, label) tuples."""
    calibration_labels = {
        row: label for row, label in true_labels.items() if sample_keys[row] % 4 == 0
    }
    train_labels = {
        row: true_labels[row] for row in true_labels.keys() - calibration_labels
    }
    prior = smoothed_log_odds(true_labels.values())
    unlabelled = sorted(
        set(range(len(sample_keys))) - set(true_labels), key=sample_keys.__getitem__
    )
    log_odds, history = {
        view: dense_view_log_odds(
            feature_matrices[view], train_labels, calibration_labels
        )
        for view in VIEWS
    }, []
    for round_number in range(1, settings.exchanges + 1):
        pseudo_labels = set()
        for teacher in VIEWS:
            for sign in (1, -1):
                is_confident = sigmoid(sign * log_odds[teacher]) >= settings.confidence
                candidates = [
                    n
                    for n in unlabelled
                    if is_confident[n]
                    and sign * (log_odds[teacher][n] - prior) >= math.log(2)
                ]
                quota = math.ceil(
                    round_number * settings.pseudo_labels * sigmoid(sign * prior)
                )
                pseudo_labels |= {
                    (teacher, row, sign > 0) for row in candidates[:quota]
                }
        student_labels = {
            view: {
                row: label for teacher, row, label in pseudo_labels if teacher != view
            }
            for view in VIEWS
        }
        log_odds = {
            view: dense_view_log_odds(
                feature_matrices[view],
                train_labels | student_labels[view],
                calibration_labels,
            )
            for view in VIEWS
        }
        history.append(pseudo_labels)
    return sigmoid(sum(log_odds.values()) - prior), history


def record_draws(monkeypatch):
    samples, original_draw = [], quality._draw
    monkeypatch.setattr(
        quality,
        "_draw",
        lambda *args: samples.append(original_draw(*args)) or samples[-1],
    )
    return samples


def test_pseudo_labels_and_scores_match_dense_reference(spark, monkeypatch):
    rng = random.Random(1)
    rows = []
    settings = CoTrainingSettings(pseudo_labels=45, confidence=0.8)
    for doc_id in range(700):
        direction = 1 if doc_id % 3 else -1
        words = rng.choices(
            [f"w{letter}" for letter in "abcdefgh"],
            [9, 7, 5, 4, 4, 2, 1, 1][::direction],
            k=6,
        )
        rows.append(
            (
                doc_id,
                f"{' '.join(words)} {doc_id:03}",
                *rng.choices("abc", [7, 2, 1][::direction]),
                "en",
            )
        )
    docs_df = docs_table(spark, rows)
    true_labels = {row: row % 3 > 0 for row in range(300)}
    samples = record_draws(monkeypatch)
    labels_df = labels_table(
        spark, [(row, int(is_good), None) for row, is_good in true_labels.items()]
    )
    scored = (
        co_train(docs_df, labels_df, settings, {"quality": True})
        .score(docs_df)
        .toPandas()
        .sort_values("doc_id")
    )

    keyed_df = docs_df.selectExpr(
        "*", f"pmod(xxhash64(xxhash64(text), 0), {1 << 52}) AS lot"
    ).orderBy("doc_id")
    texts, metadata, sample_keys = (
        keyed_df.select("text", metadata_features(keyed_df, settings.metadata), "lot")
        .toArrow()
        .columns
    )
    features = features_of(texts.combine_chunks(), metadata.combine_chunks())
    feature_matrices = {}
    for view in VIEWS:
        all_features = np.unique(features.field(view).flatten())
        feature_matrices[view] = np.array(
            [
                np.isin(all_features, doc_features)
                for doc_features in features.field(view).to_pylist()
            ],
            float,
        )
    expected_scores, expected_history = dense_co_training(
        feature_matrices, sample_keys.to_pylist(), true_labels, settings
    )

    row_by_key = {key: row for row, key in enumerate(sample_keys.to_pylist())}
    history = [
        {(t["teacher"], row_by_key[t["lot"]], t["label"]) for t in sample.to_pylist()}
        for sample in samples[1:]
    ]
    assert history == expected_history and {
        teacher for teacher, _, _ in history[0]
    } == set(VIEWS)
    np.testing.assert_allclose(scored.quality_score, expected_scores, atol=1e-3)


def test_training_sample_is_bounded_by_byte_budget(spark, monkeypatch):
    docs_df = docs_table(
        spark, [(i, random_text(i, 500), "a", "en") for i in range(60)]
    )
    samples = record_draws(monkeypatch)
    co_train(
        docs_df,
        labels_table(spark, [(i, i % 2, 0) for i in range(60)]),
        CoTrainingSettings(most_bytes=20_000, exchanges=0),
    )
    assert (
        20_000
        <= sum(samples[0][view].combine_chunks().flatten().nbytes for view in VIEWS)
        < 23_000
    )


def test_feature_selection_keeps_all_informative_features():
    labels = np.arange(16) % 2 == 1
    feature_sets = pa.array(
        [np.arange(int(label), 60_000, 2, np.int32) for label in labels]
    )
    assert len(SetClassifier.fit(feature_sets, labels).features) == 60_000


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 6)) < 0.5
    probs = sigmoid(features @ np.array([2, -2, 1, -1, 0, 0]) - 1)
    feature_sets = pa.array([np.flatnonzero(row) for row in features])
    labels = rng.random(len(features)) < probs
    model = SetClassifier.fit(feature_sets[:8_000], labels[:8_000])
    overconfident = SetClassifier(model.features, 3 * model.weights, 3 * model.bias + 1)
    assert sorted(model.features) == [0, 1, 2, 3]
    assert (
        np.abs(
            sigmoid(
                overconfident.calibrated(feature_sets[8_000:], labels[8_000:]).log_odds(
                    feature_sets
                )
            )
            - probs
        ).max()
        < 0.05
    )


def test_edge_case_rows_and_labels_produce_valid_scores(any_spark):
    rows = [
        (
            i,
            (
                random_text(i, 40)
                if i % 2
                else random_text(i, 40).upper().replace(" ", "!! ")
            ),
            "a",
            None,
        )
        for i in range(200)
    ]
    rows += [(doc_id, text, None, "en") for doc_id, text in edge_case_documents()]
    labels = [(i, i % 2, 0) for i in range(120)] + [
        (0, 1, 0),
        (1, 1, 0),
        (2, None, None),
        (None, 0, 1),
        (777, 0, 1),
    ]
    docs_df = docs_table(any_spark, rows)
    model = co_train(
        docs_df,
        labels_table(any_spark, labels),
        CoTrainingSettings(most_labelled=100, exchanges=1),
    )
    scored = row_counts(
        model.score(docs_df),
        "doc_id",
        "text",
        "quality_score",
        "keep",
        passes_through=True,
    )
    assert Counter(row[:2] for row in scored.elements()) == Counter(
        row[:2] for row in rows
    )
    assert len(scored) == len(set(rows)) and all(
        0 <= score <= 1 for _, _, score, _ in scored
    )
    assert all(
        keep == doc_id % 2 for doc_id, _, _, keep in scored if doc_id in range(200)
    )
    filtered_df = model.filter(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row[3] for row in scored.elements()
    )


@pytest.mark.parametrize("rows", [[], [(1, "text", "a", "en"), (2, None, None, None)]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs_df = docs_table(spark, rows)
    scored_df = co_train(
        docs_df, labels_table(spark, []), CoTrainingSettings(exchanges=1)
    ).score(docs_df)
    assert list(
        row_counts(scored_df, "quality_score", "toxic_score", "keep").elements()
    ) == [(0.5, 0.5, True)] * len(rows)
