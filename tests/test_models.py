"""Test boosted trees against a brute-force learner and on held-out patients."""

import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import run_sql
from tests.expected import roc_auc
from tests.made_up import column
from wardlight.models.settings import GRIDS, TreeSettings
from wardlight.models.trees import SLOTS, HistogramBatch, encode, build_histogram
from wardlight.queries import models as queries
from wardlight.queries.shared_sql import IS_HOLDOUT
from wardlight.queries.streams import stream_model_scoring

_FEATURES = ["a", "b", "c"]
_SMALL_TREE_SETTINGS = TreeSettings(
    trees=4, learning_rate=0.3, max_depth=4, max_leaves=6, min_leaf_rows=12
)


@pytest.fixture(scope="module")
def planted():
    """Generate rows whose label depends on two features and on whether the third is missing."""
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.integers(0, 9, (500, 3)).astype(float), columns=_FEATURES)
    pdf.loc[rng.random(500) < 0.2, "c"] = np.nan
    odds = np.exp(3 * ((pdf.a > 5) & (pdf.b > 2)) + 2 * pdf.c.isna() - 3)
    label = 1 * (rng.random(500) < odds / (1 + odds))
    return pdf.assign(
        row_id=range(500),
        sepsislabel=label,
        w=rng.uniform(1, 3, 500),
        fold_no=np.arange(500) % 3,
    )


def _best_split(values, node_mask, gradient, hessian, min_leaf_rows):
    def leaf_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    left_masks = (
        node_mask & ((feature <= threshold) | (np.isnan(feature) & missing_left))
        for feature in values.T
        for threshold in range(-1, 9)
        for missing_left in (True, False)
    )
    valid_masks = [
        left
        for left in left_masks
        if min(left.sum(), (node_mask & ~left).sum()) >= min_leaf_rows
    ]
    return max(
        (
            (
                leaf_score(left)
                + leaf_score(node_mask & ~left)
                - leaf_score(node_mask),
                left,
            )
            for left in valid_masks
        ),
        key=lambda s: s[0],
        default=(0, None),
    )


@pytest.mark.parametrize("rows", [0, 50, 600_000])
def test_histogram_serialization_is_sparse_and_lossless(rows):
    rng = np.random.default_rng(rows)
    codes = rng.integers(0, 4, (6, rows), np.uint8)
    gradient = rng.normal(size=rows)
    hessian = rng.random(rows)
    dense = [
        build_histogram(codes[:n], np.arange(rows) % 2, nodes, gradient, hessian)
        for n, nodes in ((6, 8), (3, 2))
    ]
    serialized = pickle.dumps(HistogramBatch(dense))
    total = pickle.loads(serialized)
    total += HistogramBatch(dense)
    for merged, histogram in zip(total, dense, strict=True):
        np.testing.assert_array_equal(merged, 2 * histogram)
    assert len(serialized) < sum(histogram.nbytes for histogram in dense) / 10


@pytest.mark.parametrize(
    ("rows", "features", "nodes"),
    [(0, 2, 1), (300, 3, 4), (9_000, 5, 2), (70_000, 2, 64)],
)
def test_histograms_of_single_and_paired_features_are_exact(rows, features, nodes):
    rng = np.random.default_rng(rows)
    codes = rng.integers(0, SLOTS, (features, rows), np.uint8)
    node_ids = rng.integers(0, nodes + 1, rows, np.uint8)
    terms = (
        rng.integers(-(2**19), 2**19, rows) / 2**19,
        rng.integers(0, 2**17, rows) / 2**19,
        np.ones(rows),
    )
    expected = np.zeros((3, features, nodes + 1, SLOTS))
    for sums, term in zip(expected, terms):
        np.add.at(sums, (np.arange(features)[:, None], node_ids, codes), term)
    np.testing.assert_array_equal(
        build_histogram(codes, node_ids, nodes, *terms[:2]), expected[:, :, :nodes]
    )


def test_grid_sizes_and_settings_validation():
    assert {name: len(set(grid)) for name, grid in GRIDS.items()} == {
        "gbdt": 8,
        "lgbm": 32,
    }
    with pytest.raises(ValueError, match="row_share"):
        TreeSettings(row_share=0)


@pytest.mark.parametrize(
    "query", [queries.margin_roc, queries.model_roundtrip, stream_model_scoring]
)
def test_small_ensembles_meet_holdout_auc_threshold(spark, small_dir, query):
    labels = run_sql(
        small_dir, f"SELECT row_id, sepsislabel FROM icu_hours WHERE {IS_HOLDOUT}"
    ).to_pandas()
    pdf = query(spark, small_dir).select("row_id", "score").toPandas().merge(labels)
    assert roc_auc(pdf.sepsislabel, pdf.score) > 0.75


def test_holdout_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "DEPTH_LIMITED", _SMALL_TREE_SETTINGS)
    flip_sql = f"SELECT * REPLACE (if({IS_HOLDOUT}, (sepsislabel = 0)::INT, sepsislabel) AS sepsislabel) FROM icu_hours"
    for name, statement in {
        "icu_hours": flip_sql,
        "holdout_patients": "FROM holdout_patients",
    }.items():
        pq.write_table(run_sql(tiny_dir, statement), tmp_path / f"{name}.parquet")
    original_df, flipped_df = (
        queries.gbdt_fit(spark, data_dir) for data_dir in (tiny_dir, tmp_path)
    )
    assert column(original_df, "sepsislabel") != column(flipped_df, "sepsislabel")
    assert column(original_df, "score") == pytest.approx(
        column(flipped_df, "score"), abs=1e-12
    )


@pytest.mark.parametrize("query", [queries.gbdt_fit, queries.leaf_limited_fit])
def test_fitted_models_predict_holdout_patients(spark, small_dir, query):
    pdf = query(spark, small_dir).toPandas()
    assert sorted(pdf.row_id) == sorted(
        run_sql(small_dir, f"SELECT row_id FROM icu_hours WHERE {IS_HOLDOUT}")[
            0
        ].to_pylist()
    )
    assert pdf.score.between(0, 1).all() and (pdf.prediction == (pdf.score > 0.5)).all()
    assert roc_auc(pdf.sepsislabel, pdf.score) > 0.75


def test_reloaded_model_gives_identical_scores_on_edge_cases(spark, awkward_dir):
    pdf = queries.model_roundtrip(spark, awkward_dir).toPandas()
    assert len(pdf) == run_sql(awkward_dir, "FROM icu_hours").num_rows
    assert (pdf.score == pdf.reloaded_score).all() and pdf.score.nunique() > 1


def test_scores_and_roc_points_match_margins(either_spark, awkward_dir):
    pdf = queries.margin_roc(either_spark, awkward_dir).toPandas()
    assert (
        len(pdf)
        == run_sql(
            awkward_dir, f"FROM icu_hours WHERE {IS_HOLDOUT} AND sepsislabel IN (0, 1)"
        ).num_rows
    )
    predicted_positive = pdf.margin.to_numpy() >= pdf.margin.to_numpy()[:, None]
    np.testing.assert_allclose(pdf.score, 1 / (1 + np.exp(-pdf.margin)))
    np.testing.assert_allclose(
        pdf.fpr, predicted_positive[:, pdf.sepsislabel == 0].mean(axis=1)
    )
    np.testing.assert_allclose(
        pdf.tpr, predicted_positive[:, pdf.sepsislabel == 1].mean(axis=1)
    )
