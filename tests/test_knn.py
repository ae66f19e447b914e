"""Tests for KNN imputation against hand-computed results and a brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.made_up import column, series
from wardlight import limits
from wardlight.functions import nearest, sieve
from wardlight.functions.nearest import CLOSED, NO_DONOR, nearest_donors, sift_donors
from wardlight.operators.imputation import knn, tiled_search
from wardlight.operators.imputation.knn import (
    APPROX_TOLERANCE,
    ColumnFamily,
    impute_knn,
    knn_donors,
)
from wardlight.schema import LABS, VITALS


def _all_donors(values):
    """Return all eligible donors for each missing cell as (distance, row) pairs, nearest first."""
    donors_by_cell = {}
    for row, recipient in enumerate(values):
        squared_diffs = (values - recipient) ** 2
        shared_counts = (~np.isnan(squared_diffs)).sum(axis=1)
        distances = np.round(
            np.sqrt(np.nansum(squared_diffs, axis=1) / np.maximum(shared_counts, 1)), 6
        )
        for col in np.flatnonzero(np.isnan(recipient)):
            eligible = np.flatnonzero((shared_counts > 0) & ~np.isnan(values[:, col]))
            donors_by_cell[row, col] = sorted(
                zip(distances[eligible].tolist(), eligible.tolist())
            )
    return donors_by_cell


def _random_rows(seed, num_rows, cardinality, missing_rate, offset=0):
    rng = np.random.default_rng(seed)
    values = offset + rng.integers(0, cardinality, (num_rows, 4)) / 4
    return np.where(rng.random(values.shape) < missing_rate, np.nan, values)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 999),
    st.sampled_from([2, 30, 250, 900]),
    st.sampled_from([1, 5, 4000]),
    st.sampled_from([0.05, 0.4, 0.8]),
    st.sampled_from([0, 1e9]),
)
def test_nearest_donors_matches_brute_force(
    seed, num_rows, cardinality, missing_rate, offset
):
    values = _random_rows(seed, num_rows, cardinality, missing_rate, offset)
    max_distances = np.where(np.isnan(values), np.inf, CLOSED)
    _, exact_donors = nearest_donors(values, max_distances, values, 3)
    approx_distances, _ = nearest_donors(
        values, max_distances, values, 3, APPROX_TOLERANCE
    )
    for cell, donors in _all_donors(values).items():
        assert [row for row in exact_donors[cell] if row != NO_DONOR] == [
            row for _, row in donors[:3]
        ]
        for actual, (expected, _) in list(zip(approx_distances[cell], donors))[-1:]:
            assert actual <= 0.1 + 1.5 * expected


def test_search_is_subquadratic_and_tolerance_reduces_distance_evaluations(monkeypatch):
    batches, distance_fn = [], nearest._distances
    monkeypatch.setattr(
        nearest,
        "_distances",
        lambda *args: batches.append(distance_fn(*args)) or batches[-1],
    )

    def count_evaluations(num_rows, tolerance):
        values = _random_rows(0, num_rows, 4000, 0.25)
        batches.clear()
        nearest_donors(
            values, np.where(np.isnan(values), np.inf, CLOSED), values, 3, tolerance
        )
        return sum(batch.size for batch in batches if batch.ndim == 1)

    exact_count = count_evaluations(24_000, nearest.EXACT)
    assert (
        exact_count < 6 * count_evaluations(6_000, nearest.EXACT)
        and exact_count < 24_000**2 / 100
    )
    assert count_evaluations(24_000, APPROX_TOLERANCE) < 0.8 * exact_count


def test_uniform_and_weighted_imputation(spark):
    a = [1, 2, 3, 5, 9, None]
    b = [None, 10, 20, 40, 80, None]
    rows = (
        impute_knn(series(spark, hr=a, sbp=b, ph=a, bun=b)).orderBy("row_id").collect()
    )
    assert (rows[0].sbp, rows[0].bun) == pytest.approx((70 / 3, 64 / 3))
    assert (rows[5].hr, rows[5].sbp, rows[5].resp) == (4, 37.5, None)


def test_zero_distance_donor_gets_all_weight(spark):
    assert (
        column(
            impute_knn(series(spark, ph=[1, 2, 3, 1], bun=[None, 10, 20, 7])), "bun"
        )[0]
        == 7
    )


def test_tiled_search_over_three_rounds_is_exact(spark):
    session = spark.newSession()
    session.conf.set(limits.SEARCH_ROWS.setting, 4)
    names = ["hr", "sbp", "dbp", "resp"]
    values = _random_rows(1, 420, 60, 0.25)
    df = series(
        session,
        **{
            name: [None if np.isnan(v) else v for v in cells]
            for name, cells in zip(names, values.T)
        },
    )
    donors_df = knn_donors(df, [ColumnFamily(names, 3, False)]).select(
        "row_id", "measure", "donor_rank", "donor_row_id"
    )
    expected = [
        (row + 1, names[col], rank, donor + 1)
        for (row, col), donors in _all_donors(values).items()
        for rank, (_, donor) in enumerate(donors[:3], 1)
    ]
    assert sorted(map(tuple, donors_df.collect())) == sorted(expected)


@pytest.mark.parametrize("own_sets", [False, True])
@pytest.mark.parametrize(
    ("levels", "missing", "offset"),
    [(1, 0.4, 0), (5, 0.8, 0), (4000, 0.05, 0), (4000, 0.4, 1e9)],
)
def test_sift_donors_matches_brute_force(
    monkeypatch, own_sets, levels, missing, offset
):
    if own_sets:
        monkeypatch.setattr(sieve, "_OWN_SETS_PAIRS", 0)
        monkeypatch.setattr(sieve, "_ROWS_AT_ONCE", 100)
    values = _random_rows(7, 1_200, levels, missing, offset)
    max_distances = np.where(np.isnan(values), np.inf, CLOSED)
    _, exact_donors = sift_donors(values, max_distances, values, 3)
    approx_distances, _ = sift_donors(
        values, max_distances, values, 3, APPROX_TOLERANCE
    )
    for cell, donors in _all_donors(values).items():
        assert [row for row in exact_donors[cell] if row != NO_DONOR] == [
            row for _, row in donors[:3]
        ]
        for actual, (expected, _) in list(zip(approx_distances[cell], donors))[-1:]:
            assert actual <= 0.1 + 1.5 * expected


def test_sift_donors_prunes_most_pairs_when_values_drift(monkeypatch):
    values = _random_rows(0, 16_000, 40, 0.25) + np.arange(16_000)[:, None]
    max_distances = np.where(np.isnan(values[::8]), np.inf, CLOSED)
    batches = []
    distance_fn = nearest._distances
    expected = nearest_donors(values[::8], max_distances, values, 3)
    monkeypatch.setattr(
        nearest,
        "_distances",
        lambda *args: batches.append(distance_fn(*args)) or batches[-1],
    )
    np.testing.assert_array_equal(
        sift_donors(values[::8], max_distances, values, 3), expected
    )
    assert sum(batch.size for batch in batches) < 2_000 * 16_000 / 20


@pytest.mark.parametrize(("operator", "rows"), [(knn_donors, 99), (impute_knn, 450)])
def test_tiled_search_of_long_series_matches_single_task_search(spark, operator, rows):
    session = spark.newSession()
    session.conf.set(limits.SEARCH_ROWS.setting, 20)
    values = np.hstack(
        [_random_rows(2, rows, 400, 0.2), _random_rows(3, rows, 30, 0.5)]
    )
    columns = {
        c: [None if np.isnan(v) else v for v in cells]
        for c, cells in zip(VITALS[:4] + LABS[:4], values.T)
    }
    assert_same_rows(
        operator(series(session, **columns)), operator(series(spark, **columns))
    )


@pytest.mark.parametrize("most_followed", [5, 1_500])
@pytest.mark.parametrize("limit", [np.inf, 0.25])
@pytest.mark.parametrize(
    ("levels", "missing", "offset", "scale"),
    [
        (1, 0.4, 0, 1),
        (5, 0.8, 0, 1),
        (40, 0.3, -5, 0.4),
        (40, 0.3, 0, 1e-6),
        (4000, 0.05, 0, 1),
        (4000, 0.4, 1e9, 1),
    ],
)
def test_donor_lookup_matches_brute_force(
    monkeypatch, most_followed, limit, levels, missing, offset, scale
):
    monkeypatch.setattr(nearest, "_MOST_FOLLOWED", most_followed)
    values = _random_rows(7, 900, levels, missing, offset) * scale
    max_distances = np.where(np.isnan(values), limit, CLOSED)
    distances, exact_donors = nearest.look_up_donors(values, max_distances, values, 3)
    approx_distances, _ = nearest.look_up_donors(
        values, max_distances, values, 3, APPROX_TOLERANCE
    )
    pairwise_distances = nearest._distances(values.T[:, :, None], values.T[:, None, :])
    for row, col in zip(*np.nonzero(np.isnan(values))):
        eligible = np.flatnonzero(
            (pairwise_distances[row] < limit) & ~np.isnan(values[:, col])
        )
        donors = eligible[
            pairwise_distances[row, eligible].argsort(kind="stable")[:3]
        ].tolist()
        assert exact_donors[row, col].tolist() == (donors + [NO_DONOR] * 3)[:3]
        assert (
            distances[row, col, : len(donors)].tolist()
            == pairwise_distances[row, donors].tolist()
        )
    assert (exact_donors[~np.isnan(values)] == NO_DONOR).all() and (
        approx_distances <= 0.1 + 1.5 * distances + 1e-6
    ).all()


def test_lookup_cost_per_row_stays_bounded_as_donor_count_grows(monkeypatch):
    values = _random_rows(0, 160_000, 40, 0.25)
    batches = []
    distance_fn = nearest._distances
    recipients = np.where(
        [True, False, False, False], np.nan, _random_rows(1, 2_000, 40, 0)
    )
    monkeypatch.setattr(
        nearest,
        "_distances",
        lambda *args: batches.append(distance_fn(*args)) or batches[-1],
    )
    monkeypatch.setattr(nearest, "Sieve", None)
    for num_donors in (10_000, 160_000):
        batches.clear()
        nearest.look_up_donors(
            recipients,
            np.where(np.isnan(recipients), np.inf, CLOSED),
            values[:num_donors],
            3,
        )
        assert sum(batch.size for batch in batches) < 16 * len(recipients)


def test_routes_rows_with_same_null_pattern_to_same_tile_replica(spark, monkeypatch):
    session = spark.newSession()
    pattern_count = spark.sparkContext.accumulator(0)
    lookup_fn = nearest.look_up_donors
    session.conf.set(limits.SEARCH_ROWS.setting, 20)

    def lookup_spy(recipients, *args):
        pattern_count.add(len(np.unique(np.isnan(recipients), axis=0)))
        return lookup_fn(recipients, *args)

    monkeypatch.setattr(tiled_search, "look_up_donors", lookup_spy)
    values = np.where(
        np.arange(360)[:, None] % 3 == np.arange(4), np.nan, _random_rows(4, 360, 12, 0)
    )
    columns = {
        c: [None if np.isnan(v) else v for v in cells]
        for c, cells in zip(VITALS, values.T)
    }
    donor_rows = knn_donors(
        series(session, **columns), [ColumnFamily(VITALS[:4], 3, False)]
    ).collect()
    assert {
        (row.row_id - 1, row.donor_rank, row.donor_row_id - 1) for row in donor_rows
    } == {
        (row, rank, donor)
        for (row, _), donors in _all_donors(values).items()
        for rank, (_, donor) in enumerate(donors[:3], 1)
    }
    assert pattern_count.value == 6


def test_batches_short_series_without_sharing_donors_across_patients(monkeypatch):
    bounds = np.cumsum([0, 300, *[1, 2, 7, 12, 30] * 60, 700]).tolist()
    values = _random_rows(5, bounds[-1], 30, 0.4)
    patient_slices = list(map(slice, bounds, bounds[1:]))
    calls, distance_fn = [], nearest._distances
    monkeypatch.setattr(
        nearest, "_distances", lambda *args: calls.append(1) or distance_fn(*args)
    )
    _, donor_indices = knn._search_batch(values, patient_slices, 3, nearest.EXACT)
    for patient_slice in patient_slices:
        for cell, donors in _all_donors(values[patient_slice]).items():
            actual = [
                row - patient_slice.start
                for row in donor_indices[patient_slice][cell]
                if row != NO_DONOR
            ]
            assert actual == [row for _, row in donors[:3]]
    assert len(calls) < len(patient_slices) / 5


def test_aggregates_donors_within_search_task_for_short_series(spark, capsys):
    a = [1, 2, 3, 5, 9, None]
    b = [None, 10, 20, 40, 80, None]
    fills_df = knn.knn_cell_fills(series(spark, hr=a, sbp=b, ph=a, bun=b))
    fills_df.explain()
    assert "donor_value" not in capsys.readouterr().out
    assert {(row.row_id, row.measure): row[3:] for row in fills_df.collect()} == {
        (1, "sbp"): (3, [2, 3, 4], pytest.approx(70 / 3)),
        (1, "bun"): (4, [2, 3, 4, 5], pytest.approx(64 / 3)),
    }
