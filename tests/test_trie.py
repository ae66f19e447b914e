"""Test that trie search prunes donors with no values for the columns still to be imputed."""

import numpy as np

from wardlight.functions import nearest


def test_sparse_column_search_skips_donors_missing_that_column(monkeypatch):
    rng = np.random.default_rng(0)
    donors = rng.integers(0, 40, (20_000, 5)).astype(float)
    donors[rng.random(len(donors)) > 0.01, 4] = np.nan
    receivers = np.hstack([rng.integers(0, 40, (500, 3)), np.full((500, 2), np.nan)])
    radii = np.where(np.isnan(receivers), np.inf, nearest.CLOSED)
    recorded = []
    distance_fn = nearest._distances
    expected = nearest.nearest_donors(receivers, radii, donors, 5)
    monkeypatch.setattr(
        nearest,
        "_distances",
        lambda *args: recorded.append(distance_fn(*args)) or recorded[-1],
    )
    np.testing.assert_array_equal(
        nearest.look_up_donors(receivers, radii, donors, 5), expected
    )
    assert sum(distances.size for distances in recorded) < 200 * len(receivers)
