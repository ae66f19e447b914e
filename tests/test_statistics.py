"""Test metrics and distributions against hand-computed values, and approximations against their error bounds."""

import numpy as np
import pytest

from tests.compare import run_sql
from tests.made_up import series
from wardlight.operators import metrics
from wardlight.operators.correlation import correlations
from wardlight.operators.distributions import box_statistics, density_curves
from wardlight.queries import diagnostics
from wardlight.queries.shared_sql import HOURS, unpivot_sql
from wardlight.sources.store import Table
from wardlight.sources.tables import read_table


@pytest.fixture
def predictions(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.7), (1, 0.4), (0, 0.4), (0, 0.1)]
    return spark.createDataFrame(rows, "true_label int, score double").selectExpr(
        "*", "int(score > 0.5) AS prediction"
    )


def test_confusion_counts(predictions):
    assert tuple(metrics.confusion_metrics(predictions).first()) == pytest.approx(
        (2, 1, 1, 2, 2 / 3, 2 / 3)
    )


def test_box_statistics(spark):
    readings_df = series(spark, hr=[1, 2, 3, 4, 5, 100]).selectExpr(
        "paciente", "hr AS reading"
    )
    assert tuple(box_statistics(readings_df, ["paciente"]).first()) == (
        1,
        6,
        2.25,
        3.5,
        4.75,
        1,
        5,
        0,
        1,
    )


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    hours_df = series(spark, ast=[0.1] * 4, bun=[1, 2, 3, 9], ph=[1, 3, 2, None])
    actual = {
        (r.column_a, r.column_b): (r.n_pairs, r.pearson_r)
        for r in correlations(hours_df, ["ph", "bun", "ast", "wbc"]).collect()
    }
    assert actual["ast", "bun"] == (4, None)
    assert actual["bun", "ph"] == pytest.approx((3, 0.5))
    assert actual["ph", "wbc"] == (0, None)


def _assert_density_close(curve, values):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    expected = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    curve = curve.sort_values("point_no")
    np.testing.assert_allclose(curve.x, x, atol=1e-7)
    np.testing.assert_allclose(curve.density, expected, atol=0.01 * expected.max())


def test_binned_kde_approximates_exact_kde_for_all_measures(spark, awkward_dir):
    curves_by_name = dict(
        iter(
            diagnostics.kde_all_measures_approx(spark, awkward_dir)
            .toPandas()
            .groupby(["variant", "measure"])
        )
    )
    values = run_sql(
        awkward_dir,
        f"FROM {unpivot_sql(f'({diagnostics.STACK_VARIANTS_SQL})', 'variant')} WHERE v NOT NULL",
    )
    for name, group in values.to_pandas().groupby(["variant", "measure"]):
        if group.v.nunique() > 1:
            _assert_density_close(curves_by_name.pop(name), group.v.to_numpy())
    assert not curves_by_name


def test_binned_kde_stays_accurate_when_outlier_widens_grid(spark):
    values = np.append(np.random.default_rng(0).normal(size=20_000), 500.0)
    readings_df = series(spark, hr=values).selectExpr("paciente", "hr AS reading")
    _assert_density_close(
        density_curves(readings_df, ["paciente"], binned=True).toPandas(), values
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, small_dir):
    statement = f"""
        SELECT hospital_id, measure, list(v ORDER BY v) AS v
        FROM {unpivot_sql(HOURS, "hospital_id")} WHERE v NOT NULL GROUP BY ALL
    """
    groups = {
        (row["hospital_id"], row["measure"]): row["v"]
        for row in run_sql(small_dir, statement).to_pylist()
    }
    for row in diagnostics.quartiles_approx(spark, small_dir).collect():
        values = groups.pop((row.hospital_id, row.measure))
        n = len(values)
        assert (row.n_values, row.min_value, row.max_value) == (
            n,
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert estimate in [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - quantile * n) <= 0.001 * n + 1
            ]
    assert not groups


def test_imputation_report_writes_plot_tables(spark, tiny_dir, tmp_path):
    diagnostics.imputation_report(spark, tiny_dir, tmp_path)

    def count_rows_by_variant(table_name):
        return dict(
            Table(spark, tmp_path / table_name)
            .read()
            .groupBy("variant")
            .count()
            .collect()
        )

    assert count_rows_by_variant("densities") == {
        "original": 200,
        "mean": 200,
        "custom-mean": 200,
    }
    assert count_rows_by_variant("boxes") == {"mean": 1, "custom-mean": 1}
    assert count_rows_by_variant("correlation_differences") == {"custom-mean": 231}
