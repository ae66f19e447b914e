"""Tests for time series fills, mean imputation and clinical scores against hand-computed results."""

import pytest

from tests.made_up import NAN, column, series
from wardlight.functions.missing import markers_to_null
from wardlight.functions.scores import IMPUTED_LIMITS, ScoreLimits, with_scores
from wardlight.operators.cohort import patient_strata
from wardlight.operators.imputation.means import impute_mean, impute_patient_day
from wardlight.operators.series import (
    carry_observations,
    forward_fill_by_hours,
    hourly_grid,
    interpolate,
)


def test_converts_missing_markers_to_null_and_preserves_zero(spark):
    assert column(markers_to_null(series(spark, hr=[None, NAN, -9999, 0])), "hr") == [
        None,
        None,
        None,
        0,
    ]


def test_interpolation_uses_row_position_and_fills_edges(spark):
    df = series(
        spark, hr=[None, 80, None, None, 92, None], iculos=[1, 2, 3, 40, 41, 42]
    )
    assert column(interpolate(df, ["hr"]), "hr") == [80, 80, 84, 88, 92, 92]


def test_interpolation_spans_all_null_blocks(splitting_spark):
    df = series(splitting_spark, hr=[0] + [None] * 199 + [200])
    assert column(interpolate(df, ["hr"]), "hr") == list(range(201))


def test_fills_labs_up_to_twelve_rows_forward_and_backward(spark):
    df = series(spark, ph=[2] + [None] * 30 + [8])
    assert (
        column(carry_observations(df, ["ph"]), "ph") == [2] * 13 + [None] * 6 + [8] * 13
    )


def test_forward_fill_takes_precedence_over_closer_backward_fill(spark):
    assert column(
        carry_observations(series(spark, ph=[2, None, None, None, 8]), ["ph"]), "ph"
    ) == [2, 2, 2, 2, 8]


def test_forward_fill_by_hours_ignores_row_count(spark):
    df = series(spark, hr=[None, 70, None, None], iculos=[1, 2, 14, 15])
    assert column(forward_fill_by_hours(df, ["hr"]), "hr") == [None, 70, 70, None]


def test_global_mean_includes_imputed_values(spark):
    df = series(spark, paciente=[1, 1, 1, 1, 2, 3], hr=[10, None, None, None, None, 40])
    imputed_df = impute_mean(df, ["hr"], ["ph"])
    assert column(imputed_df, "hr") == [10, 10, 10, 10, 16, 40]
    assert column(imputed_df, "ph") == [None] * 6


def test_imputes_labs_within_each_patient_day(spark):
    df = series(
        spark, ph=[2, None, 4, None, None, 9, None], icu_day=[1, 1, 1, 2, 2, None, None]
    )
    assert column(impute_patient_day(df), "ph") == [2, 3, 4, 0, 0, 9, 9]


def test_hourly_grid_merges_duplicates_and_inserts_missing_hours(spark):
    df = series(spark, iculos=[1, 1, 1, 4], hr=[70, 75, None, 90])
    grid_df = hourly_grid(df, ["hr"]).drop("paciente")
    assert sorted(map(tuple, grid_df.collect())) == [
        (1, 3, 75),
        (2, 0, None),
        (3, 0, None),
        (4, 1, 90),
    ]


def test_sirs_thresholds_are_exclusive_and_qsofa_thresholds_inclusive(spark):
    df = series(
        spark,
        temp_c=[38, 35.9, None],
        hr=[90, 91, None],
        resp=[20, 22, None],
        wbc=[12000, 3999, None],
        sbp=[101, 100, None],
    )
    scored_df = with_scores(df)
    assert column(scored_df, "sirs_score") == [0, 4, 0]
    assert column(scored_df, "qsofa_score_partial") == [0, 2, 0]
    assert patient_strata(scored_df).first().stratum == "011"


def test_score_thresholds_are_configurable(spark):
    df = series(spark, hr=[90 + 1e-12], wbc=[8])
    assert column(with_scores(df), "sirs_score") == [2]
    assert column(with_scores(df, IMPUTED_LIMITS), "sirs_hr") == [0]
    assert column(with_scores(df, ScoreLimits(wbc_low=4, wbc_high=12)), "sirs_wbc") == [
        0
    ]
