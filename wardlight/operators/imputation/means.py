"""Mean-based imputation strategies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardlight.functions.sql import double, case_when, with_columns
from wardlight.operators import ordering
from wardlight.operators.series import CARRY_LIMIT, fill_series
from wardlight.runtime import checkpoint_dataframe
from wardlight.schema import LABS, MEASURES, SERIES_ORDER, VITALS


def column_means(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return one row with the mean of each column's observed values, or null for an all-null column."""
    return df.selectExpr(*(f"avg({c}) AS {c}" for c in columns))


def fill_constants(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in each specified column with its constant from ``fill_values``."""
    return with_columns(
        df,
        {
            c: f"if({c} IS NULL, {double(value)}, {c})"
            for c, value in fill_values.items()
        },
    )


def fill_means(
    df: DataFrame,
    columns: Sequence[str] = MEASURES,
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls with column means. Pass the training set as ``learn_from`` to avoid test data leakage."""
    means = column_means(df if learn_from is None else learn_from, columns).first()
    return fill_constants(df, means.asDict())


def impute_mean(
    hours: DataFrame,
    vitals: Sequence[str] = VITALS,
    labs: Sequence[str] = LABS,
    *,
    fill_limit: int = CARRY_LIMIT,
) -> DataFrame:
    """Interpolate vitals, forward- and backward-fill labs, and fill the remaining nulls with global means.

    The means are computed after the time series fills, so they include imputed values.
    """
    filled_df = checkpoint_dataframe(
        fill_series(hours, vitals, labs, forward=fill_limit, backward=fill_limit)
    )
    return fill_means(filled_df, (*vitals, *labs))


def impute_patient_day(
    hours: DataFrame,
    vitals: Sequence[str] = VITALS,
    labs: Sequence[str] = LABS,
    *,
    fill_value: float = 0.0,
) -> DataFrame:
    """Impute nulls within each patient-day, falling back to ``fill_value``.

    Vitals use the mean of the two adjacent rows, provided both exist and the next value is non-null. A null
    previous value is treated as ``fill_value``, so ``90, null, null, 100`` becomes
    ``90, 0, 50, 100``. Labs use the daily mean. A patient's rows with a null ``icu_day`` form their own group.
    """
    default = double(fill_value)
    scans = {"_previous_id": ordering.previous_row("row_id")}
    fill_exprs = {}
    for c in vitals:
        scans |= {
            f"{c}_previous": ordering.previous_row(c),
            f"{c}_next": ordering.next_row(c),
        }
        lacks_neighbour = f"_previous_id IS NULL OR {c}_next IS NULL"
        adjacent_mean = (
            f"(if({c}_previous IS NULL, {default}, {c}_previous) + {c}_next) * 0.5D"
        )
        fill_exprs[c] = case_when(
            (f"{c} IS NOT NULL", c), (lacks_neighbour, default), otherwise=adjacent_mean
        )
    for c in labs:
        scans[f"{c}_mean"] = ordering.group_mean(c)
        fill_exprs[c] = case_when(
            (f"{c} IS NOT NULL", c),
            (f"{c}_mean IS NULL", default),
            otherwise=f"{c}_mean",
        )
    windowed_df = ordering.scan(hours, ["paciente", "icu_day"], SERIES_ORDER, scans)
    return with_columns(windowed_df, fill_exprs).select(hours.columns)
