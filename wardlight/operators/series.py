"""Imputation and gap statistics for each patient's time series. Values never propagate between patients.

All operators expect missing values to be null, preserve other columns, and shuffle the rows once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlight.functions.sql import case_when, name_at, aliased_exprs, with_columns
from wardlight.operators import ordering
from wardlight.operators.ordering import POSITION, Scan
from wardlight.operators.reshape import (
    MEASURE_NO,
    cells,
    reindex_by_measure,
    with_measure_names,
)
from wardlight.schema import LABEL, LABS, MEASURES, SERIES_ORDER, VITALS

# Default fill limit: how far from its observation a lab result is still considered valid.
CARRY_LIMIT = 12


def _last_known_scans(
    columns: Sequence[str], position_expr: str = POSITION
) -> dict[str, Scan]:
    """Build scans for each column's last non-null value at or before a row, and ``position_expr`` at that value."""
    value_scans = {f"{c}_before": ordering.last_known(c) for c in columns}
    return value_scans | {
        f"{c}_before_at": ordering.last_known(f"if({c} IS NULL, NULL, {position_expr})")
        for c in columns
    }


def _next_known_scans(columns: Sequence[str]) -> dict[str, Scan]:
    """Build scans for each column's first non-null value at or after a row, and the position of that value."""
    value_scans = {f"{c}_after": ordering.next_known(c) for c in columns}
    return value_scans | {
        f"{c}_after_at": ordering.next_known(f"if({c} IS NULL, NULL, {POSITION})")
        for c in columns
    }


def _with_neighbours(
    hours: DataFrame, columns: Sequence[str], **extra_scans: Scan
) -> DataFrame:
    scans = _last_known_scans(columns) | extra_scans | _next_known_scans(columns)
    return ordering.scan(hours, ["paciente"], SERIES_ORDER, scans, numbered=True)


def _interpolate_expr(c: str) -> str:
    numerator = f"({c}_after - {c}_before) * ({POSITION} - {c}_before_at)"
    return case_when(
        (f"{c} IS NOT NULL", c),
        (f"{c}_before IS NULL", f"{c}_after"),
        (f"{c}_after IS NULL", f"{c}_before"),
        otherwise=f"{c}_before + {numerator} / ({c}_after_at - {c}_before_at)",
    )


def _within_forward_limit(c: str, limit: int) -> str:
    return f"{POSITION} - {c}_before_at <= {limit}"


def _within_backward_limit(c: str, limit: int) -> str:
    return f"{c}_after_at - {POSITION} <= {limit}"


def _carry_expr(c: str, forward: int, backward: int) -> str:
    forward_cases = (
        [(_within_forward_limit(c, forward), f"{c}_before")] if forward else []
    )
    backward_cases = (
        [(_within_backward_limit(c, backward), f"{c}_after")] if backward else []
    )
    return case_when(*forward_cases, *backward_cases, otherwise=c)


def fill_series(
    hours: DataFrame,
    vitals: Sequence[str] = VITALS,
    labs: Sequence[str] = LABS,
    *,
    forward: int = CARRY_LIMIT,
    backward: int = CARRY_LIMIT,
) -> DataFrame:
    """Apply :func:`interpolate` to the vitals and :func:`carry_observations` to the labs in a single pass."""
    fill_exprs = {c: _interpolate_expr(c) for c in vitals} | {
        c: _carry_expr(c, forward, backward) for c in labs
    }
    return with_columns(_with_neighbours(hours, list(fill_exprs)), fill_exprs).select(
        hours.columns
    )


def interpolate(hours: DataFrame, columns: Sequence[str] = VITALS) -> DataFrame:
    """Linearly interpolate gaps of any length by row position. Leading and trailing nulls take the nearest value."""
    return fill_series(hours, vitals=columns, labs=())


def carry_observations(
    hours: DataFrame,
    columns: Sequence[str] = LABS,
    *,
    forward: int = CARRY_LIMIT,
    backward: int = CARRY_LIMIT,
) -> DataFrame:
    """Forward-fill observed values up to ``forward`` rows, then backward-fill up to ``backward`` rows.

    Forward fill takes precedence where both apply, and imputed values are never propagated further.
    """
    return fill_series(
        hours, vitals=(), labs=columns, forward=forward, backward=backward
    )


def forward_fill_by_hours(
    hours: DataFrame, columns: Sequence[str] = MEASURES, max_age: int = CARRY_LIMIT
) -> DataFrame:
    """Forward-fill with values at most ``max_age`` hours old. Only past values are used, to avoid look-ahead bias."""
    with_last_known = ordering.scan(
        hours, ["paciente"], SERIES_ORDER, _last_known_scans(columns, "bigint(iculos)")
    )
    fill_exprs = {
        c: f"if(iculos - {c}_before_at <= {max_age}, {c}_before, NULL)" for c in columns
    }
    return with_columns(with_last_known, fill_exprs).select(hours.columns)


def hourly_grid(
    hours: DataFrame, columns: Sequence[str] = (*MEASURES, LABEL)
) -> DataFrame:
    """Resample to one row per hour from each patient's first hour to the last, so row limits equal hour limits.

    Duplicate rows for an hour are merged by taking the latest non-null value of each column. Missing hours
    become rows of nulls with ``source_rows`` set to 0.
    """
    latest_aggs = {c: f"max_by({c}, if({c} IS NULL, NULL, row_id))" for c in columns}
    deduplicated = hours.groupBy("paciente", "iculos").agg(
        *aliased_exprs({"source_rows": "count(*)"} | latest_aggs)
    )
    intervals = ordering.scan(
        deduplicated,
        ["paciente"],
        ["iculos"],
        {"_next_hour": ordering.next_row("iculos")},
    )
    grid = intervals.selectExpr(
        "*", "explode(sequence(iculos, coalesce(_next_hour - 1, iculos))) AS _hour"
    )
    return grid.selectExpr(
        "paciente",
        "_hour AS iculos",
        "if(_hour = iculos, source_rows, 0) AS source_rows",
        *(f"if(_hour = iculos, {c}, NULL) AS {c}" for c in columns),
    )


def gap_lengths(hours: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Count gaps (consecutive nulls) and affected patients by measure, gap kind and length in rows."""
    gap_kinds = ("inner", "trailing", "leading", "whole")

    def encode_gap(c: str) -> str:
        """Pack the length and kind of a gap starting at this row into one integer to keep the wide projection small."""
        kind = f"if({c}_before_at IS NULL, 2, 0) | if({c}_after_at IS NULL, 1, 0)"
        length = (
            f"if({c}_after_at IS NULL, _series_rows + 1, {c}_after_at) - {POSITION}"
        )
        return f"if({c}_before_at <=> nullif({POSITION} - 1, 0), shiftleft({length}, 2) | {kind}, NULL)"

    neighbours_df = _with_neighbours(
        hours, measures, _series_rows=ordering.group_sum("1L")
    )
    gaps = cells(neighbours_df, ["paciente"], measures, encode_gap).filter(
        "cell IS NOT NULL"
    )
    counts = gaps.groupBy(MEASURE_NO, "cell").agg(
        *aliased_exprs({"gaps": "count(*)", "patients": "count(DISTINCT paciente)"})
    )
    return with_measure_names(counts, measures).selectExpr(
        "measure",
        f"{name_at(gap_kinds, 'int(cell % 4)')} AS gap_kind",
        "cell DIV 4 AS gap_rows",
        "gaps",
        "patients",
    )


def fill_sources(
    hours: DataFrame,
    vitals: Sequence[str] = VITALS,
    labs: Sequence[str] = LABS,
    limit: int = CARRY_LIMIT,
) -> DataFrame:
    """Count, per measure, the values supplied by each stage of the mean imputation strategy."""
    stages = ("n_observed", "n_interpolated", "n_forward", "n_backward")

    def build_stage_expr(c: str) -> str:
        has_previous = f"{c}_before_at IS NOT NULL"
        has_next = f"{c}_after_at IS NOT NULL"
        if c in vitals:
            conditions = (
                f"{c} IS NOT NULL",
                f"{has_previous} AND {has_next}",
                has_previous,
                has_next,
            )
        else:
            conditions = (
                f"{c} IS NOT NULL",
                "false",
                _within_forward_limit(c, limit),
                _within_backward_limit(c, limit),
            )
        return case_when(*zip(conditions, range(len(stages))))

    measures = (*vitals, *labs)
    count_aggs = {
        name: f"count_if(cell = {stage})" for stage, name in enumerate(stages)
    }
    stage_counts = (
        cells(_with_neighbours(hours, measures), [], measures, build_stage_expr)
        .groupBy(MEASURE_NO)
        .agg(*aliased_exprs(count_aggs | {"n_left": "count_if(cell IS NULL)"}))
        .selectExpr(
            MEASURE_NO,
            *stages,
            "if(n_observed > 0, n_left, 0) AS n_table_mean",
            "if(n_observed > 0, 0, n_left) AS n_unfilled",
        )
    )
    return reindex_by_measure(stage_counts, measures)
