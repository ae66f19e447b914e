"""SIRS and partial qSOFA bedside scores for hourly records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlight.functions.sql import double, with_columns

# A patient is at risk when either score reaches this threshold.
AT_RISK_THRESHOLD = 2


@dataclass(frozen=True)
class ScoreLimits:
    """Clinical thresholds for SIRS and qSOFA. White blood cell counts are per microlitre.

    A value within ``tolerance`` of a threshold is treated as equal to it.
    """

    fever: float = 38
    hypothermia: float = 36
    sirs_pulse: float = 90
    sirs_breathing: float = 20
    wbc_high: float = 12000
    wbc_low: float = 4000
    qsofa_breathing: float = 22
    qsofa_systolic: float = 100
    tolerance: float = 0.0


MEASURED_LIMITS = ScoreLimits()

# An imputed value that should equal a threshold can differ from it due to floating-point rounding.
IMPUTED_LIMITS = ScoreLimits(tolerance=1e-9)


def _with_score(
    hourly_df: DataFrame, score_col: str, conditions: dict[str, str]
) -> DataFrame:
    flagged_df = with_columns(
        hourly_df,
        {name: f"if({condition}, 1, 0)" for name, condition in conditions.items()},
    )
    return with_columns(flagged_df, {score_col: " + ".join(conditions)})


def with_sirs(hourly_df: DataFrame, limits: ScoreLimits = MEASURED_LIMITS) -> DataFrame:
    """Add the four SIRS flags and their sum, ``sirs_score``. Thresholds are exclusive, and nulls never set a flag."""

    def above(column: str, limit: float) -> str:
        return f"{column} > {double(limit + limits.tolerance)}"

    def below(column: str, limit: float) -> str:
        return f"{column} < {double(limit - limits.tolerance)}"

    conditions = {
        "sirs_temp": f"{above('temp_c', limits.fever)} OR {below('temp_c', limits.hypothermia)}",
        "sirs_hr": above("hr", limits.sirs_pulse),
        "sirs_rr": above("resp", limits.sirs_breathing),
        "sirs_wbc": f"{above('wbc', limits.wbc_high)} OR {below('wbc', limits.wbc_low)}",
    }
    return _with_score(hourly_df, "sirs_score", conditions)


def with_qsofa(
    hourly_df: DataFrame, limits: ScoreLimits = MEASURED_LIMITS
) -> DataFrame:
    """Add two qSOFA flags and their sum, ``qsofa_score_partial``. Thresholds are inclusive.

    The score is partial because its third criterion, altered mental state, is not recorded.
    """
    conditions = {
        "qsofa_rr": f"resp >= {double(limits.qsofa_breathing - limits.tolerance)}",
        "qsofa_pas": f"sbp <= {double(limits.qsofa_systolic + limits.tolerance)}",
    }
    return _with_score(hourly_df, "qsofa_score_partial", conditions)


def with_scores(
    hourly_df: DataFrame, limits: ScoreLimits = MEASURED_LIMITS
) -> DataFrame:
    """Add the flags and totals for both SIRS and qSOFA."""
    return with_qsofa(with_sirs(hourly_df, limits), limits)
