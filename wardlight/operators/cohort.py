"""Stratify patients by whether they were ever septic, ever had qSOFA >= 2 and ever had SIRS >= 2."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from wardlight.functions.scores import AT_RISK_THRESHOLD, IMPUTED_LIMITS, with_scores
from wardlight.functions.sql import aliased_exprs, with_columns
from wardlight.operators.joins import attach
from wardlight.operators.reshape import union_with_labels
from wardlight.schema import LABEL

# SQL predicates on an hourly record, one per digit of the stratum code, in digit order.
RISK_CONDITIONS = {
    "septic": f"{LABEL} >= 1",
    "qsofa": f"qsofa_score_partial >= {AT_RISK_THRESHOLD}",
    "sirs": f"sirs_score >= {AT_RISK_THRESHOLD}",
}


def stratum_code(conditions: Iterable[str]) -> str:
    """Build a SQL expression for a string with one binary digit per condition, such as ``'011'``."""
    digits = (f"if({condition}, '1', '0')" for condition in conditions)
    return f"concat({', '.join(digits)})"


def patient_strata(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the row count, three risk flags and ``stratum``, grouped by patient and any ``group_cols``.

    A score must reach its threshold within a single hour, but the flags may come from different hours.
    """
    flags = {
        f"ever_{name}": f"max(if({condition}, 1, 0))"
        for name, condition in RISK_CONDITIONS.items()
    }
    patients_df = scored_df.groupBy(*group_cols, "paciente").agg(
        *aliased_exprs({"n_rows": "count(*)"} | flags)
    )
    return with_columns(
        patients_df, {"stratum": stratum_code(f"{flag} = 1" for flag in flags)}
    )


def first_hours_at_risk(scored_df: DataFrame) -> DataFrame:
    """Return each patient's stratum and the first hour each risk condition was met. Supports streaming input."""
    first_hours = {
        f"first_{name}_hour": f"min(if({condition}, iculos, NULL))"
        for name, condition in RISK_CONDITIONS.items()
    }
    patients_df = scored_df.groupBy("paciente").agg(
        *aliased_exprs({"n_rows": "count(*)"} | first_hours)
    )
    return with_columns(
        patients_df,
        {"stratum": stratum_code(f"{column} IS NOT NULL" for column in first_hours)},
    )


def with_stratum(df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Add the patient's ``stratum`` to each row, or null if the patient is not in ``patients_df``."""
    return attach(df, patients_df.select("paciente", "stratum"), ["paciente"])


def hospital_strata(hourly_df: DataFrame, hospitals_df: DataFrame) -> DataFrame:
    """Count patients by hospital and stratum, after converting white blood cell counts to cells per microlitre.

    A transferred patient is stratified separately in each hospital, using only the hours spent there.
    """
    joined_df = attach(
        hourly_df, hospitals_df.select("hospital_id", "wbc_factor"), ["hospital_id"]
    )
    scored_df = with_scores(
        with_columns(joined_df, {"wbc": "wbc * coalesce(wbc_factor, 1)"})
    )
    counts_df = (
        patient_strata(scored_df, ["hospital_id"])
        .groupBy("hospital_id", "stratum")
        .count()
    )
    return counts_df.join(hospitals_df, "hospital_id", "left").selectExpr(
        "hospital_id",
        "stratum",
        "hospital_name",
        "count AS patients",
        "count / sum(count) OVER (PARTITION BY hospital_id) AS patient_share",
    )


def stratum_shift(
    hourly_df: DataFrame, imputed_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count patients by their stratum before and after each imputation. ``imputed_dfs`` is keyed by strategy."""
    before_df = patient_strata(with_scores(hourly_df, IMPUTED_LIMITS)).selectExpr(
        "paciente", "stratum AS raw_stratum"
    )
    after_df = patient_strata(
        with_scores(union_with_labels(imputed_dfs, "strategy"), IMPUTED_LIMITS),
        ["strategy"],
    )
    transitions_df = after_df.withColumnRenamed("stratum", "filled_stratum").join(
        before_df, "paciente"
    )
    return transitions_df.groupBy("strategy", "raw_stratum", "filled_stratum").agg(
        count("*").alias("patients")
    )
