"""Queries for bedside scores and the patient strata derived from them."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.scores import (
    IMPUTED_LIMITS,
    with_qsofa,
    with_scores,
    with_sirs,
)
from wardlight.operators import cohort, splits
from wardlight.operators.imputation.means import impute_mean, impute_patient_day
from wardlight.operators.metrics import bedside_baselines
from wardlight.queries.shared_sql import (
    CONFUSION_COUNTS,
    F1,
    HOURS,
    impute_patient_day_sql,
    impute_mean_sql,
    bedside_scores_sql,
    strata_sql,
)
from wardlight.runtime import checkpoint_dataframe
from wardlight.schema import LABEL, ROW_KEYS
from wardlight.sources.tables import read_hours, read_table

_SIRS = ("sirs_temp", "sirs_hr", "sirs_rr", "sirs_wbc", "sirs_score")
_QSOFA = ("qsofa_rr", "qsofa_pas", "qsofa_score_partial")
_FLAGS = ("ever_septic", "ever_qsofa", "ever_sirs")

# The mean strategies impute each column independently, so only the score inputs need imputing.
_SCORE_INPUTS = {"vitals": ("temp_c", "hr", "resp", "sbp"), "labs": ("wbc",)}


def _read_score_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_hours(spark, data_dir).select(
        *ROW_KEYS, "icu_day", LABEL, *_SCORE_INPUTS["vitals"], *_SCORE_INPUTS["labs"]
    )


def _scored_after_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_scores(
        impute_mean(_read_score_inputs(spark, data_dir), **_SCORE_INPUTS),
        IMPUTED_LIMITS,
    )


SIRS_SCORE_SQL = f"SELECT row_id, paciente, iculos, {', '.join(_SIRS)} FROM {bedside_scores_sql(HOURS)}"


def sirs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four SIRS flags and their sum for each hourly row."""
    return with_sirs(read_hours(spark, data_dir)).select(*ROW_KEYS, *_SIRS)


QSOFA_PARTIAL_SQL = f"SELECT row_id, paciente, iculos, {', '.join(_QSOFA)} FROM {bedside_scores_sql(HOURS)}"


def qsofa_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two charted qSOFA flags and their sum for each hourly row."""
    return with_qsofa(read_hours(spark, data_dir)).select(*ROW_KEYS, *_QSOFA)


BEDSIDE_SCORES_SQL = f"SELECT row_id, paciente, iculos, {', '.join(_SIRS + _QSOFA)} FROM {bedside_scores_sql(HOURS)}"


def bedside_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SIRS and qSOFA scores for each hourly row, using observed values only."""
    return with_scores(read_hours(spark, data_dir)).select(*ROW_KEYS, *_SIRS, *_QSOFA)


PATIENT_STRATA_SQL = f"SELECT * FROM {strata_sql(HOURS)}"


def patient_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's row count, three "ever" flags and stratum, without imputation."""
    return cohort.patient_strata(with_scores(read_hours(spark, data_dir)))


PATIENT_FLAGS_SQL = f"SELECT paciente, {', '.join(_FLAGS)} FROM {strata_sql(impute_mean_sql(HOURS), 1e-9)}"


def patient_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's three "ever" flags after mean imputation."""
    return cohort.patient_strata(_scored_after_mean_fill(spark, data_dir)).select(
        "paciente", *_FLAGS
    )


STRATUM_CODE_SQL = (
    f"SELECT paciente, stratum FROM {strata_sql(impute_mean_sql(HOURS), 1e-9)}"
)


def stratum_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's stratum after mean imputation, as used for an experiment's stratified split."""
    return cohort.patient_strata(_scored_after_mean_fill(spark, data_dir)).select(
        "paciente", "stratum"
    )


ATTACH_STRATUM_SQL = f"""
    SELECT row_id, paciente, iculos, stratum FROM icu_hours LEFT JOIN {strata_sql(HOURS)} USING (paciente)
"""


def attach_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hourly row to its patient's stratum."""
    return cohort.with_stratum(
        read_hours(spark, data_dir).select(*ROW_KEYS),
        checkpoint_dataframe(patient_strata(spark, data_dir)),
    )


STRATUM_COUNTS_SQL = f"""
    WITH sizes AS (
        SELECT stratum, count(*) AS patients, sum(count(*)) OVER () AS n, 7 * n // 10 AS t
        FROM {strata_sql(impute_mean_sql(HOURS), 1e-9)} GROUP BY stratum
    ), quotas AS (
        SELECT *, t - sum(patients * t // n) OVER () AS left_over,
               row_number() OVER (ORDER BY patients * t % n DESC, stratum) <= left_over AS extra
        FROM sizes
    )
    SELECT stratum, patients, (patients * t // n + extra::INT)::BIGINT AS train_patients,
           patients - train_patients AS test_patients,
           row_number() OVER (ORDER BY patients DESC, stratum)::INT AS frequency_rank
    FROM quotas
"""


def stratum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per stratum after mean imputation, overall and in each set of the 70/30 train/test split."""
    patients = checkpoint_dataframe(
        cohort.patient_strata(_scored_after_mean_fill(spark, data_dir))
    )
    return splits.stratum_counts(splits.split_patients(patients))


_WBC_NORMALIZED_HOURS = f"""
    (SELECT * REPLACE (wbc * coalesce(wbc_factor, 1) AS wbc) FROM {HOURS} LEFT JOIN hospitals USING (hospital_id))
"""

HOSPITAL_STRATA_SQL = f"""
    SELECT hospital_id, stratum, hospital_name, count(*) AS patients,
           count(*) / sum(count(*)) OVER (PARTITION BY hospital_id) AS patient_share
    FROM {strata_sql(_WBC_NORMALIZED_HOURS, by="hospital_id, hospital_name, paciente")} GROUP BY hospital_id, stratum, hospital_name
"""


def hospital_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's stratum distribution, with white blood cell counts normalized to a common unit."""
    return cohort.hospital_strata(
        read_hours(spark, data_dir), read_table(spark, data_dir, "hospitals")
    )


STRATUM_SHIFT_SQL = f"""
    WITH filled AS (
        SELECT 'mean' AS strategy, * FROM {strata_sql(impute_mean_sql(HOURS), 1e-9)}
        UNION ALL SELECT 'custom-mean', * FROM {strata_sql(impute_patient_day_sql(HOURS), 1e-9)}
    )
    SELECT strategy, raw.stratum AS raw_stratum, filled.stratum AS filled_stratum, count(*) AS patients
    FROM filled JOIN {strata_sql(HOURS, 1e-9)} raw USING (paciente) GROUP BY ALL
"""


def stratum_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by their stratum before and after each of the two mean strategies."""
    hours = _read_score_inputs(spark, data_dir)
    imputed = {
        "mean": impute_mean(hours, **_SCORE_INPUTS),
        "custom-mean": impute_patient_day(hours, **_SCORE_INPUTS),
    }
    return cohort.stratum_shift(hours, imputed)


SCORE_BASELINE_METRICS_SQL = f"""
    WITH hours AS (SELECT sepsislabel AS true_label, * FROM {bedside_scores_sql(impute_mean_sql(HOURS), 1e-9)}), calls AS (
        SELECT true_label, 'sirs' AS score_name, sirs_score AS points, unnest([1, 2, 3, 4]) AS cutoff FROM hours
        UNION ALL SELECT true_label, 'qsofa', qsofa_score_partial, unnest([1, 2]) FROM hours
    )
    SELECT score_name, cutoff, {CONFUSION_COUNTS}, tp / nullif(tp + fn, 0) AS sensitivity,
           tn / nullif(tn + fp, 0) AS specificity, {F1} AS f1
    FROM (SELECT *, (points >= cutoff)::INT AS prediction FROM calls) GROUP BY score_name, cutoff
"""


def score_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate SIRS and qSOFA cutoffs as baseline classifiers of the label, after mean imputation."""
    return bedside_baselines(_scored_after_mean_fill(spark, data_dir))
