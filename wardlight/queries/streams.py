"""Streaming jobs that run until all available input has been processed.

Rerunning a job with the same ``folder`` resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.missing import markers_to_null
from wardlight.models.classifier import BoostedTrees, BoostedTreesModel, fit_once
from wardlight.models.settings import QUICK
from wardlight.queries.intake import JUDGED_LINES_SQL
from wardlight.queries.models import load_raw_features
from wardlight.queries.shared_sql import (
    OBSERVATION_SELECT_LIST,
    CONFUSION_COUNTS,
    F1,
    HOURS,
    KEYS_AND_MEASURES,
    UPDATED_HOURS,
    normalize_nulls_sql,
    each,
    bedside_scores_sql,
    impute_series_sql,
)
from wardlight.runtime import create_scratch_dir
from wardlight.schema import (
    OBSERVATION_COLUMNS,
    DELIVERY_TYPES,
    HOUR_TYPES,
    LABS,
    PREDICTION_TYPES,
    ROW_KEYS,
    UPDATE_TYPES,
)
from wardlight.sources.tables import read_table, stream_table
from wardlight.streaming import loaders, monitors


def _stream_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "icu_hours", HOUR_TYPES)


def _resolve_job_dir(spark: SparkSession, folder: str | None) -> str:
    return folder or create_scratch_dir(spark, "stream")


STREAM_INGEST_EXPORTS_SQL = f"""
    SELECT file_id, count(line_no) FILTER (reason IS NULL) AS accepted_lines, count(reason) AS rejected_lines,
           count(DISTINCT try_cast(paciente AS BIGINT)) FILTER (reason IS NULL) AS patients
    FROM export_files LEFT JOIN {JUDGED_LINES_SQL} USING (file_id) GROUP BY file_id
"""


def stream_ingest_exports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest each CSV export exactly once as it arrives and return the ingestion log."""
    files_df = stream_table(spark, data_dir, "export_files", DELIVERY_TYPES)
    return loaders.ingest_deliveries(
        files_df, _resolve_job_dir(spark, folder)
    ).catch_up()


STREAM_UPSERT_HOURS_SQL = f"SELECT {OBSERVATION_SELECT_LIST}, update_id FROM {normalize_nulls_sql(UPDATED_HOURS)}"


def stream_upsert_hours(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert observations from a stream that may contain out-of-order and duplicate updates."""
    updates_df = stream_table(spark, data_dir, "hour_updates", UPDATE_TYPES)
    current_df = loaders.upsert_hours(
        updates_df,
        read_table(spark, data_dir, "icu_hours"),
        _resolve_job_dir(spark, folder),
    ).catch_up()
    return markers_to_null(current_df.select(*OBSERVATION_COLUMNS, "update_id"))


STREAM_FILL_SERIES_SQL = f"SELECT {KEYS_AND_MEASURES} FROM {impute_series_sql(HOURS)}"


def stream_fill_series(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Interpolate vitals and forward/backward-fill labs, recomputing them when late rows arrive."""
    return loaders.impute_series_stream(
        _stream_hours(spark, data_dir), _resolve_job_dir(spark, folder)
    ).catch_up()


STREAM_PATIENT_STRATA_SQL = f"""
    SELECT paciente, count(*) AS n_rows, min(iculos) FILTER (sepsislabel >= 1) AS first_septic_hour,
           min(iculos) FILTER (qsofa_score_partial >= 2) AS first_qsofa_hour,
           min(iculos) FILTER (sirs_score >= 2) AS first_sirs_hour,
           concat({each("(first_{c}_hour IS NOT NULL)::INT", ["septic", "qsofa", "sirs"])}) AS stratum
    FROM {bedside_scores_sql(HOURS)} GROUP BY paciente
"""


def stream_patient_strata(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each patient's stratum and first positive hour for sepsis, qSOFA and SIRS."""
    return monitors.track_patient_strata(
        _stream_hours(spark, data_dir), _resolve_job_dir(spark, folder)
    ).catch_up()


_LATEST = "arg_max({c}, (iculos, row_id)) FILTER ({c} IS NOT NULL)"
_LATEST_READINGS = f"""(
    SELECT paciente, max(iculos) AS last_hour, {each(_LATEST + " AS {c}", ["temp_c", "hr", "resp", "sbp"])},
           if(last_hour - max(iculos) FILTER (wbc IS NOT NULL) <= 12, {_LATEST.format(c="wbc")}, NULL) AS wbc
    FROM {HOURS} GROUP BY paciente
)"""

STREAM_BEDSIDE_BOARD_SQL = f"""
    SELECT paciente, last_hour, temp_c, hr, resp, sbp, wbc, sirs_score, qsofa_score_partial
    FROM {bedside_scores_sql(_LATEST_READINGS)}
"""


def stream_bedside_board(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each patient's latest readings and the resulting SIRS and qSOFA scores."""
    return monitors.track_bedside_board(
        _stream_hours(spark, data_dir), _resolve_job_dir(spark, folder)
    ).catch_up()


STREAM_DAY_MEANS_SQL = f"""
    SELECT paciente, icu_day, count(*) AS n_rows, {each("(count({c}) > 0)::INT", LABS, " + ")} AS labs_observed,
           {each("coalesce(avg({c}), 0) AS {c}", LABS)}
    FROM {HOURS} GROUP BY paciente, icu_day
"""


def stream_day_means(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain running lab means for each patient-day."""
    return monitors.track_daily_means(
        _stream_hours(spark, data_dir), _resolve_job_dir(spark, folder)
    ).catch_up()


STREAM_HOSPITAL_ALERTS_SQL = f"""
    SELECT hospital_id, charted_at::DATE AS chart_date, count(*) AS n_rows,
           count(*) FILTER (sirs_score >= 2) AS sirs_rows,
           count(*) FILTER (qsofa_score_partial >= 2) AS qsofa_rows,
           count(DISTINCT paciente) FILTER (sirs_score >= 2 OR qsofa_score_partial >= 2) AS alerted_patients
    FROM {bedside_scores_sql(HOURS)} WHERE charted_at IS NOT NULL GROUP BY ALL
"""


def stream_hospital_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count SIRS and qSOFA alerts per hospital and calendar day, including late-arriving rows."""
    return monitors.track_hospital_alerts(
        _stream_hours(spark, data_dir), _resolve_job_dir(spark, folder)
    ).catch_up()


STREAM_RUN_METRICS_SQL = f"""
    SELECT run_id, date_trunc('week', scored_at)::DATE AS week_start, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy,
           {F1} AS f1
    FROM (SELECT DISTINCT * FROM test_predictions)
    WHERE scored_at IS NOT NULL AND true_label IN (0, 1) AND prediction IN (0, 1) GROUP BY run_id, week_start
"""


def stream_run_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute weekly confusion counts and F1 per model run, deduplicating redelivered predictions."""
    predictions_df = stream_table(spark, data_dir, "test_predictions", PREDICTION_TYPES)
    return monitors.track_weekly_run_metrics(
        predictions_df, _resolve_job_dir(spark, folder)
    ).catch_up()


def stream_model_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score holdout rows as they arrive and join the same saved model's batch scores for comparison.

    The model is fitted on the first run only, so a resumed stream scores with the same one.
    """
    job_dir = _resolve_job_dir(spark, folder)
    features_df = load_raw_features(spark, data_dir)
    model_path = fit_once(
        BoostedTrees(QUICK), features_df.filter("NOT held_out"), job_dir
    )
    holdout_df = read_table(spark, data_dir, "holdout_patients")
    stream_scores_df = loaders.score_hours(
        _stream_hours(spark, data_dir), model_path, job_dir, holdout_df
    ).catch_up()
    batch_scores_df = BoostedTreesModel.load(model_path).transform(
        features_df.filter("held_out")
    )
    comparison_df = stream_scores_df.join(
        batch_scores_df.selectExpr("row_id", "score AS batch_score"), "row_id", "left"
    )
    return comparison_df.select(*ROW_KEYS, "score", "batch_score", "prediction")
