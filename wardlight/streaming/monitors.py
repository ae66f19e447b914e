"""Streaming aggregations over the hourly feed and the prediction log.

Each aggregation is independent of row order, so late data, micro-batch boundaries and restarts do not
affect the result. Inputs are raw streams that still contain their missing-value markers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlight.functions.confusion import is_binary
from wardlight.functions.missing import markers_to_null
from wardlight.functions.scores import with_scores
from wardlight.functions.sql import aliased_exprs, with_columns
from wardlight.operators.cohort import RISK_CONDITIONS, first_hours_at_risk
from wardlight.operators.metrics import confusion_metrics
from wardlight.operators.series import CARRY_LIMIT
from wardlight.schema import LABS
from wardlight.streaming.feed import (
    StreamJob,
    deduplicate_stream,
    materialize_aggregate,
)

_BOARD_READINGS = ("temp_c", "hr", "resp", "sbp", "wbc")


def track_patient_strata(hourly_df: DataFrame, output_dir: str) -> StreamJob:
    """Track each patient's row count, first hours at risk and stratum."""
    return materialize_aggregate(
        first_hours_at_risk(with_scores(markers_to_null(hourly_df))),
        ["paciente"],
        output_dir,
    )


def track_bedside_board(hourly_df: DataFrame, output_dir: str) -> StreamJob:
    """Track each patient's latest non-null readings and the scores derived from them.

    The white blood cell count is carried forward for at most CARRY_LIMIT hours; vitals never expire.
    """
    latest_exprs = {
        c: f"max(if({c} IS NULL, NULL, struct(iculos, row_id, {c} AS reading)))"
        for c in _BOARD_READINGS
    }
    latest_df = (
        markers_to_null(hourly_df)
        .groupBy("paciente")
        .agg(*aliased_exprs({"last_hour": "max(iculos)"} | latest_exprs))
    )
    reading_exprs = {c: f"{c}.reading" for c in _BOARD_READINGS}
    reading_exprs["wbc"] = (
        f"if(bigint(last_hour) - wbc.iculos <= {CARRY_LIMIT}, wbc.reading, NULL)"
    )
    board_df = with_scores(with_columns(latest_df, reading_exprs)).select(
        *latest_df.columns, "sirs_score", "qsofa_score_partial"
    )
    return materialize_aggregate(board_df, ["paciente"], output_dir)


def track_daily_means(hourly_df: DataFrame, output_dir: str) -> StreamJob:
    """Track lab means per patient-day, matching the fill values of the patient-day imputation strategy."""
    agg_exprs = {
        "n_rows": "count(*)",
        "labs_observed": " + ".join(f"int(avg({c}) IS NOT NULL)" for c in LABS),
        **{c: f"coalesce(avg({c}), 0D)" for c in LABS},
    }
    group_keys = ["paciente", "icu_day"]
    return materialize_aggregate(
        markers_to_null(hourly_df).groupBy(*group_keys).agg(*aliased_exprs(agg_exprs)),
        group_keys,
        output_dir,
    )


def track_hospital_alerts(hourly_df: DataFrame, output_dir: str) -> StreamJob:
    """Track exact counts of rows, SIRS and qSOFA alerts, and distinct alerted patients per hospital and calendar day."""
    group_keys = ["hospital_id", "chart_date"]
    risk_flags_df = with_scores(
        markers_to_null(hourly_df.filter("charted_at IS NOT NULL"))
    ).selectExpr(
        "hospital_id",
        "date(charted_at) AS chart_date",
        "paciente",
        f"{RISK_CONDITIONS['sirs']} AS sirs",
        f"{RISK_CONDITIONS['qsofa']} AS qsofa",
    )
    # Structured Streaming has no exact distinct count. Union in each patient's first alert of the day as a
    # separate event, which keeps one small state entry per patient instead of a growing set per hospital.
    alerts_df = risk_flags_df.filter("sirs OR qsofa").select(*group_keys, "paciente")
    first_alerts_df = deduplicate_stream(alerts_df).withColumn("first_alert", lit(True))
    count_exprs = {
        "n_rows": "count_if(first_alert IS NULL)",
        "sirs_rows": "count_if(sirs)",
        "qsofa_rows": "count_if(qsofa)",
        "alerted_patients": "count(first_alert)",
    }
    events_df = risk_flags_df.unionByName(first_alerts_df, allowMissingColumns=True)
    return materialize_aggregate(
        events_df.groupBy(*group_keys).agg(*aliased_exprs(count_exprs)),
        group_keys,
        output_dir,
    )


def track_weekly_run_metrics(predictions_df: DataFrame, output_dir: str) -> StreamJob:
    """Track confusion counts, accuracy and F1 per run and week, deduplicating rows however late they arrive."""
    valid_df = predictions_df.filter(
        f"scored_at IS NOT NULL AND {is_binary('true_label', 'prediction')}"
    )
    # The state store compares keys byte by byte, so normalize NaN and negative zero to make equal scores match.
    deduped_df = deduplicate_stream(
        with_columns(valid_df, {"score": "nanvl(score + 0D, double('NaN'))"})
    )
    with_week_df = with_columns(
        deduped_df, {"week_start": "trunc(date(scored_at), 'week')"}
    )
    return materialize_aggregate(
        confusion_metrics(with_week_df, ["run_id", "week_start"]),
        ["run_id", "week_start"],
        output_dir,
    )
