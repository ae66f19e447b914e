"""Classification metrics for predicted labels.

Operators read ``true_label`` and ``prediction``. A row is counted when both are 0 or 1, including duplicates.
``by`` lists the columns that identify a run; if it is empty, the whole table is treated as one run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from wardlight.functions.confusion import (
    ACCURACY,
    CELLS,
    F1,
    cell_counts,
    f1_sql,
    is_binary,
)
from wardlight.functions.sql import array, aliased_exprs, with_columns
from wardlight.schema import LABEL

_HAS_BINARY_LABELS = is_binary("true_label", "prediction")
_CONFUSION_SUMS = {cell: f"sum({cell})" for cell in CELLS}

# Maps each bedside score to its column name and maximum value.
_BEDSIDE_SCORES = {"sirs": ("sirs_score", 4), "qsofa": ("qsofa_score_partial", 2)}


def confusion_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn``, ``tp``, ``accuracy`` and ``f1`` per run. Also supports streaming input."""
    return with_columns(
        predictions.groupBy(*by).agg(*aliased_exprs(cell_counts())),
        {"accuracy": ACCURACY, "f1": F1},
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per run, one for each pair of true and predicted labels, including zero counts."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (true_label, prediction, n_rows)"
    return confusion_metrics(predictions, by).selectExpr(*by, stack_expr)


def patient_confusion_metrics(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute patient-level metrics per run. A patient's label or prediction is positive if it is in any hour.

    Lead time runs from the first positive prediction to the first positive label, and is negative for late detection.
    """
    patient_aggs = {
        "true_label": "max(true_label)",
        "prediction": "max(prediction)",
        "lead": "bigint(min(if(true_label = 1, iculos, NULL))) - min(if(prediction = 1, iculos, NULL))",
    }
    patients = (
        predictions.filter(_HAS_BINARY_LABELS)
        .groupBy(*by, "paciente")
        .agg(*aliased_exprs(patient_aggs))
    )
    lead_aggs = {
        "flagged_in_time": "count_if(lead >= 0)",
        "mean_lead_hours": "avg(lead)",
    }
    return (
        patients.groupBy(*by)
        .agg(*aliased_exprs(cell_counts() | lead_aggs))
        .selectExpr(*by, *CELLS, f"{F1} AS f1", *lead_aggs)
    )


def confusion_by_stratum(
    predictions: DataFrame, patients: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and F1 per run and stratum. Patients missing from ``patients`` get ``'unknown'``."""
    per_patient = (
        predictions.filter(_HAS_BINARY_LABELS)
        .groupBy(*by, "paciente")
        .agg(*aliased_exprs(cell_counts()))
    )
    with_stratum = per_patient.join(
        patients.select("paciente", "stratum"), "paciente", "left"
    ).fillna({"stratum": "unknown"})
    totals = with_stratum.groupBy(*by, "stratum").agg(
        *aliased_exprs({"patients": "count(*)"} | _CONFUSION_SUMS)
    )
    return with_columns(totals, {"f1": F1})


def leaderboard(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank the registered ``runs`` of each experiment by F1. Runs without predictions get a null F1 and rank."""
    scores = confusion_metrics(
        predictions.filter(_HAS_BINARY_LABELS), ["run_id"]
    ).selectExpr("run_id", "tn + fp + fn + tp AS n_rows", "f1")
    rank_window = "OVER (PARTITION BY experiment ORDER BY f1 DESC NULLS LAST)"
    rank_exprs = {
        "n_rows": "coalesce(n_rows, 0)",
        "f1_rank": f"if(f1 IS NULL, NULL, rank() {rank_window})",
        "best_f1": f"if(f1 IS NULL, NULL, max(f1) {rank_window})",
    }
    return with_columns(runs.join(scores, "run_id", "left"), rank_exprs)


def fold_scores(predictions: DataFrame, *, weighted: bool = True) -> DataFrame:
    """Compute F1 per ``run_id``, ``candidate_no`` and ``fold_no`` from out-of-fold predictions.

    If ``weighted``, positive rows get the class weight used in training: the ratio of negatives to positives
    across all of the candidate's folds.
    """
    folds = (
        predictions.filter(_HAS_BINARY_LABELS)
        .groupBy("run_id", "candidate_no", "fold_no")
        .agg(*aliased_exprs(cell_counts()))
    )
    candidate_window = "OVER (PARTITION BY run_id, candidate_no)"
    class_ratio = f"coalesce(try_divide(nullif(sum(tn + fp) {candidate_window}, 0), sum(fn + tp) {candidate_window}), 1D)"
    weighted_folds = with_columns(folds, {"weight": class_ratio if weighted else "1D"})
    return weighted_folds.selectExpr(
        "run_id",
        "candidate_no",
        "fold_no",
        f"{f1_sql('weight * tp', 'fp', 'weight * fn')} AS f1",
    )


def rank_candidates(folds: DataFrame) -> DataFrame:
    """Average :func:`fold_scores` into ``cv_f1`` and mark each run's best candidate as ``chosen``.

    Only candidates with every fold of their run are eligible. Ties at nine decimals go to the lowest ``candidate_no``.
    """
    candidates = folds.groupBy("run_id", "candidate_no").agg(
        *aliased_exprs({"n_folds": "int(count(*))", "cv_f1": "avg(f1)"})
    )
    run_folds = folds.groupBy("run_id").agg(
        count_distinct("fold_no").alias("run_folds")
    )
    with_completeness = with_columns(
        candidates.join(run_folds, "run_id"), {"is_complete": "n_folds = run_folds"}
    )
    rank_expr = "row_number() OVER (PARTITION BY run_id ORDER BY is_complete DESC, round(cv_f1, 9) DESC, candidate_no)"
    return with_columns(
        with_completeness.drop("run_folds"),
        {"chosen": f"is_complete AND {rank_expr} = 1"},
    )


def bedside_baselines(scored_df: DataFrame) -> DataFrame:
    """Evaluate every SIRS and qSOFA cutoff as a classifier of the label, to give baselines for trained models."""
    rules = []
    for name, (column, max_score) in _BEDSIDE_SCORES.items():
        for cutoff in range(1, max_score + 1):
            counts = cell_counts(LABEL, f"int({column} >= {cutoff})")
            fields = ", ".join(f"{count} AS {cell}" for cell, count in counts.items())
            rules.append(
                f"struct('{name}' AS score_name, {cutoff} AS cutoff, {fields})"
            )
    metric_exprs = {
        "sensitivity": "try_divide(tp, tp + fn)",
        "specificity": "try_divide(tn, tn + fp)",
        "f1": F1,
    }
    return with_columns(
        scored_df.selectExpr(f"{array(rules)} AS rules").selectExpr("inline(rules)"),
        metric_exprs,
    )
