"""Queries that evaluate the stored predictions of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.scores import with_scores
from wardlight.operators import curves, metrics
from wardlight.operators.cohort import patient_strata
from wardlight.operators.splits import with_held_out
from wardlight.plans.results import RUN_SETTINGS, Results
from wardlight.queries.shared_sql import (
    CONFUSION_COUNTS,
    F1,
    IS_HOLDOUT,
    HOURS,
    is_nan,
    strata_sql,
)
from wardlight.runtime import create_scratch_dir
from wardlight.sources.tables import read_hours, read_table

_RUN_KEYS = ["run_id"]

_HAS_BINARY_LABELS = "true_label IN (0, 1) AND prediction IN (0, 1)"
_RUN_COUNTS = f"""
    (SELECT run_id, {CONFUSION_COUNTS}, tn + fp + fn + tp AS n_rows, {F1} AS f1 FROM test_predictions GROUP BY run_id)
"""
_SCORED_PREDICTIONS = (
    f"(FROM test_predictions WHERE true_label IN (0, 1) AND NOT {is_nan('score')})"
)


def _thresholds_sql(table: str) -> str:
    return f"""(
        SELECT run_id, score AS threshold, sum(true_label) AS new_tp, sum(1 - true_label) AS new_fp,
               (sum(new_tp) OVER falling)::BIGINT AS tp, (sum(new_fp) OVER falling)::BIGINT AS fp,
               (sum(new_tp) OVER run)::BIGINT AS positives, (sum(new_fp) OVER run)::BIGINT AS negatives
        FROM {table} GROUP BY run_id, score
        WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY score DESC)
    )"""


def _best_threshold_sql(table: str) -> str:
    return f"""(
        SELECT run_id, threshold, 2 * tp / (tp + fp + positives) AS f1, tp, fp, positives - tp AS fn
        FROM {_thresholds_sql(table)} QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1
    )"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_predictions")


ACCURACY_SQL = (
    f"SELECT run_id, (tp + tn) / nullif(n_rows, 0) AS accuracy FROM {_RUN_COUNTS}"
)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's fraction of correct predictions."""
    return metrics.confusion_metrics(
        _read_predictions(spark, data_dir), _RUN_KEYS
    ).select("run_id", "accuracy")


F1_SCORE_SQL = f"SELECT run_id, f1 FROM {_RUN_COUNTS}"


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's F1 score for the positive class."""
    return metrics.confusion_metrics(
        _read_predictions(spark, data_dir), _RUN_KEYS
    ).select("run_id", "f1")


CONFUSION_MATRIX_SQL = f"""
    SELECT run_id, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS prediction,
           unnest([tn, fp, fn, tp]) AS n_rows
    FROM {_RUN_COUNTS}
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 2x2 confusion matrix of true against predicted labels."""
    return metrics.confusion_matrix(_read_predictions(spark, data_dir), _RUN_KEYS)


ROC_AUC_SQL = f"""
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY run_id, score) AS tied,
               rank() OVER (PARTITION BY run_id ORDER BY score) + (tied - 1) / 2 AS r
        FROM {_SCORED_PREDICTIONS}
    ), sums AS (
        SELECT run_id, sum(true_label) AS p, sum(1 - true_label) AS n, sum(r * true_label) AS ranks
        FROM ranked GROUP BY run_id
    )
    SELECT run_id, (ranks - p * (p + 1) / 2) / nullif(p * n, 0) AS roc_auc FROM sums
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC of each run that has scores."""
    return curves.curve_areas(_read_predictions(spark, data_dir), _RUN_KEYS).select(
        "run_id", "roc_auc"
    )


VALIDATION_SUMMARY_SQL = f"""
    SELECT run_id, n_rows, (tp + tn) / nullif(n_rows, 0) AS accuracy, f1,
           (SELECT count(*) FROM {_SCORED_PREDICTIONS} s WHERE s.run_id = c.run_id) AS n_scored, roc_auc
    FROM {_RUN_COUNTS} c LEFT JOIN ({ROC_AUC_SQL}) USING (run_id)
"""


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's accuracy, F1 and, where scores are available, ROC AUC."""
    return curves.validation_summary(_read_predictions(spark, data_dir), _RUN_KEYS)


ROC_CURVE_SQL = f"""
    WITH points AS {_thresholds_sql(_SCORED_PREDICTIONS)}, kept AS (
        SELECT run_id, fp, tp, threshold, positives, negatives FROM points
        WINDOW w AS (PARTITION BY run_id ORDER BY threshold DESC)
        QUALIFY 2 * fp IS DISTINCT FROM lag(fp) OVER w + lead(fp) OVER w
             OR 2 * tp IS DISTINCT FROM lag(tp) OVER w + lead(tp) OVER w
        UNION SELECT run_id, 0, 0, NULL, positives, negatives FROM points
    )
    SELECT run_id, fp, tp, threshold, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr FROM kept
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's exact ROC curve, without redundant points."""
    return curves.roc_curve(_read_predictions(spark, data_dir), _RUN_KEYS)


PR_CURVE_SQL = f"""
    SELECT run_id, fp, tp, threshold, tp / (tp + fp) AS precision_at, if(positives = 0, 1, tp / positives) AS recall_at
    FROM {_thresholds_sql(_SCORED_PREDICTIONS)}
    UNION SELECT run_id, 0, 0, NULL, 1, 0 FROM {_SCORED_PREDICTIONS}
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's exact precision-recall curve."""
    return curves.pr_curve(_read_predictions(spark, data_dir), _RUN_KEYS)


AVERAGE_PRECISION_SQL = f"""
    SELECT run_id, count(*) AS n_scored, sum(true_label)::BIGINT AS n_positive,
           coalesce(avg(precision_at) FILTER (true_label = 1), 0) AS average_precision
    FROM (SELECT *, avg(true_label) OVER (PARTITION BY run_id ORDER BY score DESC) AS precision_at FROM {_SCORED_PREDICTIONS})
    GROUP BY run_id
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step-wise area under each run's precision-recall curve."""
    areas = curves.curve_areas(_read_predictions(spark, data_dir), _RUN_KEYS)
    return areas.selectExpr(
        "run_id",
        "n_positive + n_negative AS n_scored",
        "n_positive",
        "average_precision",
    )


def curve_areas_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC and average precision without sorting its scores."""
    return curves.estimate_curve_areas(
        _read_predictions(spark, data_dir).select(
            "run_id", "row_id", "true_label", "score"
        ),
        _RUN_KEYS,
    )


BEST_F1_THRESHOLD_SQL = f"SELECT * FROM {_best_threshold_sql(_SCORED_PREDICTIONS)}"


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score threshold that maximizes each run's F1."""
    return curves.best_f1_threshold(_read_predictions(spark, data_dir), _RUN_KEYS)


THRESHOLD_TRANSFER_SQL = f"""
    WITH tuned AS {_best_threshold_sql(f"(FROM {_SCORED_PREDICTIONS} WHERE NOT {IS_HOLDOUT})")}, calls AS (
        SELECT *, (score >= threshold)::INT AS by_tuned, (score > 0.5)::INT AS by_default
        FROM tuned LEFT JOIN (FROM {_SCORED_PREDICTIONS} WHERE {IS_HOLDOUT}) USING (run_id)
    )
    SELECT run_id, threshold, f1 AS tuning_f1, count(score) AS check_rows,
           coalesce(2 * sum(true_label * by_tuned) / nullif(sum(true_label + by_tuned), 0), 0) AS check_f1,
           coalesce(2 * sum(true_label * by_default) / nullif(sum(true_label + by_default), 0), 0) AS default_f1
    FROM calls GROUP BY ALL
"""


def threshold_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each run's threshold on non-holdout patients, and compare it with 0.5 on the holdout set."""
    predictions = with_held_out(
        _read_predictions(spark, data_dir),
        read_table(spark, data_dir, "holdout_patients"),
    )
    return curves.threshold_transfer(
        predictions.select("run_id", "row_id", "true_label", "score", "held_out"),
        _RUN_KEYS,
    )


RUN_LEADERBOARD_SQL = f"""
    WITH ranked AS (
        SELECT run_id, n_rows, f1, rank() OVER (PARTITION BY experiment ORDER BY f1 DESC)::INT AS f1_rank,
               max(f1) OVER (PARTITION BY experiment) AS best_f1
        FROM experiment_runs JOIN {_RUN_COUNTS} USING (run_id) WHERE n_rows > 0
    )
    SELECT run_id, experiment, training_algorithm, strategy, coalesce(n_rows, 0) AS n_rows, f1, f1_rank, best_f1
    FROM experiment_runs LEFT JOIN ranked USING (run_id)
"""


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's runs by test F1, for selecting an algorithm and a strategy."""
    runs = read_table(spark, data_dir, "experiment_runs").select(
        "run_id", "experiment", "training_algorithm", "strategy"
    )
    return metrics.leaderboard(_read_predictions(spark, data_dir), runs)


PATIENT_LEVEL_METRICS_SQL = f"""
    WITH patients AS (
        SELECT run_id, min(iculos) FILTER (true_label = 1) AS onset, min(iculos) FILTER (prediction = 1) AS alarm
        FROM test_predictions WHERE {_HAS_BINARY_LABELS} GROUP BY run_id, paciente
    )
    SELECT run_id, {CONFUSION_COUNTS}, {F1} AS f1, count(*) FILTER (alarm <= onset) AS flagged_in_time,
           avg(onset - alarm) AS mean_lead_hours
    FROM (SELECT *, (onset IS NOT NULL)::INT AS true_label, (alarm IS NOT NULL)::INT AS prediction FROM patients)
    GROUP BY run_id
"""


def patient_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's patient-level confusion metrics and the mean lead time of the first alarm."""
    return metrics.patient_confusion_metrics(
        _read_predictions(spark, data_dir), _RUN_KEYS
    )


METRICS_BY_STRATUM_SQL = f"""
    SELECT run_id, coalesce(s.stratum, 'unknown') AS stratum, count(DISTINCT paciente) AS patients, {CONFUSION_COUNTS},
           {F1} AS f1
    FROM test_predictions LEFT JOIN {strata_sql(HOURS)} s USING (paciente) WHERE {_HAS_BINARY_LABELS} GROUP BY 1, 2
"""


def metrics_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion metrics by patient stratum, for error analysis."""
    patients = patient_strata(with_scores(read_hours(spark, data_dir)))
    return metrics.confusion_by_stratum(
        _read_predictions(spark, data_dir), patients, _RUN_KEYS
    )


BEST_CANDIDATE_SQL = f"""
    WITH folds AS (
        SELECT run_id, candidate_no, fold_no, {CONFUSION_COUNTS} FROM fold_predictions WHERE {_HAS_BINARY_LABELS} GROUP BY ALL
    ), weighed AS (
        SELECT *, count(DISTINCT fold_no) OVER (PARTITION BY run_id) AS run_folds,
               coalesce(nullif(sum(tn + fp) OVER c, 0) / nullif(sum(fn + tp) OVER c, 0), 1) AS w
        FROM folds WINDOW c AS (PARTITION BY run_id, candidate_no)
    ), candidates AS (
        SELECT run_id, candidate_no, count(*)::INT AS n_folds,
               avg(if(tp = 0, 0, 2 * w * tp / (2 * w * tp + fp + w * fn))) AS cv_f1,
               n_folds = max(run_folds) AS is_complete
        FROM weighed GROUP BY run_id, candidate_no
    )
    SELECT *, is_complete AND row_number() OVER (
        PARTITION BY run_id, is_complete ORDER BY round(cv_f1, 9) DESC, candidate_no
    ) = 1 AS chosen
    FROM candidates
"""


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidates of each stored hyperparameter search by mean class-weighted F1, and flag the best one."""
    return metrics.rank_candidates(
        metrics.fold_scores(read_table(spark, data_dir, "fold_predictions"))
    )


EVALUATE_AND_RECORD_SQL = f"""
    SELECT run_id, unnest(['tn', 'fp', 'fn', 'tp', 'f1']) AS metric, unnest([tn, fp, fn, tp, f1]) AS metric_value,
           {", ".join(RUN_SETTINGS)}
    FROM {_RUN_COUNTS} LEFT JOIN experiment_runs USING (run_id)
"""


def evaluate_and_record(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each run's confusion counts and F1 to the results table in ``folder``, and return its contents."""
    results = Results(spark, folder or create_scratch_dir(spark, "results"))
    results.evaluate_and_record(
        _read_predictions(spark, data_dir),
        read_table(spark, data_dir, "experiment_runs"),
    )
    return results.read().drop("parameters")
