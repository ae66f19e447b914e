"""Individual classifiers trained on non-holdout patients."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.confusion import is_binary
from wardlight.functions.scores import IMPUTED_LIMITS, with_scores
from wardlight.models.classifier import BoostedTrees, BoostedTreesModel
from wardlight.models.settings import DEPTH_LIMITED, LEAF_LIMITED, QUICK, TreeSettings
from wardlight.operators.curves import with_roc_point
from wardlight.operators.imputation.means import impute_mean
from wardlight.operators.splits import with_held_out
from wardlight.queries.shared_sql import HOURS, impute_mean_sql, bedside_scores_sql
from wardlight.runtime import create_scratch_dir, checkpoint_dataframe
from wardlight.schema import OBSERVATION_COLUMNS, FEATURES, LABEL, ROW_KEYS
from wardlight.sources.tables import read_hours, read_table

_MODEL_COLUMNS = ("row_id", "paciente", *FEATURES, LABEL)

FEATURE_PROJECTION_SQL = f"SELECT {', '.join(_MODEL_COLUMNS)} FROM {bedside_scores_sql(impute_mean_sql(HOURS), 1e-9)}"


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 27 features after mean imputation, along with the row ID, patient ID and label."""
    imputed_df = impute_mean(read_hours(spark, data_dir).select(*OBSERVATION_COLUMNS))
    return with_scores(imputed_df, IMPUTED_LIMITS).select(*_MODEL_COLUMNS)


def _load_imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_held_out(
        project_features(spark, data_dir),
        read_table(spark, data_dir, "holdout_patients"),
    )


def load_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 27 features without imputation and add a ``held_out`` flag for holdout patients."""
    features_df = with_scores(read_hours(spark, data_dir)).select(*_MODEL_COLUMNS)
    return with_held_out(features_df, read_table(spark, data_dir, "holdout_patients"))


def _predict_holdout(rows: DataFrame, settings: TreeSettings) -> DataFrame:
    return (
        BoostedTrees(settings)
        .fit(rows.filter("NOT held_out"))
        .transform(rows.filter("held_out"))
    )


def gbdt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 200 depth-limited trees on mean-imputed features and return holdout predictions."""
    predictions_df = _predict_holdout(
        _load_imputed_features(spark, data_dir), DEPTH_LIMITED
    )
    return predictions_df.select(*ROW_KEYS, LABEL, "score", "prediction")


def leaf_limited_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 200 leaf-limited trees on unimputed features and return holdout predictions."""
    predictions_df = _predict_holdout(load_raw_features(spark, data_dir), LEAF_LIMITED)
    return predictions_df.select(*ROW_KEYS, LABEL, "score", "prediction")


def model_roundtrip(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Fit a model, save it to ``path``, and score every row with both the original and the reloaded model."""
    features_df = load_raw_features(spark, data_dir)
    model = BoostedTrees(QUICK).fit(features_df.filter("NOT held_out"))
    path = path or f"{create_scratch_dir(spark, 'model')}/model"
    model.save(path)
    scored_df = BoostedTreesModel.load(path).transform(
        model.transform(features_df).withColumnRenamed("score", "fitted_score")
    )
    return scored_df.selectExpr(
        "row_id",
        "paciente",
        "held_out",
        "fitted_score AS score",
        "score AS reloaded_score",
        "prediction",
    )


def margin_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision margin and ROC curve point for each labelled holdout row."""
    predictions_df = _predict_holdout(
        _load_imputed_features(spark, data_dir).filter(is_binary(LABEL)), QUICK
    )
    return with_roc_point(
        checkpoint_dataframe(predictions_df.select("row_id", LABEL, "margin", "score")),
        LABEL,
        "margin",
    )
