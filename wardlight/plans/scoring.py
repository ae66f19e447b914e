"""Score new observations using only the artifacts saved during training."""

import json

from pyspark.sql import DataFrame

from wardlight.functions.scores import IMPUTED_LIMITS, with_scores
from wardlight.models.classifier import BoostedTrees, BoostedTreesModel
from wardlight.models.settings import TreeSettings
from wardlight.operators.imputation.means import column_means, fill_constants
from wardlight.operators.series import fill_series
from wardlight.runtime import checkpoint_dataframe
from wardlight.sources import files


def fit_and_save(hours: DataFrame, settings: TreeSettings, path: str) -> None:
    """Fit boosted trees on mean-imputed ``hours``, and save the model and column means to the new folder ``path``."""
    imputed = checkpoint_dataframe(fill_series(hours))
    means = column_means(imputed).first().asDict()
    BoostedTrees(settings).fit(
        with_scores(fill_constants(imputed, means), IMPUTED_LIMITS)
    ).save(f"{path}/model")
    files.write_bytes(
        hours.sparkSession, f"{path}/means.json", json.dumps(means).encode()
    )


def fill_and_score(hours: DataFrame, path: str) -> DataFrame:
    """Impute new rows from their own series and then from the saved means, and score them with the saved model.

    This keeps labels and other patients' rows from leaking into a score.
    """
    means = json.loads(files.read_bytes(hours.sparkSession, f"{path}/means.json"))
    features = with_scores(fill_constants(fill_series(hours), means), IMPUTED_LIMITS)
    return BoostedTreesModel.load(f"{path}/model").transform(features)
