"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another its page metadata (see ``views``). In each round both score
all unlabelled documents, and each is refitted with high-confidence pseudo-labels from the *other* one. Both are
calibrated on held-out labels, and their evidence is then summed in log-odds space.

Feature extraction, scoring and sampling run in Spark; only the bounded training sets are collected for fitting.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from wardlight.functions.arrow import Batches
from wardlight.llm.frames import (
    Workspace,
    aliased_columns,
    chunked_arrow_udf,
    row_keys,
    unused_name,
)
from wardlight.llm.linear import SetClassifier, prior_log_odds, sigmoid
from wardlight.llm.views import FEATURES_TYPE, VIEWS, features_of, metadata_features
from wardlight.llm.words import counts_to_offsets, slices_by_size
from wardlight.operators.joins import attach

# Maps each label column to the value a document should have to be kept.
WANTED_LABELS = {"quality": True, "toxic": False}

_CALIBRATE_ONE_IN = 4
_LOTS = 1 << 52


@dataclass(frozen=True)
class CoTrainingSettings:
    """Sampling limits and hyperparameters for co-training.

    At most ``most_labelled`` labelled documents with distinct texts are sampled for fitting and calibration. Training
    runs for ``exchanges`` rounds, each raising a view's pseudo-label quota by ``pseudo_labels``, stratified by the true
    class distribution. They are sampled from all documents the other view predicts with at least ``confidence``.

    Both samples are truncated once their features reach ``most_bytes``, at four bytes per distinct word.
    """

    metadata: Sequence[str] = ("source", "lang")
    most_labelled: int = 20_000
    most_bytes: int = 64 << 20
    exchanges: int = 2
    pseudo_labels: int = 1_000
    confidence: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class Head:
    """The calibrated per-view classifiers for one label column, and the number of pseudo-labels each was trained on."""

    views: Mapping[str, SetClassifier]
    prior: float
    pseudo_labels: Mapping[str, int]

    def probability(self, features: pa.StructArray) -> np.ndarray:
        """Return probabilities that treat the views as independent, summing their log-odds shifts from the prior."""
        deltas = (
            classifier.log_odds(features.field(view)) - self.prior
            for view, classifier in self.views.items()
        )
        return sigmoid(self.prior + sum(deltas))


@dataclass(frozen=True)
class QualityModel:
    """A trained quality model with one ``Head`` per label column."""

    heads: Mapping[str, Head]
    wanted: Mapping[str, bool]
    metadata: Sequence[str]

    def _scores(self, docs: DataFrame) -> Column:
        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            features = features_of(texts, metadata)
            return pa.StructArray.from_arrays(
                [head.probability(features) for head in self.heads.values()], self.heads
            )

        return_type = pa.struct({label: pa.float64() for label in self.heads})
        return chunked_arrow_udf(docs.sparkSession, score, return_type)(
            "text", metadata_features(docs, self.metadata)
        )

    def _accepts(self, scores: Column) -> Column:
        reject_conditions = (
            scores[label] < 0.5 if desired else scores[label] > 0.5
            for label, desired in self.wanted.items()
        )
        return ~array_contains(array(*reject_conditions), True)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a probability column per label, e.g. ``quality_score``, and ``keep``, replacing any that already exist.

        A document is kept unless the undesired value of any label has a probability above 0.5. Each row is scored
        independently on its full text; null is treated as empty text.
        """
        temp_col = unused_name(docs, "scores")
        score_columns = {f"{label}_score": col(temp_col)[label] for label in self.heads}
        scored = docs.withColumn(temp_col, self._scores(docs))
        return scored.withColumns(
            score_columns | {"keep": self._accepts(col(temp_col))}
        ).drop(temp_col)

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``score`` flags as ``keep``, with the same columns as ``docs``."""
        temp_col = unused_name(docs, "scores")
        return (
            docs.withColumn(temp_col, self._scores(docs))
            .where(self._accepts(col(temp_col)))
            .drop(temp_col)
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
    desired_labels: Mapping[str, bool] = WANTED_LABELS,
) -> QualityModel:
    """Train on the binary ``desired_labels`` columns of ``labels``, which covers some ``doc_id`` values of ``docs``.

    A document is unlabelled for a column if its label is null, its label rows conflict, or its id is null. Labels
    with no matching document are ignored. Texts are deduplicated, keeping the smallest id. A column with no labels
    has probability 0.5, which rejects nothing; with only one class, all predictions are biased towards that class.
    Columns other than ``doc_id``, ``text`` and the metadata are ignored.
    """
    with Workspace(docs.sparkSession, "quality") as work:
        rows = _features_and_labels(
            docs, labels, list(desired_labels), settings.metadata, work
        )
        labelled = rows.where(
            coalesce(*(col("labels")[label] for label in desired_labels)).isNotNull()
        )
        candidates = labelled.withColumn("quota", lit(settings.most_labelled))
        sample = _draw(rows, candidates, ["quota"], settings, work)
        heads = {label: _fit_head(sample, label) for label in desired_labels}
        for round_number in range(1, settings.exchanges + 1):
            candidates = work.table(
                _select_pseudo_labels(
                    rows,
                    heads,
                    settings.confidence,
                    round_number * settings.pseudo_labels,
                )
            )
            pseudo_labelled = _draw(
                rows,
                candidates,
                ["column", "teacher", "label", "quota"],
                settings,
                work,
            )
            heads = {
                label: _fit_head(sample, label, pseudo_labelled)
                for label in desired_labels
            }
    return QualityModel(heads, desired_labels, settings.metadata)


def _features_and_labels(
    docs: DataFrame,
    labels: DataFrame,
    columns: list[str],
    metadata: Sequence[str],
    work: Workspace,
) -> DataFrame:
    def resolve_label(name: str) -> Column:
        label = col(name).cast("boolean")
        return when(F.min(label) == F.max(label), F.max(label)).alias(name)

    doc_labels = labels.groupBy(row_keys()["doc_id"].alias("doc_id")).agg(
        struct(*map(resolve_label, columns)).alias("labels")
    )
    features = chunked_arrow_udf(docs.sparkSession, features_of, FEATURES_TYPE)(
        "text", metadata_features(docs, metadata)
    )
    rows = docs.select(*aliased_columns(row_keys()), features.alias("features")).select(
        *row_keys(), "features.*"
    )
    rows = attach(
        rows,
        work.table(doc_labels.where("doc_id IS NOT NULL")),
        ["doc_id"],
        spread_by=["text_hash"],
    )
    return work.table(
        rows.withColumns(
            {"row": monotonically_increasing_id(), "bytes": 4 * sum(map(size, VIEWS))}
        )
    )


def _draw(
    rows: DataFrame,
    offers: DataFrame,
    groups: list[str],
    settings: CoTrainingSettings,
    work: Workspace,
) -> pa.Table:
    """Sample up to ``quota`` candidates with distinct texts per group by text hash, and collect their features.

    The row counts of the few groups give a hash threshold; only candidates within it are collected and ranked.
    """
    distinct_texts = offers.groupBy(*groups, "text_hash", "bytes").agg(
        F.min(struct("doc_id", "row"))["row"].alias("row")
    )
    hashed = work.table(
        distinct_texts.withColumn(
            "lot", pmod(xxhash64("text_hash", lit(settings.seed)), lit(_LOTS))
        )
    )
    with_counts = hashed.join(broadcast(hashed.groupBy(*groups).count()), groups)
    prefiltered = with_counts.where(
        f"lot / {_LOTS} * count <= 1.2 * quota + 100"
    ).select(*groups, "row", "lot", "bytes")
    ranked = prefiltered.toArrow().sort_by("lot")
    quota_fraction = (
        ranked.to_pandas().groupby(groups).cumcount().to_numpy()
        / ranked["quota"].to_numpy()
    )
    interleaved = ranked.take(
        np.argsort(quota_fraction, kind="stable")[
            : np.count_nonzero(quota_fraction < 1)
        ]
    )
    selected = interleaved.filter(
        counts_to_offsets(interleaved["bytes"].to_numpy())[:-1] < settings.most_bytes
    )
    selected = rows.sparkSession.createDataFrame(selected, prefiltered.schema)
    return (
        rows.select("row", "labels", *VIEWS).join(broadcast(selected), "row").toArrow()
    )


def _fit_head(
    sample: pa.Table, column: str, pseudo_labelled: pa.Table | None = None
) -> Head:
    """Fit each view on true labels and the other view's pseudo-labels; calibrate on true labels only."""
    true_labels = sample["labels"].combine_chunks().field(column)
    is_labelled = true_labels.is_valid().to_numpy(False)
    labels = true_labels.fill_null(False).to_numpy(False)
    is_held_out = sample["lot"].to_numpy() % _CALIBRATE_ONE_IN == 0
    train_mask = is_labelled & ~is_held_out
    calibration_mask = is_labelled & is_held_out
    classifiers, pseudo_label_counts = {}, {}
    for view in VIEWS:
        train_set = pa.table(
            {view: sample[view].filter(train_mask), "label": labels[train_mask]}
        )
        if pseudo_labelled is not None:
            from_other_view = pc.and_(
                pc.equal(pseudo_labelled["column"], column),
                pc.not_equal(pseudo_labelled["teacher"], view),
            )
            train_set = pa.concat_tables(
                [
                    train_set,
                    pseudo_labelled.select([view, "label"]).filter(from_other_view),
                ]
            )
        classifier = SetClassifier.fit(
            train_set[view], train_set["label"].to_numpy().astype(np.bool_)
        )
        classifiers[view] = classifier.calibrated(
            sample[view].filter(calibration_mask), labels[calibration_mask]
        )
        pseudo_label_counts[view] = len(train_set) - int(train_mask.sum())
    return Head(classifiers, prior_log_odds(labels[is_labelled]), pseudo_label_counts)


def _select_pseudo_labels(
    rows: DataFrame, heads: Mapping[str, Head], confidence: float, quota: int
) -> DataFrame:
    """Return each view's candidate pseudo-labels for unlabelled rows, with ``quota`` split by class prior.

    A prediction must also double the label's prior odds, so an uninformative view produces no pseudo-labels.
    """
    min_log_odds = math.log(confidence / (1 - confidence))

    def generate_candidates(batch: pa.RecordBatch, column: str, head: Head) -> Batches:
        unlabelled = batch.filter(pc.struct_field(batch["labels"], column).is_null())
        for view, classifier in head.views.items():
            log_odds = classifier.log_odds(unlabelled[view])
            for label, sign in ((True, 1), (False, -1)):
                candidates = unlabelled.select(["row", "doc_id", "text_hash", "bytes"])
                candidates = candidates.filter(
                    sign * log_odds
                    >= max(min_log_odds, sign * head.prior + math.log(2))
                )
                class_quota = math.ceil(quota * sigmoid(sign * head.prior))
                for name, value in {
                    "column": column,
                    "teacher": view,
                    "label": label,
                    "quota": class_quota,
                }.items():
                    candidates = candidates.append_column(
                        name, pa.repeat(value, len(candidates))
                    )
                yield candidates

    def label_batches(batches: Batches) -> Batches:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices_by_size(batch["content"])
        ):
            for column, head in heads.items():
                yield from generate_candidates(chunk, column, head)

    pseudo_label_schema = "column string, teacher string, label boolean, quota long"
    return rows.mapInArrow(
        label_batches,
        f"row long, doc_id long, text_hash long, bytes int, {pseudo_label_schema}",
    )
