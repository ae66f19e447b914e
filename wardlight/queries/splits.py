"""Train/test splits, folds and class weights."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.scores import with_scores
from wardlight.operators import folds, splits
from wardlight.operators.cohort import patient_strata
from wardlight.operators.reshape import union_with_labels
from wardlight.queries.shared_sql import ALL_MEASURES, IS_HOLDOUT, HOURS
from wardlight.runtime import create_scratch_dir, checkpoint_dataframe
from wardlight.schema import LABEL, MEASURES, PATIENT_ATTRIBUTES, ROW_KEYS
from wardlight.sources.store import Table
from wardlight.sources.tables import read_hours, read_table

_log = logging.getLogger(__name__)

_SPLIT_COLUMNS = (*ROW_KEYS, "side", *MEASURES, *PATIENT_ATTRIBUTES)


def _read_hours_with_holdout_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.with_held_out(
        read_hours(spark, data_dir), read_table(spark, data_dir, "holdout_patients")
    )


def split_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split patients 70/30 into train and test sets with exact quotas per stratum."""
    patients_df = checkpoint_dataframe(
        patient_strata(with_scores(read_hours(spark, data_dir))).select(
            "paciente", "stratum"
        )
    )
    return splits.split_patients(patients_df)


def split_patients_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split patients by hash before and after the updates to show that assignments are stable."""
    before_df = read_table(spark, data_dir, "icu_hours").select("paciente").distinct()
    after_df = before_df.union(
        read_table(spark, data_dir, "hour_updates").select("paciente")
    ).distinct()
    return splits.stable_split(
        union_with_labels({"before": before_df, "after": after_df}, "snapshot_name")
    )


def split_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split labelled rows 70/30, stratified by label. Reuse the split manifest in ``folder`` if one exists."""

    def compute_split() -> DataFrame:
        return splits.split_rows(
            read_hours(spark, data_dir).select("row_id", "paciente", LABEL)
        )

    return Table(
        spark, folder or create_scratch_dir(spark, "manifest")
    ).read_or_compute(compute_split)


SPLIT_MEMBERSHIP_SQL = f"""
    SELECT row_id, paciente, iculos, if({IS_HOLDOUT}, 'test', 'train') AS side, {ALL_MEASURES}, age, gender, sepsislabel
    FROM {HOURS}
"""


def get_split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to the train or test set based on the holdout patient list."""
    membership_df = _read_hours_with_holdout_flag(spark, data_dir).selectExpr(
        "*", "if(held_out, 'test', 'train') AS side"
    )
    return membership_df.select(*_SPLIT_COLUMNS)


APPLY_MANIFEST_SQL = f"""
    SELECT {", ".join(_SPLIT_COLUMNS)} FROM {HOURS} JOIN saved_splits USING (row_id) WHERE side IN ('train', 'test')
"""


def apply_manifest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the train and test sets from a saved split manifest, writing unusable entries to ``folder``."""
    hours_df = read_hours(spark, data_dir)
    manifest_df = read_table(spark, data_dir, "saved_splits")
    report = Table(spark, folder or create_scratch_dir(spark, "unusable-entries"))
    report.replace(splits.unusable_entries(hours_df, manifest_df))
    if reason_counts := dict(report.read().groupBy("reason").count().collect()):
        _log.warning(
            "unusable entries of the saved split, by reason: %s; listed in %s",
            reason_counts,
            report.path,
        )
    return splits.apply_manifest(hours_df, manifest_df).select(*_SPLIT_COLUMNS)


def extend_manifest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extend the saved split manifest to cover new rows and write it to ``folder``."""
    manifest_table = Table(spark, folder or create_scratch_dir(spark, "manifest"))
    manifest_table.replace(
        splits.extend_manifest(
            read_hours(spark, data_dir), read_table(spark, data_dir, "saved_splits")
        )
    )
    return manifest_table.read()


SPLIT_LEAKAGE_AUDIT_SQL = """
    WITH listed AS (
        SELECT paciente, iculos, bool_or(side = 'train') AS train, bool_or(side = 'test') AS test
        FROM icu_hours JOIN saved_splits USING (row_id) GROUP BY row_id, paciente, iculos
    ), judged AS (
        SELECT *, bool_or(train) OVER around AS near FROM listed
        WINDOW around AS (PARTITION BY paciente ORDER BY iculos RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)
    )
    SELECT paciente, count(*) FILTER (train) AS train_rows, count(*) FILTER (test) AS test_rows,
           count(*) FILTER (train AND test) AS rows_on_both, count(*) FILTER (test AND near) AS near_test_rows
    FROM judged GROUP BY paciente HAVING train_rows > 0 AND test_rows > 0
"""


def audit_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients that appear in both the train and test sets of the saved row-level split."""
    return splits.find_patient_leakage(
        read_table(spark, data_dir, "icu_hours"),
        read_table(spark, data_dir, "saved_splits"),
    )


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign non-holdout patients to three folds with approximately equal row counts."""
    row_counts_df = (
        read_table(spark, data_dir, "icu_hours")
        .groupBy("paciente")
        .count()
        .withColumnRenamed("count", "n_rows")
    )
    holdout_df = (
        read_table(spark, data_dir, "holdout_patients").select("paciente").distinct()
    )
    return folds.group_kfold(
        checkpoint_dataframe(row_counts_df.join(holdout_df, "paciente", "left_anti"))
    )


def repeated_stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to three folds stratified by label, reshuffling for each of two repeats."""
    return folds.repeated_stratified_kfold(read_hours(spark, data_dir)).select(
        "repeat_no", "row_id", LABEL, "fold_no"
    )


CLASS_WEIGHTS_SQL = f"""
    SELECT row_id, paciente, sepsislabel,
           if(sepsislabel = 1, sum(1 - sepsislabel) OVER () / sum(sepsislabel) OVER (), 1) AS sample_weight
    FROM icu_hours WHERE sepsislabel IN (0, 1) AND NOT {IS_HOLDOUT}
"""


def compute_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight training rows so that the minority positive class has the same total weight as the negative class."""
    weighted_df = splits.with_class_weights(
        _read_hours_with_holdout_flag(spark, data_dir).filter("NOT held_out")
    )
    return weighted_df.select("row_id", "paciente", LABEL, "sample_weight")
