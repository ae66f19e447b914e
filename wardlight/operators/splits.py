"""Train/test splits: sampled by patient or by row, taken from a holdout list, or restored from a saved manifest."""

from collections.abc import Mapping
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, shiftrightunsigned, when

from wardlight.functions.confusion import is_binary
from wardlight.functions.sql import double, aliased_exprs, with_columns
from wardlight.operators.draws import deal, lot
from wardlight.operators.joins import attach, join_with_duplicates
from wardlight.runtime import checkpoint_dataframe
from wardlight.schema import LABEL

TEST_FRACTION = 0.3
SEED = 42

_IS_VALID_SIDE = "side IN ('train', 'test')"


def allocate_train_quotas(
    sizes: Mapping[Any, int], test_share: float = TEST_FRACTION
) -> dict[Any, int]:
    """Allocate training quotas to strata in proportion to their sizes.

    Uses the largest remainder method, with ties going to the lower stratum.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    total = sum(sizes.values())
    train_size = int(total * (1 - Fraction(str(test_share))))
    quotas = {stratum: size * train_size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sizes[stratum] * train_size % total), stratum)
    )
    for stratum in by_remainder[: train_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    key: str,
    stratum: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Add ``train_quota`` and ``side``, assigning exactly each stratum's quota to the training set.

    ``key`` must be unique. ``df`` is scanned several times and should be cheap to read. If ``strict``, a
    stratum with a single member raises an error, since it cannot appear in both splits.
    """

    def get_split_sizes(sizes: dict[Any, int]) -> dict[Any, tuple[int, int]]:
        if strict and (
            singleton_strata := [name for name, size in sizes.items() if size < 2]
        ):
            raise ValueError(f"these strata have a single member: {singleton_strata}")
        return {
            name: (quota, sizes[name] - quota)
            for name, quota in allocate_train_quotas(sizes, test_share).items()
        }

    split_index, sizes = deal(df, stratum, lot(seed, key), get_split_sizes)
    quota = coalesce(
        *(
            when(col(stratum) == name, split_sizes[0])
            for name, split_sizes in sizes.items()
        ),
        lit(0),
    )
    return df.withColumns(
        {
            "train_quota": quota.cast("bigint"),
            "side": when(split_index == 0, "train").otherwise("test"),
        }
    )


def split_patients(patients: DataFrame, **options) -> DataFrame:
    """Split a table of patients, stratified by ``stratum``; see :func:`stratified_split`."""
    return stratified_split(patients, "paciente", "stratum", **options)


def split_rows(hours: DataFrame, **options) -> DataFrame:
    """Split labelled rows, stratified by label. A patient may be in both splits; see :func:`find_patient_leakage`."""
    return stratified_split(hours.filter(is_binary(LABEL)), "row_id", LABEL, **options)


def stable_split(
    df: DataFrame, *, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side`` from a seeded hash of the patient ID. Proportions are approximate, but assignments never change."""
    normalized_hash = shiftrightunsigned(lot(seed, "paciente"), 11) / float(1 << 53)
    return df.withColumn(
        "side", when(normalized_hash < test_share, "test").otherwise("train")
    )


def stratum_counts(patients: DataFrame) -> DataFrame:
    """Count patients per stratum, overall and per ``side``, and rank the strata by frequency."""
    count_aggs = {
        "patients": "count(*)",
        "train_patients": "count_if(side = 'train')",
        "test_patients": "count_if(side = 'test')",
    }
    # Three binary digits give at most eight strata, so they can be ranked in a single small array.
    strata = patients.groupBy("stratum").agg(*aliased_exprs(count_aggs))
    ranked = strata.selectExpr(
        f"sort_array(collect_list(struct(-patients, stratum, {', '.join(count_aggs)}))) AS strata"
    )
    return ranked.selectExpr("posexplode(strata)").selectExpr(
        "col.stratum",
        *(f"col.{name}" for name in count_aggs),
        "pos + 1 AS frequency_rank",
    )


def with_held_out(df: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag for patients listed in ``holdout``, which may contain duplicates and nulls."""
    holdout_patients = (
        holdout.filter("paciente IS NOT NULL")
        .selectExpr("paciente", "true AS held_out")
        .distinct()
    )
    return attach(df, holdout_patients, ["paciente"]).fillna({"held_out": False})


def with_class_weights(train_df: DataFrame, *, need_both: bool = False) -> DataFrame:
    """Keep labelled rows and add ``sample_weight``: 1 for negatives, the negative-to-positive ratio for positives.

    If ``need_both`` is set, as when fitting a classifier, a missing class raises an error.
    """
    negatives, positives = train_df.selectExpr(
        f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    ).first()
    if need_both and not (negatives and positives):
        raise ValueError(
            f"training needs both classes, but has {negatives} negative and {positives} positive rows"
        )
    weight = f"if({LABEL} = 1, {double(negatives / max(positives, 1))}, 1D)"
    return with_columns(train_df.filter(is_binary(LABEL)), {"sample_weight": weight})


def apply_manifest(hours: DataFrame, manifest: DataFrame) -> DataFrame:
    """Join a saved ``(row_id, side)`` manifest to ``hours``, returning one row per valid, matched entry."""
    return join_with_duplicates(
        manifest.filter(_IS_VALID_SIDE).select("row_id", "side"), hours, "row_id"
    )


def unusable_entries(hours: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the manifest entries that :func:`apply_manifest` drops, each with its ``reason``."""
    joined = join_with_duplicates(
        manifest.select("row_id", "side"),
        hours.selectExpr("row_id", "true AS present"),
        "row_id",
        "left",
    )
    reason = f"CASE WHEN ({_IS_VALID_SIDE}) IS NOT TRUE THEN 'unknown_side' WHEN present IS NULL THEN 'row_gone' END"
    return joined.selectExpr("row_id", "side", f"{reason} AS reason").filter(
        "reason IS NOT NULL"
    )


def _aggregate_manifest_sides(manifest: DataFrame) -> DataFrame:
    side_flags = {
        "is_train": "bool_or(side = 'train')",
        "is_test": "bool_or(side = 'test')",
    }
    return (
        manifest.filter(_IS_VALID_SIDE)
        .groupBy("row_id")
        .agg(*aliased_exprs(side_flags))
    )


def extend_manifest(hours: DataFrame, manifest: DataFrame, **options) -> DataFrame:
    """Assign a ``side`` to every labelled row, keeping saved assignments and splitting only the unassigned rows.

    A row saved in both splits stays in the test set, so it is never used for training.
    """
    labelled = hours.filter(is_binary(LABEL)).join(
        _aggregate_manifest_sides(manifest), "row_id", "left"
    )
    saved_side = (
        "CASE WHEN is_test THEN 'test' WHEN is_train THEN 'train' END AS saved_side"
    )
    assignments = checkpoint_dataframe(labelled.selectExpr("row_id", LABEL, saved_side))
    new_assignments = split_rows(
        assignments.filter("saved_side IS NULL"), **options
    ).drop("train_quota")
    return (
        assignments.filter("saved_side IS NOT NULL")
        .withColumn("side", col("saved_side"))
        .unionByName(new_assignments)
    )


def find_patient_leakage(hours: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find patients that a row-level split places in both the training and test sets.

    ``near_test_rows`` counts their test rows within an hour of a training row, which a model can nearly memorize.
    """
    count_aggs = {
        "train_rows": "count_if(is_train)",
        "test_rows": "count_if(is_test)",
        "rows_on_both": "count_if(is_train AND is_test)",
    }
    per_hour = (
        hours.join(_aggregate_manifest_sides(manifest), "row_id")
        .groupBy("paciente", "iculos")
        .agg(*aliased_exprs(count_aggs))
    )
    # Explode each hour with training rows to its two adjacent hours as well, to avoid a range join.
    exploded = per_hour.selectExpr(
        "*", "explode(if(train_rows > 0, array(-1L, 0L, 1L), array(0L))) AS step"
    )
    same_hour_aggs = {name: f"sum(if(step = 0, {name}, 0))" for name in count_aggs}
    flagged_hours = exploded.groupBy("paciente", expr("iculos + step")).agg(
        *aliased_exprs(same_hour_aggs | {"near": "max(train_rows) > 0"})
    )
    patient_aggs = {name: f"sum({name})" for name in count_aggs} | {
        "near_test_rows": "sum(if(near, test_rows, 0))"
    }
    return (
        flagged_hours.groupBy("paciente")
        .agg(*aliased_exprs(patient_aggs))
        .filter("train_rows > 0 AND test_rows > 0")
    )
