"""The imputation report: how each strategy changes the distributions and correlations of the measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlight.operators.correlation import correlation_differences
from wardlight.operators.distributions import box_statistics, density_curves, describe
from wardlight.operators.imputation.strategies import impute_each
from wardlight.operators.reshape import (
    MEASURE_NO,
    reindex_by_measure,
    unpivot_measures,
    union_with_labels,
)
from wardlight.runtime import run_concurrently, checkpoint_dataframe
from wardlight.schema import MEASURES, ROW_KEYS
from wardlight.sources.store import Table

ORIGINAL = "original"

_VARIANT = ("variant",)


def union_stored_variants(hours: DataFrame, imputations: DataFrame) -> DataFrame:
    """Union the original rows with those of every stored imputation, labelled by ``variant``."""
    columns = (*ROW_KEYS, *MEASURES)
    stored = imputations.selectExpr(
        "concat(fill_method, ' imputed') AS variant", *columns
    )
    return hours.select(lit(ORIGINAL).alias("variant"), *columns).unionByName(stored)


def imputation_report(
    hours: DataFrame,
    folder: str,
    strategies: Sequence[str] = ("mean", "custom-mean"),
    measure: str = "lactate",
) -> DataFrame:
    """Return summary statistics for every measure before and after each strategy.

    Three tables for plotting are written to ``folder``: the ``densities`` and ``boxes`` of one ``measure``, and
    the ``correlation_differences`` of the other strategies relative to the first.
    """
    spark = hours.sparkSession
    hours = hours.select(*ROW_KEYS, "icu_day", *MEASURES)
    dfs_by_variant = {ORIGINAL: hours} | impute_each(hours, strategies)
    variants = checkpoint_dataframe(
        union_with_labels(dfs_by_variant, "variant").select("variant", *MEASURES)
    )
    imputed = variants.filter(col("variant") != ORIGINAL)

    def write_table(name: str, df: DataFrame) -> None:
        Table(spark, f"{folder}/{name}").replace(df)

    jobs = [
        lambda: checkpoint_dataframe(
            describe(unpivot_measures(variants, _VARIANT), [*_VARIANT, MEASURE_NO])
        ),
        lambda: write_table(
            "densities",
            density_curves(unpivot_measures(variants, _VARIANT, [measure]), _VARIANT),
        ),
        lambda: write_table(
            "boxes",
            box_statistics(unpivot_measures(imputed, _VARIANT, [measure]), _VARIANT),
        ),
        lambda: write_table(
            "correlation_differences",
            correlation_differences(imputed, MEASURES, "variant", strategies[0]),
        ),
    ]
    summary, *_ = run_concurrently(spark, jobs)
    reindexed = {
        name: reindex_by_measure(summary.filter(col("variant") == name).drop("variant"))
        for name in dfs_by_variant
    }
    return union_with_labels(reindexed, "variant").withColumn(
        "stddev_value", F.round("stddev_value", 9)
    )
