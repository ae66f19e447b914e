"""Pearson correlations between columns, using pairwise-complete observations."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from wardlight.functions.arrow import (
    Batches,
    group_row_indices,
    coalesce_batches,
    to_matrix,
)
from wardlight.functions.sql import array, name_at, aliased_exprs
from wardlight.operators.joins import attach, null_safe_join
from wardlight.runtime import checkpoint_dataframe, ship_package

_ROWS_AT_ONCE = 50_000
_MOMENTS = ("mean", "squares", "low", "high")


def correlations(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_pairs`` and ``pearson_r`` for each group and pair of ``columns``, with each pair in name order.

    The correlation is null if either column is constant over the pairwise-complete rows. A single scan computes
    partial centred moments per pair, which Spark then pools; raw sums of squares would risk catastrophic cancellation.
    """
    columns = sorted(columns)
    columns_a, columns_b = (
        [columns[i] for i in indices] for indices in np.triu_indices(len(columns), 1)
    )
    pair_keys = [*group_cols, "pair"]
    moments_df = checkpoint_dataframe(_compute_partial_moments(df, columns, group_cols))
    means_df = moments_df.groupBy(*pair_keys).agg(
        *aliased_exprs({f"pooled_{s}": f"sum(n * mean_{s}) / sum(n)" for s in "ab"})
    )

    def pool_moment(moment: str, first: str, second: str) -> str:
        return f"sum({moment} + n * (mean_{first} - pooled_{first}) * (mean_{second} - pooled_{second}))"

    denominator = f"sqrt({pool_moment('squares_a', 'a', 'a')} * {pool_moment('squares_b', 'b', 'b')})"
    has_variance = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    statistics = {
        "n_pairs": "sum(n)",
        "pearson_r": f"if({has_variance}, try_divide({pool_moment('products', 'a', 'b')}, {denominator}), NULL)",
    }
    stats_df = (
        attach(moments_df, means_df, pair_keys, spread_by=["products"])
        .groupBy(*pair_keys)
        .agg(*aliased_exprs(statistics))
    )
    all_pairs_df = (
        df.groupBy(*group_cols)
        .count()
        .selectExpr(*group_cols, f"explode({array(range(len(columns_a)))}) AS pair")
    )
    return null_safe_join(all_pairs_df, stats_df, pair_keys, "left").selectExpr(
        *group_cols,
        f"{name_at(columns_a, 'pair')} AS column_a",
        f"{name_at(columns_b, 'pair')} AS column_b",
        "coalesce(n_pairs, 0) AS n_pairs",
        "pearson_r",
    )


def _compute_partial_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute each pair's moments per batch. Matrix products are much faster than one Spark aggregate per pair."""

    def aggregate_batches(batches: Batches) -> Batches:
        for table in coalesce_batches(batches, _ROWS_AT_ONCE):
            values = to_matrix(table, columns)
            for row_indices in group_row_indices(table, group_cols):
                moments = _compute_pairwise_moments(values[row_indices])
                keys = {
                    name: table[name].take(
                        np.full(len(moments["pair"]), row_indices[0])
                    )
                    for name in group_cols
                }
                yield from pa.table(keys | moments).to_batches()

    ship_package(df.sparkSession)
    fields = [f"{name} {dtype}" for name, dtype in df.select(*group_cols).dtypes] + [
        "pair int",
        "n bigint",
        "products double",
    ]
    fields += [f"{moment}_{side} double" for side in "ab" for moment in _MOMENTS]
    return df.select(*group_cols, *columns).mapInArrow(
        aggregate_batches, ", ".join(fields)
    )


def _compute_pairwise_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute each column pair's moments over its pairwise-complete rows, omitting pairs that have none.

    Rows are grouped by missingness pattern and centred on their group's means, and the groups are then pooled.
    """
    patterns = np.packbits(np.isnan(values), axis=1)
    order = np.lexsort(patterns.T)
    values, patterns = values[order], patterns[order]
    starts = np.flatnonzero(
        np.append(True, (patterns[1:] != patterns[:-1]).any(axis=1))
    )
    sizes = np.diff(starts, append=len(values))
    observed = ~np.isnan(values[starts])
    values = np.where(np.isnan(values), 0.0, values)
    means = np.add.reduceat(values, starts) / sizes[:, None]
    centred = values - means.repeat(sizes, axis=0)
    squares = np.add.reduceat(centred * centred, starts)
    minima = np.minimum.reduceat(values, starts)
    maxima = np.maximum.reduceat(values, starts)

    a, b = np.triu_indices(values.shape[1], 1)
    both_observed = observed[:, a] & observed[:, b]
    weights = both_observed * sizes[:, None]
    n = weights.sum(axis=0)
    deviations = []
    column_stats = {}
    for side, column in (("a", a), ("b", b)):
        mean = (weights * means[:, column]).sum(axis=0) / np.maximum(n, 1)
        deviations.append(means[:, column] - mean)
        column_stats |= {
            f"mean_{side}": mean,
            f"squares_{side}": (
                both_observed * squares[:, column] + weights * deviations[-1] ** 2
            ).sum(axis=0),
            f"low_{side}": minima[:, column].min(
                axis=0, where=both_observed, initial=np.inf
            ),
            f"high_{side}": maxima[:, column].max(
                axis=0, where=both_observed, initial=-np.inf
            ),
        }
    products = (centred.T @ centred)[a, b] + (
        weights * deviations[0] * deviations[1]
    ).sum(axis=0)
    moments = {
        "pair": np.arange(len(a), dtype=np.int32),
        "n": n,
        "products": products,
    } | column_stats
    return {name: entries[n > 0] for name, entries in moments.items()}


def correlation_differences(
    variants_df: DataFrame, columns: Sequence[str], variant_col: str, baseline: str
) -> DataFrame:
    """Return each non-baseline variant's correlations, the baseline's and their difference, to nine decimals."""
    correlations_df = checkpoint_dataframe(
        correlations(variants_df, columns, [variant_col])
    )
    is_baseline = col(variant_col) == baseline
    # Safe to broadcast: the baseline has one row per column pair, regardless of the input size.
    baseline_df = broadcast(
        correlations_df.filter(is_baseline).selectExpr(
            "column_a", "column_b", "pearson_r AS base_r"
        )
    )
    return (
        correlations_df.filter(~is_baseline)
        .join(baseline_df, ["column_a", "column_b"], "left")
        .selectExpr(
            variant_col,
            "column_a",
            "column_b",
            "round(pearson_r, 9) AS method_r",
            "round(base_r, 9) AS base_r",
            "round(pearson_r - base_r, 9) AS diff_r",
        )
    )
