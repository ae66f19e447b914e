"""Imputation by chained equations using ridge regression: deterministic, and much cheaper than random forests.

A regression needs only the Gram matrix of its columns, so each fit is a single pass over the rows with at least one
observed value. Fitting yields a list of small steps, each of which re-imputes one column from the same row's values.
One scan then applies the steps to all rows, so the full table is never shuffled, joined or rewritten between steps.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wardlight.functions.arrow import Batches, with_matrix
from wardlight.functions.sql import where_wide
from wardlight.operators.imputation.chained import (
    FAMILIES,
    ITERATIONS,
    ColumnSummary,
    Rows,
    summarise,
    visits,
)
from wardlight.operators.passes import CachedBlocks, choose_num_partitions, to_blocks
from wardlight.runtime import run_concurrently, ship_package, spread

_DECIMALS = 9


class _ImputationStep(NamedTuple):
    """A step that re-imputes column ``target``. ``fills`` predicts its values from the rows' current values."""

    target: int
    fills: Callable[[np.ndarray], np.ndarray]


def impute_chained_linear(
    hours: DataFrame,
    families: Sequence[Sequence[str]] = FAMILIES,
    *,
    iterations: int = ITERATIONS,
    penalty: float = 1.0,
) -> DataFrame:
    """Impute each null with a linear prediction from the other columns in its family, clipped to the observed range.

    Columns are standardised once, missing values are initialised to the mean, and imputed values are rounded to
    nine decimals. All-null columns are excluded and stay null.
    """
    spark = hours.sparkSession
    ship_package(spark)
    chains = run_concurrently(
        spark,
        [
            partial(_fit_chain, hours, family, iterations, penalty)
            for family in families
        ],
    )

    def impute_batches(batches: Batches) -> Batches:
        for batch in batches:
            for col_names, steps in chains:
                values, missing_mask, _ = _apply_steps(steps, Rows.of(col_names, batch))
                batch = with_matrix(
                    batch,
                    col_names,
                    np.where(missing_mask, values.round(_DECIMALS), values),
                )
            yield batch

    return spread(hours, "row_id").mapInArrow(impute_batches, hours.schema)


def _fit_chain(
    hours: DataFrame, family: Sequence[str], iterations: int, penalty: float
) -> tuple[list, list[_ImputationStep]]:
    columns = summarise(hours, family)
    if not columns:
        return [], []
    col_names = [column.name for column in columns]
    ridge = _RidgeRegression(columns, penalty)
    steps = [ridge.start(target) for target in range(len(columns))]
    if len(columns) == 1:
        return col_names, steps

    training_df = where_wide(
        hours.select("row_id", *col_names),
        f"coalesce({', '.join(col_names)}) IS NOT NULL",
    )
    num_partitions = choose_num_partitions(
        hours, max(column.observed for column in columns)
    )
    partitioned_df = training_df.repartition(
        num_partitions, "row_id"
    ).sortWithinPartitions("row_id")
    with CachedBlocks(to_blocks(partitioned_df, partial(Rows.of, col_names))) as rows:
        pending_steps = list(steps)
        for target in visits(columns, iterations):
            rows.update(partial(_apply_steps, pending_steps))
            pending_steps = [ridge.fit(rows, target)]
            steps += pending_steps
    return col_names, steps


def _apply_steps(steps: Sequence[_ImputationStep], rows: Rows) -> Rows:
    values = rows.values.copy(order="F")
    for target, predict in steps:
        missing_idx = np.flatnonzero(rows.gaps[:, target])
        values[missing_idx, target] = predict(values.T.take(missing_idx, axis=1).T)
    return rows._replace(values=values)


class _RidgeRegression:
    def __init__(self, columns: Sequence[ColumnSummary], penalty: float):
        self.columns, self.penalty = columns, penalty
        self.mean, self.scale = np.array(
            [(column.mean, column.scale) for column in columns]
        ).T

    def start(self, target: int) -> _ImputationStep:
        return _ImputationStep(target, lambda values: self.mean[target])

    def fit(self, rows: CachedBlocks, target: int) -> _ImputationStep:
        def compute_gram_matrix(block: Rows) -> np.ndarray:
            design = self._design(block.values[~block.gaps[:, target]])
            return design.T @ design

        gram = rows.total(compute_gram_matrix, np.add)
        is_feature = np.arange(len(gram)) != target
        l2_penalty = np.diag([self.penalty] * (len(self.columns) - 1) + [0.0])
        coefficients = np.zeros(len(gram))
        coefficients[is_feature] = np.linalg.solve(
            gram[np.ix_(is_feature, is_feature)] + l2_penalty, gram[is_feature, target]
        )
        column = self.columns[target]

        def predict(values: np.ndarray) -> np.ndarray:
            return (
                self._design(values) @ coefficients * column.scale + column.mean
            ).clip(column.low, column.high)

        return _ImputationStep(target, predict)

    def _design(self, values: np.ndarray) -> np.ndarray:
        """Build the standardised design matrix, with a final column of ones for the unpenalised intercept."""
        design = np.ones((len(values), len(self.columns) + 1), order="F")
        design[:, :-1] = (values - self.mean) / self.scale
        return design
