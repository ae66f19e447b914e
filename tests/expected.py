"""Shared reference implementations and assertions for splits, folds and metrics."""

from collections import Counter

import pandas as pd

from wardlight.operators.splits import allocate_train_quotas


def greedy_folds(sizes: dict[int, int], n_folds: int = 3) -> dict[int, int]:
    """Assign each patient, in descending order of size, to the currently smallest fold."""
    fold_sizes, assignments = [0] * n_folds, {}
    for patient in sorted(sizes, key=lambda patient: (-sizes[patient], patient)):
        assignments[patient] = fold_sizes.index(min(fold_sizes))
        fold_sizes[assignments[patient]] += sizes[patient]
    return assignments


def assert_quotas_met(rows, stratum_col: str) -> None:
    """Assert that the training split contains exactly the quota of each stratum."""
    train_counts = Counter(row[stratum_col] for row in rows if row["side"] == "train")
    assert train_counts == +Counter(
        allocate_train_quotas(Counter(row[stratum_col] for row in rows))
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2
