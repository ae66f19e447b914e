"""Boosted-tree hyperparameters and the two search grids used in experiments."""

import math
from dataclasses import dataclass, replace
from itertools import product


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for training a tree ensemble.

    ``row_share`` and ``feature_share`` are the fractions of rows and features sampled per tree. With ``"sqrt"``,
    features are resampled per node. A forest samples features per level.
    """

    trees: int = 200
    learning_rate: float = 0.03
    max_depth: int = 3
    max_leaves: int | None = None
    min_leaf_rows: int = 5
    row_share: float = 1.0
    feature_share: float | str = 1.0
    seed: int = 42

    def __post_init__(self):
        checks = {
            "trees must be at least 1": self.trees >= 1,
            "learning_rate must be positive": self.learning_rate > 0,
            "max_depth must be from 1 to 8": 1 <= self.max_depth <= 8,
            "max_leaves must be at least 2": self.max_leaves is None
            or self.max_leaves >= 2,
            "min_leaf_rows must be at least 1": self.min_leaf_rows >= 1,
            "row_share must be above 0 and at most 1": 0 < self.row_share <= 1,
            "feature_share must be a share or 'sqrt'": self.feature_share == "sqrt"
            or 0 < self.feature_share <= 1,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))

    @property
    def leaves(self) -> int:
        """The maximum number of leaves allowed by both ``max_leaves`` and ``max_depth``."""
        return min(self.max_leaves or math.inf, 2**self.max_depth)

    def features_drawn(self, n_features: int) -> int:
        """Return how many of the ``n_features`` features are sampled as split candidates for a node."""
        return max(
            1,
            (
                math.isqrt(n_features)
                if self.feature_share == "sqrt"
                else round(self.feature_share * n_features)
            ),
        )

    def per_tree(self) -> "TreeSettings":
        """Return the settings that determine individual trees.

        If two ensembles share these settings, one is a prefix of the other.
        """
        return replace(self, trees=1, max_leaves=self.leaves)


def build_param_grid(base: TreeSettings, **choices: tuple) -> tuple[TreeSettings, ...]:
    """Return every combination of ``choices`` applied to ``base``. The last parameter varies fastest."""
    return tuple(
        replace(base, **dict(zip(choices, values)))
        for values in product(*choices.values())
    )


DEPTH_LIMITED = TreeSettings(
    trees=200,
    learning_rate=0.03,
    max_depth=3,
    min_leaf_rows=5,
    row_share=0.8,
    feature_share="sqrt",
)
LEAF_LIMITED = TreeSettings(
    trees=200,
    learning_rate=0.05,
    max_depth=5,
    max_leaves=15,
    min_leaf_rows=20,
    feature_share=0.8,
)

# A small ensemble for jobs that only need a reasonable baseline model.
QUICK = TreeSettings(
    trees=30, learning_rate=0.15, max_depth=3, min_leaf_rows=20, feature_share=0.5
)

# Hyperparameter grid for each training algorithm, in ascending order of parameter values.
GRIDS = {
    "gbdt": build_param_grid(
        DEPTH_LIMITED, max_depth=(3, 5), min_leaf_rows=(5, 10), row_share=(0.8, 1.0)
    ),
    "lgbm": build_param_grid(
        LEAF_LIMITED,
        trees=(200, 400),
        learning_rate=(0.03, 0.05),
        max_depth=(3, 5),
        max_leaves=(15, 31),
        min_leaf_rows=(10, 20),
    ),
}


def normalize_algorithm_name(name: str) -> str:
    """Return the trimmed, lowercase algorithm name, raising ``ValueError`` if it is unknown."""
    normalized = str(name).strip().lower()
    if normalized not in GRIDS:
        raise ValueError(
            f"unknown training algorithm {name!r}; choose one of {', '.join(GRIDS)}"
        )
    return normalized
