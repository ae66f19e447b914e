"""Trie index for radius searches over low-cardinality readings without a full scan.

Rows are sorted lexicographically, so rows with a common prefix form a node. A search visits only the values within
its radius and the rows missing that column. Its cost depends on the nearby distinct values, not on the row count.

All matrices have columns on axis 0.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges given by ``starts`` and ``counts`` into parallel arrays of range indices and elements."""
    range_ids = np.arange(len(counts)).repeat(counts)
    return range_ids, np.arange(len(range_ids)) + (
        starts + counts - counts.cumsum()
    ).take(range_ids)


class EncodedColumn(NamedTuple):
    """A dictionary-encoded column: sorted ``distinct`` values (NaN last), row codes (``places``) and typical ``step``."""

    distinct: np.ndarray
    places: np.ndarray
    step: float

    @classmethod
    def of(cls, column: np.ndarray) -> Self:
        """Encode a column that uses NaN for missing values."""
        distinct, counts = np.unique(column[~np.isnan(column)], return_counts=True)
        step = (
            np.median(np.diff(distinct).repeat(counts[1:]))
            if len(distinct) > 1
            else np.inf
        )
        return cls(
            np.append(distinct, np.nan),
            distinct.searchsorted(column).astype(np.min_scalar_type(len(distinct))),
            step,
        )


class _Level:
    """Trie nodes for one column: each parent's missing-value child, plus the other children sorted by key."""

    def __init__(self, parent: np.ndarray, value: np.ndarray):
        missing = np.isnan(value)
        self.firstborn = np.flatnonzero(np.diff(parent, prepend=-1))
        self.without = np.full(parent[-1] + 1, -1)
        self.without[parent[missing]] = np.flatnonzero(missing)
        self.nodes = np.flatnonzero(~missing)
        self.values = value[~missing]
        self._low, self._high = (
            (self.values.min(), self.values.max()) if len(self.values) else (0.0, 0.0)
        )
        self._keys = self._key(parent[~missing], self.values)

    def _key(self, parent: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Return the parent index plus the value scaled to a fraction. Rounding may tie keys but never reorders them."""
        scale = 0.25 / max(self._high / 2 - self._low / 2, 1.0)
        return parent + (value.clip(self._low, self._high) * scale - self._low * scale)

    def between(
        self, parent: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of each parent's children that may lie within the bounds."""
        starts = self._keys.searchsorted(self._key(parent, low))
        return (
            starts,
            self._keys.searchsorted(self._key(parent, high), side="right") - starts,
        )


class Trie:
    """A trie over a non-empty subset of ``rows`` in ``columns``. Each leaf holds identical rows in input order."""

    def __init__(self, columns: Sequence[EncodedColumn], rows: np.ndarray):
        # Fine-grained columns have many values within a radius, so put them last, after most nodes have been pruned.
        self._order = sorted(
            range(len(columns)),
            key=lambda j: (-columns[j].step, -len(columns[j].distinct)),
        )
        self.rows = rows.take(
            np.lexsort([columns[j].places.take(rows) for j in reversed(self._order)])
        )
        self._levels = []
        new_node = np.arange(len(rows)) == 0
        for distinct, codes, _ in (columns[j] for j in self._order):
            codes = codes.take(self.rows)
            new_parent = new_node
            new_node = new_node | np.append(True, codes[1:] != codes[:-1])
            starts = np.flatnonzero(new_node)
            self._levels.append(
                _Level(
                    new_parent.take(starts).cumsum() - 1,
                    distinct.take(codes.take(starts)),
                )
            )
        self.leaf_bounds = np.append(starts, len(rows))

    def among(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows selected by ``mask`` in leaf order, their leaf boundaries, and a mask of non-empty leaves."""
        selected = mask.take(self.rows)
        bounds = np.append(0, selected.cumsum()).take(self.leaf_bounds)
        return self.rows[selected], bounds, np.diff(bounds) > 0

    def gathered(self, leaf_masks: np.ndarray) -> list[np.ndarray]:
        """Return the bitwise OR of the ``leaf_masks`` under each node, as one array per level."""
        node_masks = [leaf_masks]
        for level in self._levels[:0:-1]:
            node_masks.append(np.bitwise_or.reduceat(node_masks[-1], level.firstborn))
        return node_masks[::-1]

    def near(
        self,
        points: np.ndarray,
        radius: np.ndarray,
        target_masks: np.ndarray,
        node_masks: Sequence[np.ndarray],
        max_visits: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find (point, leaf) index pairs whose root mean squared difference may be within the point's ``radius``.

        A point only visits nodes whose ``node_masks`` (from :meth:`gathered`) overlap its entry in ``target_masks``.
        Its search is aborted if it exceeds ``max_visits`` values in one column. The third result marks aborted points.
        """
        column_budget = radius**2 * (1 + 1e-9)
        aborted = np.zeros(len(radius), bool)
        point, node, budget = (
            np.arange(len(radius)),
            np.zeros(len(radius), np.intp),
            column_budget * len(points),
        )
        for column, level, level_masks in zip(
            points[self._order], self._levels, node_masks
        ):
            centre = column.take(point)
            half_width = np.sqrt(budget)
            starts, counts = level.between(
                node, centre - half_width, centre + half_width
            )
            aborted |= np.bincount(point, counts, len(radius)) > max_visits
            is_active = ~aborted.take(point)
            pair, child = expand_ranges(starts, counts * is_active)
            child_budget = (
                budget.take(pair) - (level.values.take(child) - centre.take(pair)) ** 2
            )
            # The distance is a mean, so a row missing this column loses the column's share of the squared-error budget.
            nan_child = level.without.take(node)
            nan_budget = budget - column_budget.take(point)
            nan_pair = np.flatnonzero((nan_child >= 0) & (nan_budget > 0) & is_active)
            point, node = point.take(np.append(pair, nan_pair)), np.append(
                level.nodes.take(child), nan_child.take(nan_pair)
            )
            budget = np.append(np.maximum(child_budget, 0), nan_budget.take(nan_pair))
            relevant = np.flatnonzero(
                level_masks.take(node) & target_masks.take(point) != 0
            )
            if len(relevant) < len(node):
                point, node, budget = (
                    arr.take(relevant) for arr in (point, node, budget)
                )
        return point, node, aborted
