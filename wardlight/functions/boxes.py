"""A k-d tree over rows with missing values that prunes neighbor searches by bounding box.

The distance between two rows is the root mean squared difference over the columns observed in both. Rows are first
split by missingness pattern and then at the midpoint of their widest column, so a leaf is narrow in every column.

Searches take ``points`` and their per-column search ``radii``, with columns on the first axis. A row matches if its
distance to the point is less than the point's radius for at least one column observed in that row.
"""

from collections.abc import Iterator

import numpy as np

Pairs = tuple[np.ndarray, ...]

_NO_CHILD = -1
_PAIR_BATCH_SIZE = 8192


def _pop_batches(stack: list[Pairs]) -> Iterator[Pairs]:
    """Drain a stack in similarly sized batches while the caller keeps pushing. Depth-first order bounds memory use."""
    while stack:
        chunks = [stack.pop()]
        while stack and sum(len(pairs[0]) for pairs in chunks) < _PAIR_BATCH_SIZE // 2:
            chunks.append(stack.pop())
        batch = (
            tuple(map(np.concatenate, zip(*reversed(chunks))))
            if len(chunks) > 1
            else chunks[0]
        )
        if len(batch[0]) > _PAIR_BATCH_SIZE:
            stack.append(tuple(array[:-_PAIR_BATCH_SIZE] for array in batch))
        if len(batch[0]):
            yield tuple(array[-_PAIR_BATCH_SIZE:] for array in batch)


class BoxTree:
    """A k-d tree over ``rows``, rooted at node 0. A leaf holds at most ``leaf_size`` rows, or only identical rows."""

    def __init__(self, rows: np.ndarray, leaf_size: int = 1):
        levels = []
        row_indices = np.arange(len(rows))
        sizes = np.array([len(rows)])
        offset = 0
        parent_cell = np.full((2, 1, rows.shape[1]), np.nan)
        self.leaf_of = np.zeros(len(rows), np.intp)
        while len(row_indices):
            values = rows[row_indices]
            starts = np.cumsum(sizes) - sizes
            nodes = np.arange(len(sizes))
            low, high = box = np.array(
                [np.fmin.reduceat(values, starts), np.fmax.reduceat(values, starts)]
            )
            observed_frac = (
                np.add.reduceat(~np.isnan(values), starts, dtype=int) / sizes[:, None]
            )
            width = np.nan_to_num(high - low)
            partial_frac = observed_frac * (observed_frac < 1)
            mixed_nulls = partial_frac.any(axis=1)
            column = np.where(
                mixed_nulls, partial_frac.argmax(axis=1), width.argmax(axis=1)
            )
            lower, upper = box[:, nodes, column]
            threshold = np.where(
                mixed_nulls,
                np.inf,
                np.minimum(lower / 2 + upper / 2, np.nextafter(upper, -np.inf)),
            )
            is_split = (mixed_nulls | width.any(axis=1)) & (sizes > leaf_size)
            child = np.where(
                is_split, offset + len(sizes) + 2 * np.cumsum(is_split) - 2, _NO_CHILD
            )

            # A node's cell holds the bounds known during traversal: only the split column's bounds are refreshed.
            cell = np.where(np.isnan(parent_cell), box, parent_cell)
            levels.append(
                (
                    low,
                    high,
                    observed_frac == 1,
                    mixed_nulls,
                    column,
                    threshold,
                    child,
                    *cell[:, nodes, column],
                )
            )
            cell[:, nodes, column] = cell[:, mixed_nulls] = np.nan
            parent_cell = cell[:, is_split].repeat(2, axis=1)

            node = np.repeat(nodes, sizes)
            self.leaf_of[row_indices], offset = offset + node, offset + len(sizes)
            next_node = (
                child[node]
                + ~(values[np.arange(len(node)), column[node]] <= threshold[node])
            )[is_split[node]]
            row_indices = row_indices[is_split[node]][
                np.argsort(next_node, kind="stable")
            ]
            sizes = np.bincount(next_node - offset)
        stacked = (np.concatenate(parts).T.copy() for parts in zip(*levels))
        (
            self._low,
            self._high,
            self._complete,
            self._mixed,
            self._column,
            self._cut,
            self._child,
            *cell,
        ) = stacked
        self._cut_low, self._cut_high = (
            np.array(
                [
                    cell_bound,
                    bounds[self._column, self._child],
                    bounds[self._column, self._child + 1],
                ]
            )
            for cell_bound, bounds in zip(cell, (self._low, self._high))
        )

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of ``rows``, which need not be the rows the tree was built from."""
        node = np.zeros(len(rows), np.intp)
        while len(active := np.flatnonzero(self._child[node] != _NO_CHILD)):
            current = node[active]
            node[active] = self._child[current] + ~(
                rows[active, self._column[current]] <= self._cut[current]
            )
        return node

    def enclose(
        self,
        leaves: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        complete: np.ndarray,
    ) -> None:
        """Expand the bounding boxes used by :meth:`leaves_near` to cover all rows assigned to ``leaves``.

        ``complete`` marks the columns with no missing values in those rows.
        """
        updates = (
            (self._low, low, np.fmin),
            (self._high, high, np.fmax),
            (self._complete, complete, np.logical_and),
        )
        for bounds, leaf_values, merge in updates:
            bounds[:, leaves] = leaf_values.T
            for node in np.flatnonzero(self._child != _NO_CHILD)[::-1]:
                bounds[:, node] = merge(
                    bounds[:, self._child[node]], bounds[:, self._child[node] + 1]
                )

    def leaves_near(self, points: np.ndarray, radii: np.ndarray) -> Iterator[Pairs]:
        """Yield batches of (point index, leaf) pairs where the leaf's bounding box may contain a matching row."""
        return (
            batch[:2]
            for batch in self._by_boxes(points, radii, self._child != _NO_CHILD)
        )

    def rows_near(self, points: np.ndarray, radii: np.ndarray) -> Iterator[Pairs]:
        """Yield pairs like :meth:`leaves_near`, but several times faster, for trees whose leaves hold identical rows.

        The caller may shrink ``radii`` during iteration. Once a node's rows share a missingness pattern, each step
        updates the distance incrementally for the split column only (Arya and Mount, 1993).
        """
        for point, start, lower_bound, n_shared in self._by_boxes(
            points, radii, self._mixed
        ):
            stack = [(np.arange(len(point)), start, lower_bound * n_shared)]
            for step, (search_idx, node, sq_sum) in enumerate(_pop_batches(stack)):
                if step % 16 == 0:
                    max_sq_sum = self._wanted(radii, point, start) * n_shared
                is_internal = self._child.take(node) != _NO_CHILD
                yield point.take(search_idx[~is_internal]), node[~is_internal]
                search_idx, node, sq_sum = (
                    search_idx[is_internal],
                    node[is_internal],
                    sq_sum[is_internal],
                )
                x = points.take(
                    self._column.take(node) * points.shape[1] + point.take(search_idx)
                )
                axis_dist = np.maximum(
                    self._cut_low.take(node, axis=1) - x,
                    x - self._cut_high.take(node, axis=1),
                )
                parent_term, *child_terms = np.square(
                    np.fmax(axis_dist, 0, out=axis_dist), out=axis_dist
                )
                for side, child_sq_sum in enumerate(
                    sq_sum - parent_term + term for term in child_terms
                ):
                    in_range = np.flatnonzero(
                        child_sq_sum < max_sq_sum.take(search_idx)
                    )
                    stack.append(
                        (
                            search_idx.take(in_range),
                            self._child.take(node.take(in_range)) + side,
                            child_sq_sum.take(in_range),
                        )
                    )

    def _wanted(
        self, radii: np.ndarray, point: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        return (
            radii.take(point, axis=1) * ~np.isnan(self._low.take(node, axis=1))
        ).max(axis=0) ** 2

    def _by_boxes(
        self, points: np.ndarray, radii: np.ndarray, expandable: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield points, their first in-range non-``expandable`` nodes, squared-distance lower bounds and term counts."""
        active = np.flatnonzero(radii.any(axis=0))
        stack = [(active, np.zeros_like(active))]
        candidates = []
        for point, node in _pop_batches(stack):
            x = points.take(point, axis=1)
            axis_dist = np.maximum(
                self._low.take(node, axis=1) - x, x - self._high.take(node, axis=1)
            )
            sq_dist = np.square(np.maximum(axis_dist, 0, out=axis_dist), out=axis_dist)
            # A partially observed column cannot lower the mean by more than the column with the smallest distance would.
            min_sq_dist = np.fmin.reduce(sq_dist)
            is_shared = sq_dist >= 0
            n_shared = is_shared.sum(axis=0, dtype=np.uint8)
            lower_bound = (
                np.fmax(
                    sq_dist * self._complete.take(node, axis=1), min_sq_dist * is_shared
                ).sum(axis=0)
                / n_shared
            )
            in_range, expand = lower_bound < self._wanted(
                radii, point, node
            ), expandable.take(node)
            candidates.append(
                tuple(
                    array[in_range & ~expand]
                    for array in (point, node, lower_bound, n_shared)
                )
            )
            stack.append(
                (
                    point[in_range & expand].repeat(2),
                    (self._child[node[in_range & expand], None] + (0, 1)).ravel(),
                )
            )
            if sum(len(pairs[0]) for pairs in candidates) >= 4 * _PAIR_BATCH_SIZE:
                yield from _pop_batches(candidates)
        yield from _pop_batches(candidates)
