"""Histogram-based decision trees: per-task gradient histograms and split finding.

Input rows are passed as ``codes``, a features-by-rows matrix of bin indices in which 0 means missing.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np

BINS = 32
SLOTS = BINS + 1

_NO_SPLIT = 255
_MIN_ROWS_FOR_PAIRING = 1_000
_ONES = np.ones(SLOTS, complex)

# L2 penalty added to a leaf's Hessian sum, so that a few poorly fitted rows cannot cause a huge update.
_LEAF_L2_PENALTY = 1.0


def encode(values: np.ndarray, bin_edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Convert a rows-by-features matrix to bin codes using each feature's upper bin edges."""
    codes = np.empty(values.T.shape, np.uint8)
    for feature_codes, column, edges in zip(codes, values.T, bin_edges):
        # With so few edges, counting those below a value is faster than a binary search.
        edge_is_below = np.append(-np.inf, edges)[:, None] < np.ascontiguousarray(
            column
        )
        edge_is_below.view(np.uint8).sum(axis=0, dtype=np.uint8, out=feature_codes)
    return codes


def build_histogram(
    codes: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> np.ndarray:
    """Build a histogram of gradient sums, Hessian sums and row counts, indexed by statistic, feature, node and bin.

    Rows whose node ID equals ``n_nodes`` are excluded.
    """
    return build_histogram_from_packed(
        codes, node_ids, n_nodes, *pack_gradients(gradient, hessian)
    )


def pack_gradients(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, float]:
    """Pack each row's gradient and scaled Hessian into one complex number.

    Returns the packed values and the scale factor that keeps the Hessian sum below 0.5.
    """
    scale = 2.0 ** math.frexp(2 * hessian.sum(dtype=float))[1]
    packed = np.empty(len(gradient), np.result_type(gradient, hessian, np.complex64))
    packed.real, packed.imag = gradient, hessian * (1 / scale)
    return packed, scale


def build_histogram_from_packed(
    codes: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    packed: np.ndarray,
    scale: float,
) -> np.ndarray:
    """Like :func:`build_histogram`, but take the output of :func:`pack_gradients`, reusable across tree levels."""
    # One complex sum accumulates all three statistics. In its imaginary component, the integer part is the row count
    # and the fractional part is the scaled Hessian sum.
    packed = packed.view(packed.real.dtype).astype(float).view(complex)
    packed += 1j
    sums = np.empty((len(codes), n_nodes, SLOTS), complex)

    # With many rows per node, it is faster to build a joint histogram of two features and take its marginals.
    n_paired = (
        len(codes) // 2 * 2 if len(packed) > _MIN_ROWS_FOR_PAIRING * n_nodes else 0
    )
    offsets = node_ids.astype(np.min_scalar_type((n_nodes + 1) * SLOTS**2)) * SLOTS
    for feature in range(0, n_paired, 2):
        joint = _sum_by_cell(
            (offsets + codes[feature]) * SLOTS + codes[feature + 1],
            packed,
            n_nodes,
            SLOTS,
            SLOTS,
        )
        sums[feature], sums[feature + 1] = joint @ _ONES, _ONES @ joint
    for feature_idx in range(n_paired, len(codes)):
        sums[feature_idx] = _sum_by_cell(
            offsets + codes[feature_idx], packed, n_nodes, SLOTS
        )
    counts = np.floor(sums.imag)
    return np.array([sums.real, (sums.imag - counts) * scale, counts])


def _sum_by_cell(
    cell_indices: np.ndarray, packed: np.ndarray, n_nodes: int, *shape: int
) -> np.ndarray:
    sums = np.zeros((n_nodes + 1, *shape), complex)
    np.add.at(sums.ravel(), cell_indices.astype(np.intp), packed)
    return sums[:n_nodes]


class HistogramBatch:
    """A batch of histograms aggregated as a unit. They are sparse, so only non-empty cells are serialised."""

    def __init__(self, histograms: Sequence[np.ndarray]):
        self._shapes = [histogram.shape[1:] for histogram in histograms]
        self.cells = np.concatenate(
            [histogram.reshape(3, -1) for histogram in histograms], axis=1
        )

    def __iadd__(self, other: Self) -> Self:
        self.cells += other.cells
        return self

    def __iter__(self) -> Iterator[np.ndarray]:
        parts = np.split(
            self.cells, np.cumsum(list(map(math.prod, self._shapes))), axis=1
        )
        return (part.reshape(3, *shape) for part, shape in zip(parts, self._shapes))

    def __getstate__(self) -> tuple:
        nonempty_mask = self.cells[2] > 0
        gradient, hessian, count = self.cells.compress(nonempty_mask, axis=1)
        count = count.astype(np.min_scalar_type(int(count.max(initial=0))))
        return self._shapes, np.packbits(nonempty_mask), (gradient, hessian, count)

    def __setstate__(self, state: tuple) -> None:
        self._shapes, nonempty_bitmap, sums = state
        self.cells = np.zeros((3, sum(map(math.prod, self._shapes))))
        indices = np.flatnonzero(np.unpackbits(nonempty_bitmap).view(bool))
        for cells, values in zip(self.cells, sums):
            cells[indices] = values


@dataclass
class Tree:
    """A complete binary tree in which node ``i`` has the children ``2i`` and ``2i + 1`` and the root is 1.

    A row goes right if its bin code exceeds the node's threshold ``cut``, or is missing and ``missing_right`` is set.
    An unsplit node sends every row left, so all rows reach the same depth, where ``value`` holds the leaf outputs.
    """

    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.intp))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint8))
    missing_right: np.ndarray = field(default_factory=lambda: np.zeros(1, bool))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(1))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @property
    def width(self) -> int:
        """The number of nodes on the current deepest level."""
        return len(self.feature)

    @property
    def depth(self) -> int:
        """The number of levels that have been split."""
        return self.width.bit_length() - 1

    @property
    def splits(self) -> bytes:
        """A byte signature of the split rules, ignoring the feature index of unsplit nodes."""
        return (
            (self.feature * (self.cut != _NO_SPLIT)).tobytes()
            + self.cut.tobytes()
            + self.missing_right.tobytes()
        )

    def route(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's zero-based leaf index.

        Every split is evaluated for every row, and the results are combined bottom-up. On byte arrays
        this is several times faster than traversing each row's path.
        """
        goes_right = self._goes_right(codes, slice(None)).view(np.uint8)
        leaf_ids = np.arange(self.width, dtype=np.uint8)[:, None]
        while n_nodes := len(leaf_ids) // 2:
            left, right = leaf_ids[0::2], leaf_ids[1::2]
            leaf_ids = left + goes_right[n_nodes : 2 * n_nodes] * (right - left)
        return np.full(codes.shape[1], leaf_ids[0], np.intp)

    def step_down(
        self, codes: np.ndarray, node_ids: np.ndarray, depth: int
    ) -> np.ndarray:
        """Map each row's node index within the level at ``depth`` to its index in the next level, as ``uint8``."""
        level = slice(1 << depth, 2 << depth)
        in_node = node_ids == np.arange(1 << depth, dtype=np.uint8)[:, None]
        return (
            node_ids + node_ids + (self._goes_right(codes, level) & in_node).any(axis=0)
        )

    def _goes_right(self, codes: np.ndarray, nodes: slice) -> np.ndarray:
        # Subtracting one wraps the missing-value code (0) around to the largest uint8 value.
        shift = self.missing_right.view(np.uint8)[nodes, None]
        return codes[self.feature[nodes]] - shift > self.cut[nodes, None] - shift

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return this tree's contribution to each row's log-odds."""
        return self.value.take(self.route(codes))

    def split(
        self,
        histogram: np.ndarray,
        features: np.ndarray,
        min_leaf_rows: int | np.ndarray,
    ) -> np.ndarray:
        """Add a level by applying the highest-gain split to each leaf, and return the new leaves' sums.

        ``features`` holds the feature indices of ``histogram`` and may have one column per node.
        ``min_leaf_rows`` may have one row per node.
        """
        cumulative = histogram.cumsum(axis=-1)
        total = cumulative[:, :1, :, -1:]
        # Missing values go left by default; features that have any are also evaluated with them on the right.
        with_missing = np.flatnonzero(histogram[2, :, :, 0].any(axis=1))
        candidates = np.append(np.arange(len(features)), with_missing)
        left = np.concatenate(
            [
                cumulative,
                cumulative[:, with_missing] - histogram[:, with_missing, :, :1],
            ],
            axis=1,
        )
        right = total - left
        scores = np.where(
            np.minimum(left[2], right[2]) >= min_leaf_rows,
            _structure_score(left) + _structure_score(right),
            0,
        )

        nodes = np.arange(self.width)
        best, threshold = np.divmod(
            scores.transpose(1, 0, 2).reshape(self.width, -1).argmax(axis=1), SLOTS
        )
        gain = scores[best, nodes, threshold] - _structure_score(total).ravel()
        should_split = gain > 1e-9
        # If a node had no missing values in training, send them to the larger child at prediction time.
        has_missing = histogram[2, candidates[best], nodes, 0] > 0
        majority_right = (
            right[2, best, nodes, threshold] > left[2, best, nodes, threshold]
        )
        missing_right = np.where(has_missing, best >= len(features), majority_right)
        features_by_node = np.broadcast_to(
            features.reshape(len(features), -1), histogram.shape[1:3]
        )
        self.feature = np.append(
            self.feature, features_by_node[candidates[best], nodes]
        )
        self.cut = np.append(
            self.cut, np.where(should_split, threshold, _NO_SPLIT).astype(np.uint8)
        )
        self.missing_right = np.append(self.missing_right, missing_right & should_split)
        self.gain = np.append(self.gain, np.where(should_split, gain, 0))
        right_sums = right[:, best, nodes, threshold] * should_split
        return np.stack(
            [total.reshape(right_sums.shape) - right_sums, right_sums], axis=-1
        ).reshape(3, -1)

    def prune(self, max_leaves: int, leaf_sums: np.ndarray) -> np.ndarray:
        """Prune to at most ``max_leaves`` leaves, keeping the splits that best-first (leaf-wise) growth would make.

        Returns ``leaf_sums`` re-aggregated over the leaves of the pruned tree.
        """
        if np.count_nonzero(self.gain) < max_leaves:
            return leaf_sums
        gain = self.gain.tolist()
        keep_mask = np.zeros(self.width, bool)
        frontier, remaining_splits = [1], max_leaves - 1
        while remaining_splits:
            # Unsplit nodes do not add a leaf, so expand them first.
            node = max(frontier, key=lambda candidate: gain[candidate] or np.inf)
            frontier.remove(node)
            frontier += [
                child for child in (2 * node, 2 * node + 1) if child < len(gain)
            ]
            keep_mask[node] = True
            remaining_splits -= gain[node] > 0
        self.cut[~keep_mask], self.missing_right[~keep_mask], self.gain[~keep_mask] = (
            _NO_SPLIT,
            False,
            0,
        )
        target_nodes = np.ones(self.width, np.intp)
        for bit in reversed(range(self.depth)):
            target_nodes = 2 * target_nodes + (
                np.arange(self.width) >> bit & keep_mask[target_nodes]
            )
        return np.array(
            [
                np.bincount(target_nodes - self.width, sums, self.width)
                for sums in leaf_sums
            ]
        )

    def close(self, leaf_sums: np.ndarray, learning_rate: float) -> None:
        """Set each leaf's value to its Newton step, scaled by ``learning_rate``."""
        gradient, hessian, _ = leaf_sums
        self.value = -learning_rate * gradient / (hessian + _LEAF_L2_PENALTY)

    def to_lists(self) -> dict[str, list]:
        """Convert the tree to a dict of plain lists for serialisation."""
        return {name: values.tolist() for name, values in vars(self).items()}

    @classmethod
    def from_lists(cls, state: dict[str, list]) -> "Tree":
        """Rebuild a tree from the output of :meth:`to_lists`."""
        return cls(
            **{
                name: np.array(state[name], default.dtype)
                for name, default in vars(cls()).items()
            }
        )


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _LEAF_L2_PENALTY)
