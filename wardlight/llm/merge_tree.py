"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each word has one leaf per symbol, keyed by the rank of its pair with the next symbol and then by position. Internal
nodes store the minimum, so the root is the leftmost merge with the lowest rank. A merge updates three leaves and their
paths to the root, so a word of n bytes costs O(n log n). Words with the same tree size are processed as a vectorized
batch, falling back to a scalar loop once only a few remain active.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from wardlight.llm.words import counts_to_offsets, concat_ranges

_ROOT = 1
_POSITION_BITS = 40
_NO_MERGE = np.iinfo(np.int64).max

# Below this many active words, the overhead of vectorized operations outweighs their benefit.
_FEW_WORDS = 16

# Sentinel for symbols removed by a merge and for the end of each word.
_NOTHING = (1 << 31) - 1


class MergeTable:
    """BPE merge rules in rank order, each given as ``(left_id, right_id, result_id)``."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, results = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        is_last_occurrence = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last_occurrence]
        self.results = results[is_last_occurrence]

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """Mapping from packed pair to rank, for scalar lookups."""
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        return self._pairs.get_indexer((left << 32 | right).ravel()).reshape(left.shape)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each non-empty word until no rule applies, and return the new symbols and offsets."""
        linked_symbols = _LinkedSymbols(self, symbols, offsets)
        lengths = np.diff(offsets)
        for height in range(1, int(lengths.max(initial=1) - 1).bit_length() + 1):
            word_indices = np.flatnonzero(
                (lengths > 1 << height - 1) & (lengths <= 1 << height)
            )
            _merge_all(
                linked_symbols, offsets[word_indices], lengths[word_indices], height
            )
        keep_mask = linked_symbols.symbols[:-1] != _NOTHING
        return (
            linked_symbols.symbols[:-1][keep_mask],
            counts_to_offsets(keep_mask)[offsets],
        )


class _LinkedSymbols:
    """The symbols of all words as doubly linked lists. Position -1 is the sentinel that terminates every list."""

    def __init__(self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray):
        self._table = table
        self.symbols = np.append(symbols, _NOTHING).astype(np.int64, copy=False)
        self._next = np.arange(1, len(symbols) + 2)
        self._previous = np.arange(-1, len(symbols))
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = -1

    def leaves(self, positions: np.ndarray) -> np.ndarray:
        """Return the segment tree leaf values for the pairs that start at ``positions``."""
        ranks = self._table.ranks(
            self.symbols[positions], self.symbols[self._next[positions]]
        )
        return np.where(ranks < 0, _NO_MERGE, ranks << _POSITION_BITS | positions)

    def merge(self, roots: np.ndarray) -> np.ndarray:
        """Apply one merge per word and return the three positions in each word whose pairs changed."""
        left = roots & (1 << _POSITION_BITS) - 1
        right = self._next[left]
        predecessor = self._previous[left]
        self.symbols[left], self.symbols[right] = (
            self._table.results[roots >> _POSITION_BITS],
            _NOTHING,
        )
        self._next[left] = successor = self._next[right]
        self._previous[successor] = left
        return np.array([np.where(predecessor < 0, left, predecessor), left, right])

    def finish(self, tree: list[int], start: int) -> None:
        """Apply all remaining merges to the word at ``start``. Tree updates stop at the first unchanged node."""
        symbols, next_pos, prev_pos = map(
            memoryview, (self.symbols, self._next, self._previous)
        )
        rank_of = self._table.rank_of
        results = memoryview(self._table.results)
        leaf_offset = len(tree) // 2 - start
        while tree[_ROOT] < _NO_MERGE:
            rank, left = divmod(tree[_ROOT], 1 << _POSITION_BITS)
            right = next_pos[left]
            predecessor = prev_pos[left]
            symbols[left], symbols[right] = results[rank], _NOTHING
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            for position in (
                (right, left) if predecessor < 0 else (right, predecessor, left)
            ):
                rank = rank_of.get(
                    symbols[position] << 32 | symbols[next_pos[position]]
                )
                node = leaf_offset + position
                minimum = (
                    _NO_MERGE if rank is None else rank << _POSITION_BITS | position
                )
                while node and tree[node] != minimum:
                    tree[node], sibling = minimum, tree[node ^ 1]
                    node = node >> 1
                    minimum = sibling if sibling < minimum else minimum


def _merge_all(
    linked_symbols: _LinkedSymbols, starts: np.ndarray, lengths: np.ndarray, height: int
) -> None:
    width = 1 << height
    trees = np.full((len(starts), 2 * width), _NO_MERGE)
    trees[:, width:][np.arange(width) < lengths[:, None]] = linked_symbols.leaves(
        concat_ranges(starts, lengths)
    )
    for level_start in (1 << depth for depth in reversed(range(height))):
        children = trees[:, 2 * level_start : 4 * level_start]
        trees[:, level_start : 2 * level_start] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    nodes = trees.ravel()
    tree_offsets = np.arange(len(starts)) * 2 * width
    while (
        np.count_nonzero(is_active := nodes[tree_offsets + _ROOT] < _NO_MERGE)
        >= _FEW_WORDS
    ):
        tree_offsets = tree_offsets[is_active]
        starts = starts[is_active]
        changed_positions = linked_symbols.merge(nodes[tree_offsets + _ROOT])
        node_indices = tree_offsets + width + changed_positions - starts
        nodes[node_indices] = values = linked_symbols.leaves(changed_positions)
        for _ in range(height):
            values = np.minimum(values, nodes[node_indices ^ 1])
            node_indices = (node_indices + tree_offsets) >> 1
            nodes[node_indices] = values
    for tree_offset, start in zip(
        tree_offsets[is_active].tolist(), starts[is_active].tolist()
    ):
        linked_symbols.finish(
            nodes[tree_offset : tree_offset + 2 * width].tolist(), start
        )
