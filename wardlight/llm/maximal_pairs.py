"""Find nearby maximal pairs using a suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Two occurrences of a string are a maximal pair if both their preceding symbols and their following symbols differ.
Suffixes with a common prefix form an interval of the suffix array, and these intervals nest as a tree. Suffixes
under different children of a node differ after its prefix. Each node groups its suffixes by preceding symbol,
so any pair drawn from different children and different groups is maximal by construction.
"""

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np

# Sorted positions, split into pages so that an insert shifts one page rather than the whole list.
_Pages = list[list[int]]
_PAGE_POSITIONS = 512

# A node's suffix positions, grouped by preceding symbol.
_Classes = dict[int, _Pages]

# (start of the first occurrence, distance to the second occurrence, match length)
Pair = tuple[int, int, int]


def build_suffix_array(
    symbols: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) with the next, or 0 below ``min_length``.

    ``symbols`` must be non-negative and end with a unique sentinel. Uses prefix doubling, where each round re-sorts
    only the suffixes that are still tied. In natural-language text, their number drops quickly.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    ranks = []
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[key_order]]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank = ranks[-1].copy() if ranks else np.empty(size, np.int32)
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) * size
            + rank[suffix_array[tied] + (1 << len(ranks))]
        )
        ranks.append(rank)

    coarse_rank = ranks[min(min_length.bit_length(), len(ranks)) - 1]
    candidates = np.flatnonzero(np.diff(coarse_rank[suffix_array]) == 0)
    lower = suffix_array[candidates]
    upper = suffix_array[candidates + 1]
    lengths = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lengths[rank[lower + lengths] == rank[upper + lengths]] += 1 << level
    lcp = np.zeros(size, np.int64)
    lcp[candidates] = lengths * (lengths >= min_length)
    return suffix_array, lcp


def overlapping_pairs(
    symbols: np.ndarray, min_length: int, min_ratio: int
) -> Iterator[Pair]:
    """Yield maximal pairs whose length is at least ``min_length`` and at least ``min_ratio`` times their distance.

    The tree is traversed bottom-up, so pairs with the same start are yielded longest first. A suffix is paired only
    with its neighbours in each group: any farther match within range just skips a period of the same run.
    """
    suffix_array, lcp = build_suffix_array(symbols, min_length)
    in_tree = (lcp > 0) | (np.roll(lcp, 1) > 0)
    before = np.roll(symbols, 1).tolist()
    stack: list[tuple[int, int, _Classes]] = []
    for position, next_depth in zip(
        suffix_array[in_tree].tolist(), lcp[in_tree].tolist()
    ):
        size, groups = 1, {before[position]: [[position]]}
        while stack and stack[-1][0] >= next_depth:
            depth, prev_size, prev_groups = stack.pop()
            # Small-to-large merging keeps the total cost at O(n log n).
            smaller, groups = (
                (groups, prev_groups) if size <= prev_size else (prev_groups, groups)
            )
            yield from _pairs_between(
                smaller, groups, before, depth, depth // min_ratio
            )
            for symbol, pages in smaller.items():
                if (target_pages := groups.setdefault(symbol, pages)) is not pages:
                    _merge_into(target_pages, pages)
            size += prev_size
        if next_depth:
            stack.append((next_depth, size, groups))


def _merge_into(target_pages: _Pages, source_pages: _Pages) -> None:
    for position in chain.from_iterable(source_pages):
        page_index = bisect(target_pages, [position], 1) - 1
        insort(page := target_pages[page_index], position)
        if len(page) > _PAGE_POSITIONS:
            target_pages[page_index : page_index + 1] = (
                page[: len(page) // 2],
                page[len(page) // 2 :],
            )


def _neighbours(pages: _Pages, position: int) -> list[int]:
    """Return the predecessor and successor, if any, of a ``position`` that is not in ``pages``."""
    next_page_index = bisect(pages, [position], 1)
    insert_index = bisect(page := pages[next_page_index - 1], position)
    if insert_index == len(page) and next_page_index < len(pages):
        return [page[-1], pages[next_page_index][0]]
    return page[max(0, insert_index - 1) : insert_index + 1]


def _pairs_between(
    smaller: _Classes, larger: _Classes, before: list[int], depth: int, max_dist: int
) -> Iterator[Pair]:
    for symbol, pages in smaller.items():
        for position in chain.from_iterable(pages):
            # A frequent phrase can have many distinct preceding symbols, but only those within max_dist matter.
            use_window = len(larger) > 2 * max_dist + 1
            for other in (
                larger.keys()
                & before[max(0, position - max_dist) : position + max_dist + 1]
                if use_window
                else larger
            ):
                if other != symbol:
                    for neighbour in _neighbours(larger[other], position):
                        if abs(neighbour - position) <= max_dist:
                            yield min(neighbour, position), abs(
                                neighbour - position
                            ), depth
