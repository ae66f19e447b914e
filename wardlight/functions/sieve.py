"""Bitmap index for batched bounding-box queries. A missing value matches any bounds.

Trees handle such rows poorly because they need one traversal per combination of missing columns. Here each bound maps
to a bitmap of the rows that satisfy it, so a box query costs one pass over a few words per bound.

All matrices have columns on axis 0.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Parallel arrays of box indices and matching row indices.
Pairs = tuple[np.ndarray, np.ndarray]

_BINS = 512

# Minimum box and pair counts for boxes that bound the same columns to get dedicated bitmaps of only the relevant rows.
_OWN_SETS_BOXES, _OWN_SETS_PAIRS = 48, 3_000_000

# Batch sizes that keep the bitmaps in CPU cache and bound memory usage per step.
_ROWS_AT_ONCE = 8192
_WORDS_AT_ONCE = 16_384
_PAIRS_AT_ONCE = 8192


def batch_pairs(pairs: Iterable[tuple[np.ndarray, ...]]) -> Iterator[np.ndarray]:
    """Concatenate small chunks of pairs into batches large enough to process efficiently."""
    buffer, count = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        if (count := count + len(chunk[0])) >= _PAIRS_AT_ONCE:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


class Sieve:
    """Bitmap index over ``values`` that bins each column's distinct values. Query bounds are widened to whole bins."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._seen = ~np.isnan(values)
        self._bottoms = []
        self._tops = []
        self._bins = np.zeros(values.shape, np.uint16)
        for column, observed, bins in zip(values, self._seen, self._bins):
            distinct = np.unique(column[observed])
            starts = np.arange(0, len(distinct), len(distinct) // _BINS + 1)
            self._bottoms.append(distinct[starts])
            self._tops.append(np.maximum.reduceat(distinct, starts))
            bins[observed] = self._tops[-1].searchsorted(column[observed])

    def inside(
        self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, targets: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield chunks of (box, row) pairs for the ``rows`` inside each box that have a value in one of its ``targets``.

        NaN bounds leave a column unbounded. A row with values only in unbounded columns does not match.
        """
        bounded = ~np.isnan(low)
        observed = self._seen.take(rows, axis=1)
        patterns, pattern_ids = _distinct_combinations(bounded)
        order = np.argsort(pattern_ids, kind="stable")
        sizes = np.bincount(pattern_ids)
        is_common = sizes >= max(_OWN_SETS_BOXES, _OWN_SETS_PAIRS / len(rows))
        ends = sizes.cumsum()
        for i in np.flatnonzero(is_common):
            boxes = order[ends[i] - sizes[i] : ends[i]]
            relevant = observed[patterns[:, i]].any(axis=0) & observed[
                targets.take(boxes, axis=1).any(axis=1)
            ].any(axis=0)
            yield from self._sift(rows[relevant], boxes, low, high, targets)
        if not is_common.all():
            yield from self._sift(
                rows, order[~is_common.repeat(sizes)], low, high, targets
            )

    def _sift(
        self, rows: np.ndarray, boxes: np.ndarray, *query_arrays: np.ndarray
    ) -> Iterator[Pairs]:
        for box, offset, word in batch_pairs(
            self._words_inside(rows, boxes, *query_arrays)
        ):
            word = word.view(np.uint64)
            while len(word):
                remaining_bits = word & (word - 1)
                yield box, rows.take(
                    offset + np.bitwise_count((word ^ remaining_bits) - 1)
                )
                nonzero = np.flatnonzero(remaining_bits != 0)
                box = box.take(nonzero)
                offset = offset.take(nonzero)
                word = remaining_bits.take(nonzero)

    def _words_inside(
        self, rows: np.ndarray, boxes: np.ndarray, *query_arrays: np.ndarray
    ) -> Iterator[tuple]:
        """Yield box indices, offsets into ``rows``, and bitmap words marking matches in the 64 rows from each offset.

        Consecutive boxes should bound the same columns, so that all other columns can be skipped.
        """
        low, high, targets = (matrix.take(boxes, axis=1) for matrix in query_arrays)
        bounded, ranges = ~np.isnan(low), {}
        (patterns, pattern_ids), (target_sets, target_ids) = _distinct_combinations(
            bounded
        ), _distinct_combinations(targets)
        for j in np.flatnonzero(bounded.any(axis=1)).tolist():
            first, end = ranges[j] = np.zeros(len(boxes), np.intp), np.full(
                len(boxes), len(self._tops[j])
            )
            first[bounded[j]] = self._tops[j].searchsorted(low[j, bounded[j]])
            end[bounded[j]] = self._bottoms[j].searchsorted(
                high[j, bounded[j]], side="right"
            )

        for start in range(0, len(rows), _ROWS_AT_ONCE):
            chunk = rows[start : start + _ROWS_AT_ONCE]
            observed = np.pad(
                self._seen.take(chunk, axis=1), ((0, 0), (0, -len(chunk) % 64))
            )
            validity = np.packbits(observed, axis=1, bitorder="little").view("<u8")
            bitmaps = {
                j: self._sets(j, chunk, np.flatnonzero(observed[j])) for j in ranges
            }
            num_words = validity.shape[1]
            has_overlap = _unions(validity, patterns)
            has_target = _unions(validity, target_sets)
            for box_start in range(0, len(boxes), _WORDS_AT_ONCE // num_words):
                batch = slice(box_start, box_start + _WORDS_AT_ONCE // num_words)
                matches = has_overlap.take(
                    pattern_ids[batch], axis=0
                ) & has_target.take(target_ids[batch], axis=0)
                for j in np.flatnonzero(bounded[:, batch].any(axis=1)).tolist():
                    for bound_bitmaps, bins in zip(bitmaps[j], ranges[j]):
                        matches &= bound_bitmaps.take(bins[batch], axis=0)
                hits = np.flatnonzero(matches != 0)
                yield boxes[batch].take(
                    hits // num_words
                ), start + hits % num_words * 64, matches.take(hits).view(np.int64)

    def _sets(
        self, column: int, rows: np.ndarray, seen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build bitmaps of the ``rows`` at or above each bin and of those below it. Missing values appear in both."""
        below = np.zeros(
            (len(self._tops[column]) + 1, (len(rows) + 63) // 64), np.uint64
        )
        word_indices = (
            self._bins[column].take(rows.take(seen)) + np.intp(1)
        ) * below.shape[1] + (seen >> 6)
        np.add.at(
            below.ravel(), word_indices, np.uint64(1) << (seen & 63).view(np.uint64)
        )
        below = below.cumsum(axis=0)
        return ~below, below | ~below[-1]


def _unions(sets: Sequence[np.ndarray], combinations: np.ndarray) -> np.ndarray:
    """Return the union of the bitmaps in ``sets`` for each combination of columns."""
    unions = np.zeros((combinations.shape[1], len(sets[0])), np.uint64)
    for has_column, bitmap in zip(combinations, sets):
        unions[has_column] |= bitmap
    return unions


def _distinct_combinations(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct combinations of ``flags`` and the index of each box's combination."""
    order = np.lexsort(flags)
    inverse = np.empty(flags.shape[1], np.intp)
    is_first = np.append(True, np.diff(flags.take(order, axis=1)).any(axis=0))
    inverse[order] = is_first.cumsum() - 1
    return flags.take(order[is_first], axis=1), inverse
