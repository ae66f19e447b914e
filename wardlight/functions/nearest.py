"""Nearest-donor search within the bounded subset of one patient's rows assigned to a task.

Rows are vectors with NaN for missing values. The distance between two rows is the root mean squared difference
over the columns observed in both, rounded to six decimals; it is undefined if they share no observed column.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from wardlight.functions.boxes import BoxTree
from wardlight.functions.sieve import Sieve, batch_pairs
from wardlight.functions.trie import EncodedColumn, Trie, expand_ranges

NO_DONOR = -1

# Distance limit for a cell that needs no donors: no distance is below it.
CLOSED = 0.0

# Number of donors ranked by brute force. Each later batch grows the total searched by the growth factor.
_MEASURED_DONORS = 192
_WAVE_GROWTH = 4

# A receiver group gets its own tree once its size squared reaches this multiple of the donor count.
_TREE_COST = 16

# Maximum stride and minimum size of the initial donor sample in a sieve search.
_STRIDE, _LEAST_SAMPLE = 64, 48

# Minimum group size and maximum donors per receiver to build a trie for receivers with the same observed columns.
_TRIE_RECEIVERS, _TRIE_DONORS = 24, 12_000

# The sieve suits high-cardinality readings better, so a trie needs a column with at most this many distinct values.
_TRIE_VALUES = 4_096

# Trie search settings: radius growth factor, maximum expansions, and maximum values followed per column.
_WIDENING = 1.5
_MOST_WIDENINGS = 32
_MOST_FOLLOWED = 1_500

# Batch sizes that bound memory usage per step.
_RECEIVERS_AT_ONCE = 512
_PAIRS_AT_ONCE = 16_384


@dataclass(frozen=True)
class DistanceTolerance:
    """Allows a search to accept donors at up to ``offset + factor * d``, where ``d`` is the true distance."""

    offset: float = 0.0
    factor: float = 1.0

    def reach(self, to_beat: np.ndarray) -> np.ndarray:
        """Return the exclusive, unrounded search radius for a cell whose farthest donor is at ``to_beat``."""
        unrounded = to_beat * (1 + 1e-12) - 0.49e-6
        return np.clip((unrounded - self.offset) / self.factor, 0, 1e150)


EXACT = DistanceTolerance()


def nearest_donors(
    receivers: np.ndarray,
    limits: np.ndarray,
    donors: np.ndarray,
    k: int,
    slack: DistanceTolerance = EXACT,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the ``k`` nearest ``donors`` that observe each receiver cell's column, breaking ties by row order.

    Only donors nearer than the cell's entry in ``limits`` qualify. Returns their distances and row numbers,
    indexed by receiver, column and rank, with :data:`NO_DONOR` in unfilled slots.
    """
    distance = np.repeat(limits[:, :, None], k, axis=2)
    best = _NearestDonors(distance, np.full(distance.shape, NO_DONOR))
    for start in range(0, len(receivers), _RECEIVERS_AT_ONCE):
        _rank_donors_brute_force(
            best,
            start,
            receivers[start : start + _RECEIVERS_AT_ONCE],
            donors[:_MEASURED_DONORS],
        )
    start = _MEASURED_DONORS
    while start < len(donors):
        donor_batch = donors[start : start * _WAVE_GROWTH]
        is_active = slack.reach(best.distance[:, :, -1]).any(axis=1)
        for receiver_idx in _group_by_observed_columns(
            receivers, np.flatnonzero(is_active), len(donor_batch)
        ):
            group_best = _NearestDonors(
                best.distance[receiver_idx], best.donor[receiver_idx]
            )
            _search_donor_batch(
                group_best, receivers[receiver_idx], donor_batch, start, slack
            )
            best.distance[receiver_idx], best.donor[receiver_idx] = group_best
        start *= _WAVE_GROWTH
    return best


def sift_donors(
    receivers: np.ndarray,
    limits: np.ndarray,
    donors: np.ndarray,
    k: int,
    slack: DistanceTolerance = EXACT,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the nearest donors with a :class:`Sieve`, which is faster than trees when missing columns vary by row.

    With zero tolerance, results match :func:`nearest_donors`. Each pair still costs a few bits, so ``donors``
    must be bounded in size.
    """
    if len(donors) <= _MEASURED_DONORS:
        return nearest_donors(receivers, limits, donors, k, slack)
    keys = _find_nearest_keys(receivers, limits, donors, k, slack)
    return keys.real, keys.imag.astype(np.int32)


def look_up_donors(
    receivers: np.ndarray,
    limits: np.ndarray,
    donors: np.ndarray,
    k: int,
    slack: DistanceTolerance = EXACT,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the nearest donors with a :class:`Trie`, which gets faster as donor density increases.

    With zero tolerance, results match :func:`nearest_donors`. Receivers are deduplicated before the search.
    Those with a rare missingness pattern or too many nearby values fall back to the sieve.
    """
    queries = np.hstack([receivers, limits])
    patterns = ~np.isnan(receivers)
    order = np.lexsort([*queries.T[::-1], *np.packbits(patterns, axis=1).T])
    is_new = np.append(True, np.diff(queries[order].view(np.int64), axis=0).any(axis=1))
    receivers, limits, patterns = (
        arr[order[is_new]] for arr in (receivers, limits, patterns)
    )

    values = donors.T.copy()
    columns = list(map(EncodedColumn.of, values))
    observed = ~np.isnan(values)
    keys = np.repeat(limits[:, :, None] + 1j * NO_DONOR, k, axis=2)
    pending = patterns.any(axis=1)
    low_cardinality = np.array(
        [len(column.distinct) <= _TRIE_VALUES for column in columns]
    )
    min_group_size = max(_TRIE_RECEIVERS, len(donors) / _TRIE_DONORS)
    starts = [
        0,
        *np.flatnonzero(np.diff(patterns, axis=0).any(axis=1)) + 1,
        len(patterns),
    ]
    for group in map(slice, starts, starts[1:]):
        if (
            len(patterns[group]) >= min_group_size
            and (patterns[group.start] & low_cardinality).any()
        ):
            pending[group] = _search_expanding_radius(
                keys[group], receivers[group], values, observed, columns, slack
            )
    if pending.any():
        keys[pending] = _find_nearest_keys(
            receivers[pending], limits[pending], donors, k, slack
        )
    inverse_idx = (is_new.cumsum() - 1).take(order.argsort())
    return keys.real[inverse_idx], keys.imag.astype(np.int32)[inverse_idx]


def find_donors_within_groups(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, k: int
) -> Iterator[tuple]:
    """Find each missing cell's ``k`` nearest donors within its own small, contiguous group of ``values``.

    Groups of similar size are stacked and processed together. Yields batches of rows, columns, distances and donors.
    """
    padded = np.hstack([values.T, np.full((values.shape[1], 1), np.nan)])
    padded_sizes = -(-sizes // 4) * 4
    for padded_size in np.unique(padded_sizes).tolist():
        group_idx = np.flatnonzero(padded_sizes == padded_size)
        offsets = np.arange(padded_size)
        group_rows = np.where(
            offsets < sizes[group_idx, None],
            starts[group_idx, None] + offsets,
            len(values),
        )
        max_groups = max(1, _PAIRS_AT_ONCE // padded_size**2)
        max_receivers = max(1, _PAIRS_AT_ONCE // padded_size)
        for rows in np.split(
            group_rows, range(max_groups, len(group_rows), max_groups)
        ):
            stack = padded.take(rows, axis=1)
            missing = np.isnan(stack)
            imputable = (
                missing & ~missing.all(axis=2, keepdims=True) & (rows < len(values))
            )
            penalty = np.where(missing, np.inf, 0.0)
            receiver_idx = np.flatnonzero(imputable.any(axis=(0, 1)))
            for batch in np.split(
                receiver_idx, range(max_receivers, len(receiver_idx), max_receivers)
            ):
                column, group, receiver = np.nonzero(imputable.take(batch, axis=2))
                distances = _distances(
                    stack.take(batch, axis=2)[..., None], stack[:, :, None]
                )[group, receiver]
                distance, donor_offset = _select_k_nearest(
                    np.add(distances, penalty[column, group], out=distances), k
                )
                donor = np.where(
                    distance < np.inf, rows[group, :1] + donor_offset, NO_DONOR
                )
                yield rows[group, batch.take(receiver)], column, distance, donor


class _NearestDonors(NamedTuple):
    """The nearest donors so far, indexed by receiver, column and rank."""

    distance: np.ndarray
    donor: np.ndarray

    def merge(
        self,
        cells: tuple[np.ndarray, np.ndarray],
        distance: np.ndarray,
        donor: np.ndarray,
    ) -> None:
        """Merge a row of candidate donors into each of ``cells``, breaking ties by row order."""
        distance = np.hstack([self.distance[cells], distance])
        donor = np.hstack([self.donor[cells], donor])
        top_k = (
            np.arange(len(distance))[:, None],
            np.lexsort((donor, distance))[:, : self.donor.shape[2]],
        )
        self.distance[cells], self.donor[cells] = distance[top_k], donor[top_k]


def _distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute distances over the columns on axis 0, broadcasting other axes. Undefined distances are infinite."""
    squares = (first - second) ** 2
    shared_count = (squares >= 0).sum(axis=0, dtype=np.uint8)
    total = np.fmax(squares, 0.0, out=squares).sum(axis=0)
    means = np.divide(
        total, shared_count, out=np.full_like(total, np.inf), where=shared_count > 0
    )
    return np.floor(np.sqrt(means) * 1e6 + 0.5) / 1e6


def _rank_donors_brute_force(
    best: _NearestDonors, start: int, receivers: np.ndarray, donors: np.ndarray
) -> None:
    """Rank a small set of donors for every cell that needs them. ``start`` is the first receiver's index."""
    missing = np.isnan(donors.T)
    rows, columns = np.nonzero(
        (best.distance[start : start + len(receivers), :, -1] > CLOSED)
        & ~missing.all(axis=1)
    )
    distances = _distances(receivers.T.copy()[:, :, None], donors.T.copy()[:, None, :])[
        rows
    ]
    distances[missing[columns]] = np.inf
    best.merge(
        (start + rows, columns), *_select_k_nearest(distances, best.donor.shape[2])
    )


def _select_k_nearest(distances: np.ndarray, k: int) -> _NearestDonors:
    """Select the ``k`` smallest entries per row, breaking ties by position. Modifies ``distances`` in place."""
    rows = np.arange(len(distances))
    ranked = _NearestDonors(
        np.empty((len(distances), k)), np.empty((len(distances), k), int)
    )
    for distance, donor in zip(ranked.distance.T, ranked.donor.T):
        donor[:] = distances.argmin(axis=1)
        distance[:], distances[rows, donor] = distances[rows, donor], np.inf
    return ranked


def _group_by_observed_columns(
    receivers: np.ndarray, active_idx: np.ndarray, donors: int
) -> list[np.ndarray]:
    """Group active receivers by their observed columns, combining rare patterns into a single group.

    A receiver must traverse both sides of every split on a column it lacks, so a tree without those columns
    quickly offsets its build cost.
    """
    patterns = ~np.isnan(receivers[active_idx]) @ (1 << np.arange(receivers.shape[1]))
    _, pattern_idx, counts = np.unique(
        patterns, return_inverse=True, return_counts=True
    )
    groups = np.where(counts[pattern_idx] ** 2 >= _TREE_COST * donors, pattern_idx, -1)
    return [active_idx[groups == group] for group in np.unique(groups)]


def _search_donor_batch(
    best: _NearestDonors,
    receivers: np.ndarray,
    wave: np.ndarray,
    first_donor: int,
    slack: DistanceTolerance,
) -> None:
    """Update ``best`` with the donors in the batch ``wave`` that are nearer than those from earlier batches.

    Few donors qualify regardless of batch size, and a tree finds them without scanning the rest. Only the earliest
    of any duplicate donors can be selected, and a receiver with exact matches has a search radius of zero.
    """
    points = receivers.T.copy()
    values = wave.T.copy()
    thresholds = best.distance[:, :, -1].T.copy()
    radius = slack.reach(thresholds)
    tree = BoxTree(wave * ~np.isnan(receivers).all(axis=0))
    k = best.donor.shape[2]
    by_leaf = np.argsort(tree.leaf_of, kind="stable")
    leaf_bounds = np.searchsorted(
        tree.leaf_of[by_leaf], np.arange(tree.leaf_of.max() + 2)
    )

    for receiver_idx, leaves in batch_pairs(tree.rows_near(points, radius)):
        entries = leaf_bounds[leaves, None] + np.arange(k)
        pair, rank = np.nonzero(entries < leaf_bounds[leaves + 1, None])
        receiver_idx = receiver_idx[pair]
        donor_idx = by_leaf[entries[pair, rank]]
        donor_values = values.take(donor_idx, axis=1)
        distances = _distances(points.take(receiver_idx, axis=1), donor_values)
        column, pair = np.nonzero(
            (distances <= thresholds.take(receiver_idx, axis=1))
            & ~np.isnan(donor_values)
        )
        rows, columns = _update_nearest(
            best,
            receiver_idx[pair],
            column,
            first_donor + donor_idx[pair],
            distances[pair],
        )
        # Remaining donors in this batch may have lower row numbers, so keep ties within the radius.
        thresholds[columns, rows] = farthest = best.distance[rows, columns, -1]
        radius[columns, rows] = np.minimum(
            radius[columns, rows], slack.reach(farthest + 1e-6)
        )


def _update_nearest(
    best: _NearestDonors,
    receiver_idx: np.ndarray,
    columns: np.ndarray,
    donor_idx: np.ndarray,
    distances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each candidate donor into its cell's nearest donors and return the distinct cells."""
    _, num_columns, k = best.donor.shape
    pair = np.lexsort((donor_idx, distances, receiver_idx * num_columns + columns))
    cell = receiver_idx[pair] * num_columns + columns[pair]
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    entries = starts[:, None] + np.arange(k)
    filled = entries < np.append(starts[1:], len(cell))[: len(starts), None]
    ranked = pair[entries * filled]
    cells = np.divmod(cell[starts], num_columns)
    best.merge(cells, np.where(filled, distances[ranked], np.inf), donor_idx[ranked])
    return cells


def _find_nearest_keys(
    receivers: np.ndarray,
    limits: np.ndarray,
    donors: np.ndarray,
    k: int,
    slack: DistanceTolerance,
) -> np.ndarray:
    """Return the nearest donors as complex keys, which sort by distance (real part), then row (imaginary part).

    An evenly spaced sample is searched first to keep radii small even if values drift. The remaining donors follow
    in row order, in batches that double in size, so a cell with exact matches stops once it has the earliest ones.
    """
    if len(donors) <= _MEASURED_DONORS:
        keys = np.empty((*limits.shape, k), complex)
        for start in range(0, len(receivers), _RECEIVERS_AT_ONCE):
            batch = slice(start, start + _RECEIVERS_AT_ONCE)
            keys[batch].real, keys[batch].imag = nearest_donors(
                receivers[batch], limits[batch], donors, k
            )
        return keys
    stride = min(_STRIDE, len(donors) // _LEAST_SAMPLE)
    keys = _find_nearest_keys(receivers, limits, donors[::stride], k, slack)
    np.multiply(keys.imag, stride, out=keys.imag, where=keys.imag != NO_DONOR)

    sieve = Sieve(donors.T.copy())
    points = receivers.T.copy()
    active_idx = np.arange(len(receivers))
    unsampled_idx = np.flatnonzero(np.arange(len(donors)) % stride)
    has_donors = ~np.isnan(sieve.values).all(axis=1)
    start, end = 0, _MEASURED_DONORS
    while start < len(unsampled_idx):
        farthest = keys[active_idx, :, -1].T.copy()
        # A donor with a lower row number than the cell's farthest donor also qualifies at an equal distance.
        radius = (
            slack.reach(farthest.real + 1e-6 * (farthest.imag > unsampled_idx[start]))
            * has_donors[:, None]
        )
        if not (is_active := radius.any(axis=0)).any():
            break
        active_idx = active_idx[is_active]
        _scan_donor_batch(
            keys,
            points,
            *_build_range_queries(active_idx, radius.compress(is_active, axis=1)),
            sieve,
            unsampled_idx[start:end],
        )
        start, end = end, 2 * end
    return keys


def _build_range_queries(
    receiver_idx: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each query's receiver, radius and column mask. Columns with much smaller radii get separate queries."""
    queries = []
    while len(receiver_idx):
        max_radius = radius.max(axis=0)
        column_mask = radius > max_radius / 2
        queries.append((receiver_idx, max_radius, column_mask))
        radius = radius * ~column_mask
        pending = radius.any(axis=0)
        receiver_idx = receiver_idx[pending]
        radius = radius.compress(pending, axis=1)
    return tuple(map(np.hstack, zip(*queries)))


def _scan_donor_batch(
    keys: np.ndarray,
    points: np.ndarray,
    receiver_idx: np.ndarray,
    radius: np.ndarray,
    column_mask: np.ndarray,
    sieve: Sieve,
    wave: np.ndarray,
) -> None:
    """Prefilter the donor batch ``wave`` by per-column bounds on ``radius`` and merge nearer donors into ``keys``."""
    centres = points.take(receiver_idx, axis=1)
    # The distance is a mean, so a single column may account for the entire sum of squares.
    half_widths = radius * np.sqrt((~np.isnan(centres)).sum(axis=0))
    for query_idx, donor_idx in batch_pairs(
        sieve.inside(wave, centres - half_widths, centres + half_widths, column_mask)
    ):
        donor_values = sieve.values.take(donor_idx, axis=1)
        distances = _distances(centres.take(query_idx, axis=1), donor_values)
        in_range = np.flatnonzero(distances <= radius.take(query_idx) + 1e-6)
        query_idx = query_idx.take(in_range)
        candidates = distances.take(in_range) + 1j * donor_idx.take(in_range)
        usable = column_mask.take(query_idx, axis=1) & ~np.isnan(donor_values).take(
            in_range, axis=1
        )
        column, pair = np.divmod(np.flatnonzero(usable), len(in_range))
        cells = receiver_idx.take(query_idx).take(pair) * len(points) + column
        _insert_candidates(
            keys.reshape(-1, keys.shape[2]), cells, candidates.take(pair)
        )


def _insert_candidates(
    keys: np.ndarray, cells: np.ndarray, candidates: np.ndarray
) -> None:
    """Insert ``candidates`` into the sorted ``keys`` of their ``cells``, one per cell in each iteration."""
    next_candidate = np.empty(len(keys), np.int32)
    while len(better := np.flatnonzero(candidates < keys[:, -1][cells])):
        cells = cells.take(better)
        candidates = candidates.take(better)
        indices = np.arange(len(better), dtype=np.int32)
        next_candidate[cells[::-1]] = indices[::-1]
        selected = next_candidate.take(cells) == indices
        current = keys.take(cells[selected], axis=0)
        candidate = candidates[selected, None]
        keys[cells[selected]] = np.minimum(
            current, np.hstack([candidate, np.maximum(current[:, :-1], candidate)])
        )
        cells = cells[~selected]
        candidates = candidates[~selected]


def _search_expanding_radius(
    keys: np.ndarray,
    receivers: np.ndarray,
    values: np.ndarray,
    seen: np.ndarray,
    columns: list[EncodedColumn],
    slack: DistanceTolerance,
) -> np.ndarray:
    """Fill ``keys`` for receivers with the same observed columns by searching rings of increasing radius.

    Returns a mask of the receivers whose search is unfinished.
    """
    observed_columns = np.flatnonzero(~np.isnan(receivers[0]))
    unfinished = np.zeros(len(receivers), bool)
    usable = seen[observed_columns].any(axis=0) & seen
    target_columns = np.flatnonzero(
        usable.any(axis=1) & (keys[:, :, -1].real > CLOSED).any(axis=0)
    )
    if not len(target_columns):
        return unfinished
    trie = Trie(
        [columns[j] for j in observed_columns],
        np.flatnonzero(usable[target_columns].any(axis=0)),
    )
    points = receivers.T[observed_columns]
    leaves = values[observed_columns].take(
        trie.rows.take(trie.leaf_bounds[:-1]), axis=1
    )
    column_donors = [trie.among(seen[column]) for column in target_columns]
    available_masks = trie.gathered(
        _to_bitmask([has_donors for *_, has_donors in column_donors])
    )

    def search_ring(
        receiver_idx: np.ndarray, inner: float, outer: float, radius: np.ndarray
    ) -> None:
        # Large radii are needed for sparse columns, so prune the many donors that observe only the other columns.
        needed_mask = _to_bitmask(
            keys[receiver_idx, target_columns[:, None], -1].real > max(inner, CLOSED)
        )
        centres = points.take(receiver_idx, axis=1)
        point, leaf, unfinished[receiver_idx] = trie.near(
            centres, radius, needed_mask, available_masks, _MOST_FOLLOWED
        )
        receiver = receiver_idx.take(point)
        distances = _distances(points.take(receiver, axis=1), leaves.take(leaf, axis=1))
        in_ring = np.flatnonzero((distances > inner) & (distances <= outer))
        in_ring = in_ring.take(distances.take(in_ring).argsort())
        in_ring = in_ring.take(
            point.take(in_ring)
            .astype(np.min_scalar_type(len(receiver_idx)))
            .argsort(kind="stable")
        )
        point, receiver, leaf, distances = (
            arr.take(in_ring) for arr in (point, receiver, leaf, distances)
        )
        for column, (donor_idx, bounds, has_donors) in zip(
            target_columns, column_donors
        ):
            pair = np.flatnonzero(
                has_donors.take(leaf)
                & (distances < keys[receiver_idx, column, -1].real.take(point))
            )
            if len(pair):
                first = bounds.take(leaf.take(pair))
                end = bounds.take(leaf.take(pair) + 1)
                _append_donors(
                    keys[:, column],
                    receiver.take(pair),
                    distances.take(pair),
                    donor_idx,
                    first,
                    end,
                )

    # After exact matches, the first ring covers rows that differ by one step in two columns.
    step = min(columns[j].step for j in observed_columns) * np.sqrt(
        2.1 / len(observed_columns)
    )
    active_idx, inner, outer = np.arange(len(receivers)), -1.0, 0.0
    for _ in range(_MOST_WIDENINGS):
        farthest = keys[active_idx[:, None], target_columns, -1]
        max_radius = slack.reach(farthest.real + 1e-6 * (farthest.imag != NO_DONOR)) * (
            farthest.real > inner
        )
        max_radius = max_radius.max(axis=1) * ~unfinished[active_idx]
        active_idx, max_radius = (
            arr[max_radius > max(inner, 0)] for arr in (active_idx, max_radius)
        )
        if not len(active_idx):
            break
        for start in range(0, len(active_idx), _RECEIVERS_AT_ONCE):
            batch = slice(start, start + _RECEIVERS_AT_ONCE)
            search_ring(
                active_idx[batch],
                inner,
                outer,
                np.minimum(max_radius[batch], outer + 1e-6),
            )
        inner, outer = outer, min(max(outer * _WIDENING, step), 1e150)
    unfinished[active_idx] = True
    return unfinished


def _to_bitmask(flags: Sequence[np.ndarray]) -> np.ndarray:
    """Pack boolean arrays into a bitmask array, one bit per input. Bits are reused beyond 32 inputs."""
    return reduce(
        np.bitwise_or,
        (flag.astype(np.uint32) << i % 32 for i, flag in enumerate(flags)),
    )


def _append_donors(
    keys: np.ndarray,
    cells: np.ndarray,
    distances: np.ndarray,
    donor_idx: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
) -> None:
    """Fill the empty slots of ``cells`` from the ranges ``[first, end)`` of ``donor_idx``.

    The ranges must be sorted by cell, then by ``distances``, and be farther than the cell's existing donors.
    """
    k = keys.shape[1]
    counts = np.minimum(end - first, keys.shape[1])
    new_cell = np.append(True, cells[1:] != cells[:-1])
    new_tie = new_cell | np.append(True, distances[1:] != distances[:-1])
    offsets = counts.cumsum() - counts
    tie_start = np.maximum.accumulate(new_tie * np.arange(len(cells)))
    filled_counts = (keys[cells[new_cell]].imag != NO_DONOR).sum(axis=1)
    slot = offsets.take(tie_start) + (filled_counts - offsets[new_cell]).take(
        new_cell.cumsum() - 1
    )

    range_idx, entry = expand_ranges(first, counts * (slot < k))
    ranked = np.sort(tie_start.take(range_idx) << 32 | donor_idx.take(entry))
    range_idx, indices = ranked >> 32, np.arange(len(ranked))
    slot = (
        slot.take(range_idx)
        + indices
        - np.maximum.accumulate((np.diff(range_idx, prepend=-1) > 0) * indices)
    )
    range_idx, ranked, slot = (arr[slot < k] for arr in (range_idx, ranked, slot))
    keys[cells.take(range_idx), slot] = distances.take(range_idx) + 1j * (
        ranked & 0xFFFFFFFF
    )
