"""Convert numeric columns between Arrow batches and NumPy matrices inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert ``columns`` to a float64 matrix of shape (rows, columns), mapping null to NaN."""
    matrix = np.empty((batch.num_rows, len(columns)), order="F")
    for index, name in enumerate(columns):
        matrix[:, index] = batch.column(name).to_numpy(zero_copy_only=False)
    return matrix


def with_matrix(
    batch: pa.RecordBatch, columns: Sequence[str], matrix: np.ndarray
) -> pa.RecordBatch:
    """Return ``batch`` with ``columns`` replaced by the values in ``matrix``, mapping NaN to null."""
    for index, name in enumerate(columns):
        values = pa.array(matrix[:, index], from_pandas=True)
        batch = batch.set_column(batch.schema.get_field_index(name), name, values)
    return batch


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix, mapping null to NaN."""
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows; the last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_row_indices(table: pa.Table, group_cols: Sequence[str]) -> list[np.ndarray]:
    """Return the row indices of each group. If ``group_cols`` is empty, all rows form one group."""
    if not group_cols:
        return [np.arange(len(table))]
    indexed = table.select(list(group_cols)).append_column(
        "_row", pa.array(np.arange(len(table)))
    )
    groups = indexed.group_by(list(group_cols), use_threads=False).aggregate(
        [("_row", "list")]
    )
    return [indices.values.to_numpy() for indices in groups["_row_list"]]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rechunk batches sorted by ``key`` so that no group spans a batch boundary.

    Yields each batch with the row range of each of its groups.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = (
                pa.Table.from_batches([pending, batch]).combine_chunks().to_batches()[0]
            )
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        pending = batch.slice(starts[-1])
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), [
                slice(*bounds) for bounds in zip(starts, starts[1:])
            ]
    if pending is not None and pending.num_rows:
        yield pending, [slice(0, pending.num_rows)]
