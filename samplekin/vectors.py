"""Helpers for NumPy work inside tasks, mainly conversions from and to Arrow list columns."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def enable_memory_reuse() -> None:
    """Have the allocator keep the memory of temporary arrays instead of faulting it in anew.

    glibc holds on to about twice the largest block that it has seen freed, up to 32 MB. Showing it
    such a block once makes a training step a third faster; elsewhere this does nothing.
    """
    np.empty(30 << 20, np.uint8)


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list, in ``dtype`` or its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    widths = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(1, int)
    if column.null_count or (widths != widths[0]).any():
        raise ValueError("vectors must be present and of one length")
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype).reshape(len(column), widths[0])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def rechunk(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """A stream of batches as tables of so many rows; the last may have fewer, but not none."""
    held, room = [], rows
    for batch in batches:
        while len(batch) >= room:
            yield pa.Table.from_batches([*held, batch.slice(0, room)])
            held, batch, room = [], batch.slice(room), rows
        held.append(batch)
        room -= len(batch)
    if room < rows:
        yield pa.Table.from_batches(held)
