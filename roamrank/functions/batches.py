"""Conversions between Spark's Arrow record batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D array."""
    return pc.list_flatten(lists).to_numpy()


def flatten_field(lists: pa.Array | pa.ChunkedArray, name: str) -> np.ndarray:
    """Flatten one field of a list-of-structs column, like :func:`flatten_values`."""
    return pc.struct_field(pc.list_flatten(lists), name).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def list_parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the source row index of each element of :func:`flatten_values`."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return flatten_values(lists).astype(np.float64).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    positions = np.arange(len(sorted_values))
    run_starts = np.where(sorted_values != np.roll(sorted_values, 1), positions, 0)
    return positions - np.maximum.accumulate(run_starts)


def slice_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split rows into contiguous slices, each with a total weight of about ``target_weight``."""
    bounds = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // target_weight)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *bounds.tolist(), len(weights)])
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int, counting: str | None = None
) -> Iterator[pa.Table]:
    """Rechunk batches into tables of about ``chunk_size`` rows to bound memory in any partition.

    If ``counting`` names a list column, size is measured in its elements instead of rows. A batch
    can hold any number of elements, so it is split after the row that reaches ``chunk_size``.
    """
    buffer, buffered_size = [], 0
    for batch in batches:
        while len(batch):
            num_rows = added_size = len(batch)
            if counting:
                end_offsets = np.cumsum(list_lengths(batch[counting]))
                num_rows = min(
                    np.searchsorted(end_offsets, chunk_size - buffered_size) + 1,
                    num_rows,
                )
                added_size = end_offsets[num_rows - 1]
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            buffered_size = buffered_size + added_size
            if buffered_size >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.Table.from_batches(buffer)
