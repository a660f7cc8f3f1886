"""Helpers for ragged arrays: variable-length rows stored as a flat array plus row offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of consecutive equal values."""
    indices = np.arange(len(values))
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def from_binary(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into flat ``dtype`` values and row offsets.

    Nulls are treated as empty rows.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack flat values and row offsets into a binary column. Inverse of :func:`from_binary`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def concat_binary_rows(parts: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the binary ``parts`` between each pair of consecutive offsets."""
    data, byte_offsets = from_binary(parts)
    return to_binary(data, byte_offsets[offsets])


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix, right-padding shorter lists with zeros."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
