"""Conversion between Arrow columns and NumPy matrices, plus row sorting, grouping and hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spindlecast.numerics.geometry import widest_axis


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of lists."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def in_vector_order(block: pa.Table) -> pa.Table:
    """Sort SVM examples, widest axis first, so that fitting is independent of shuffle order."""
    vectors = to_matrix(block["features"])
    sort_keys = [
        block["bound"].to_numpy(),
        *vectors.T[::-1],
        vectors[:, widest_axis(vectors)],
    ]
    return block.take(np.lexsort(sort_keys))


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and each original row's index into them."""
    # Adding zero normalizes -0.0 to 0.0, so that equal rows are byte-identical.
    row_bytes = (matrix + 0.0).view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()
    _, first_indices, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return matrix[first_indices], inverse


def group_rows_by_key(keys: pa.StructArray) -> Iterator[tuple[tuple, np.ndarray]]:
    """Group a struct column by value, yielding each key as a flattened tuple with its row indices."""
    leaf_columns = _flatten_struct(keys)
    names = [f"key_{i}" for i in range(len(leaf_columns))]
    table = pa.table([*leaf_columns, np.arange(len(keys))], [*names, "row"])
    groups = table.group_by(names, use_threads=False).aggregate([("row", "list")])
    key_tuples = zip(*(groups[name].to_pylist() for name in names), strict=True)
    return zip(
        key_tuples, (rows.values.to_numpy() for rows in groups["row_list"]), strict=True
    )


def _flatten_struct(column: pa.Array) -> list[pa.Array]:
    if not pa.types.is_struct(column.type):
        return [column]
    return [leaf for field in column.flatten() for leaf in _flatten_struct(field)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
