"""Convert columns of equal-length arrays between Arrow and NumPy without creating per-row Python objects."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an array column to a matrix, skipping null arrays. Null elements become NaN."""
    num_rows = len(column) - column.null_count
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(
        num_rows, len(values) // max(num_rows, 1)
    )


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def get_row_slices(num_rows: int, cells_per_row: int, max_cells: int) -> list[slice]:
    """Split ``num_rows`` rows into slices whose working arrays fit in ``max_cells``, to bound task memory."""
    chunk_size = max(1, max_cells // max(1, cells_per_row))
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]


def apply_to_complete_arrays(
    column: pa.Array, func: Callable[[np.ndarray], np.ndarray]
) -> pa.Array:
    """Compute one value per array with ``func``. Arrays that are null or contain a null or NaN yield null."""
    matrix = to_matrix(column)
    is_complete = ~np.isnan(matrix).any(axis=1)
    results = np.full(len(column), np.nan)
    if is_complete.any():
        non_null_indices = np.flatnonzero(
            column.is_valid().to_numpy(zero_copy_only=False)
        )
        results[non_null_indices[is_complete]] = func(matrix[is_complete])
    return pa.array(results, from_pandas=True)
