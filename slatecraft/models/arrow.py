"""Convert vectors between Arrow columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Copy a column of non-null, equal-length lists to a matrix. `dtype=None` keeps their type."""
    return np.array(pc.list_flatten(vectors).to_numpy(), dtype).reshape(
        len(vectors), width
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
