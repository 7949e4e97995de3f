"""Conversions between Arrow list columns and NumPy matrices, for vectorised UDFs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert `matrix` to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Every list must have `width` elements."""
    return np.asarray(list_array.flatten()).reshape(-1, width)
