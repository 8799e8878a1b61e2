"""Convert vector columns to NumPy matrices and serialize NumPy arrays."""

import io

import numpy as np
import pyarrow as pa

from metricmill.llm.common.batches import flatten_list_array


def vectors_to_matrix(
    vectors: pa.ListArray, length: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the valid vectors and a float64 matrix with one row for each.

    A vector is invalid if it is null or contains a null or non-finite value. If ``length`` is
    given, a vector must also have exactly that length; otherwise shorter vectors are zero-padded.
    """
    sizes = vectors.value_lengths().fill_null(-1).to_numpy()
    indices = np.flatnonzero(sizes >= 0 if length is None else sizes == length)
    values, sizes = flatten_list_array(vectors.take(indices))
    width = sizes.max(initial=length or 0)
    matrix = np.zeros((len(indices), width))
    matrix[np.arange(width) < sizes[:, None]] = values.to_numpy(zero_copy_only=False)
    is_finite = np.isfinite(matrix).all(axis=1)
    return indices[is_finite], matrix[is_finite]


def to_bytes(*arrays: np.ndarray) -> bytes:
    """Serialize numeric arrays into one binary value, preserving dtypes and shapes."""
    sink = io.BytesIO()
    for array in arrays:
        np.save(sink, array, allow_pickle=False)
    return sink.getvalue()


def from_bytes(value: bytes) -> list[np.ndarray]:
    """Deserialize arrays written by ``to_bytes``."""
    source, arrays = io.BytesIO(value), []
    while source.tell() < len(value):
        arrays.append(np.load(source))
    return arrays
