"""Convert Arrow list arrays to matrices and compute cosine similarities between their rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as rows, each scaled by a power of two to keep squares in range, and the exponents."""
    values = (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    values[~np.isfinite(values).all(axis=1)] = 0
    _, exponents = np.frexp(np.abs(values).max(axis=1))
    return np.ldexp(values, -exponents[:, None]), exponents


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    products /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return products


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
