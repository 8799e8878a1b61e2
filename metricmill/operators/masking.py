"""Mask numeric columns with an invertible linear transformation.

A linear model predicts as well from the masked columns as from the originals. This is not
encryption: the matrix can be recovered from a few known pairs of original and masked rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from metricmill.functions.numeric import row_sum, all_finite

# Above this condition number, unmasking would lose more than half of a double's precision.
MAX_CONDITION_NUMBER = 1e8


def generate_mask_matrix(size: int, seed: int) -> np.ndarray:
    """Generate a well-conditioned matrix that gives each input substantial weight in each output."""
    rng = np.random.default_rng(seed % 2**64)
    while True:
        matrix = rng.uniform(0.5, 1.5, (size, size)) * rng.choice([-1, 1], (size, size))
        if np.linalg.cond(matrix) < 10 * size:
            return matrix


def validate_mask_matrix(matrix: np.ndarray, size: int) -> None:
    """Raise ``ValueError`` unless the matrix is invertible and mixes all ``size`` columns."""
    if matrix.shape != (size, size) or not np.isfinite(matrix).all():
        raise ValueError(f"the mask must be a finite {size} by {size} matrix")
    if np.linalg.cond(matrix) > MAX_CONDITION_NUMBER:
        raise ValueError("the mask is not invertible")
    if not matrix.all():
        raise ValueError(
            "the mask has a zero entry, so an output would not mix all inputs"
        )


def multiply_by_matrix(columns: Sequence[str], matrix: np.ndarray) -> list[Column]:
    """Multiply the row vector of ``columns`` by ``matrix``; all null if any input is not finite."""
    inputs_finite = all_finite(columns)
    return [
        F.when(
            inputs_finite,
            row_sum(F.col(name) * weight for name, weight in zip(columns, weights)),
        )
        for weights in matrix.T.tolist()
    ]
