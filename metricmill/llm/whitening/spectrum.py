"""Incremental eigendecomposition of a mean-centred scatter matrix."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from metricmill.llm.whitening.secular import rank_one_update

# A rank-one update costs O(d^3) in dimension d, and each block needs d updates. With
# BLOCK_FACTOR * d^2 rows per block, the updates cost about as much as reading the rows.
BLOCK_FACTOR = 16


class Scatter(NamedTuple):
    """Vector count and sum, plus ``terms`` whose outer products sum to the scatter matrix."""

    size: int
    total: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        """Build the scatter of a matrix's rows, using each centred row as a term."""
        total = matrix.sum(axis=0)
        return cls(len(matrix), total, matrix - total / max(len(matrix), 1))

    def terms_beside(self, other_size: int, other_total: np.ndarray) -> np.ndarray:
        """Return the terms to add to another scatter: ``terms`` plus a mean-shift correction."""
        if not other_size or not self.size:
            return self.terms
        weight = np.sqrt(other_size / (other_size + self.size) * self.size)
        return np.vstack(
            [self.terms, weight * (self.total / self.size - other_total / other_size)]
        )

    def plus(self, other: Self) -> Self:
        """Merge two scatters, using QR decomposition to keep at most one term per dimension."""
        terms = np.vstack([self.terms, other.terms_beside(self.size, self.total)])
        return Scatter(
            self.size + other.size, self.total + other.total, np.linalg.qr(terms, "r")
        )


class Spectrum(NamedTuple):
    """Vector count and sum, plus the scatter matrix's eigenvalues (ascending) and eigenvectors."""

    size: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, matrices: Iterable[np.ndarray], dimension: int) -> Self:
        """Build a spectrum from a stream of matrices, updating it after each block of rows."""
        spectrum = cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))
        block = empty_scatter = Scatter.of(np.zeros((0, dimension)))
        for matrix in matrices:
            block = block.plus(Scatter.of(matrix))
            if block.size >= BLOCK_FACTOR * dimension**2:
                spectrum = spectrum.updated(block)
                block = empty_scatter
        return spectrum.updated(block)

    def updated(self, scatter: Scatter) -> Self:
        """Return a new spectrum that includes ``scatter``, using one rank-one update per term."""
        eigvals, eigvecs = self.values, self.vectors
        for term in scatter.terms_beside(self.size, self.total):
            eigvals, eigvecs = rank_one_update(eigvals, eigvecs, term)
        return Spectrum(
            self.size + scatter.size, self.total + scatter.total, eigvals, eigvecs
        )

    def merged(self, other: Self) -> Self:
        """Merge two spectra, applying each eigenpair of the smaller set as a rank-one update."""
        smaller, larger = sorted((self, other), key=lambda spectrum: spectrum.size)
        return larger.updated(smaller.scatter())

    def scatter(self) -> Scatter:
        """Convert to an equivalent ``Scatter`` with one term per eigenpair."""
        return Scatter(self.size, self.total, (self.vectors * np.sqrt(self.values)).T)
