"""Rank-one updates to the eigendecomposition of a symmetric matrix.

Deflation follows Bunch, Nielsen and Sorensen (1978), the root finder is Li's "middle way" (1993),
and eigenvector orthogonality is preserved using the method of Gu and Eisenstat (1994).
"""

import numpy as np

from metricmill.errors import ConvergenceError

TOLERANCE = 8 * np.finfo(float).eps
MAX_ITERATIONS = 200


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the eigenpairs of ``A + outer(update, update)`` from those of ``A``.

    Eigenvalues are in ascending order, and eigenvectors are stored as columns.
    """
    squared_norm = update @ update
    if not squared_norm:
        return eigvals, eigvecs
    scale = max(eigvals[-1], squared_norm)
    eigvals, eigvecs, coeffs = (
        eigvals / scale,
        eigvecs.copy(),
        update @ eigvecs / np.sqrt(scale),
    )
    active = _deflate(eigvals, eigvecs, coeffs)
    if len(active):
        poles = eigvals[active]
        eigvals[active], gaps = solve_secular_equation(poles, coeffs[active] ** 2)
        eigvecs[:, active] = eigvecs[:, active] @ _compute_eigenvector_rotation(
            poles, gaps, np.sign(coeffs[active])
        )
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order] * scale, eigvecs[:, order]


def _deflate(
    eigvals: np.ndarray, eigvecs: np.ndarray, coeffs: np.ndarray
) -> np.ndarray:
    """Return the indices of non-deflated eigenpairs. Modifies ``eigvecs`` and ``coeffs`` in place.

    ``coeffs`` is the update vector in the eigenbasis. An eigenpair is deflated if its coefficient
    is negligible. The basis for a repeated eigenvalue is arbitrary, so Givens rotations are applied
    until only its last vector has a nonzero coefficient.
    """
    is_active = np.abs(coeffs) * np.linalg.norm(coeffs) > TOLERANCE
    candidates = np.flatnonzero(is_active)
    for tie_index in np.flatnonzero(np.diff(eigvals[candidates]) <= TOLERANCE):
        pair = candidates[tie_index : tie_index + 2]
        norm = np.hypot(*coeffs[pair])
        sine, cosine = coeffs[pair] / norm
        eigvecs[:, pair] = eigvecs[:, pair] @ np.array(
            [[cosine, sine], [-sine, cosine]]
        )
        coeffs[pair], is_active[pair[0]] = (0.0, norm), False
    return np.flatnonzero(is_active)


def solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all roots of ``1 + sum(weights / (poles - x))`` and their gaps to the poles.

    ``gaps[i, j]`` is pole ``j`` minus root ``i``. Poles must be strictly increasing and weights
    positive, so exactly one root follows each pole. Each root is computed as an offset from the
    nearer adjacent pole, which keeps even very small gaps accurate.
    """
    next_poles = np.append(poles[1:], poles[-1] + 2 * weights.sum())
    widths = np.append(np.diff(poles), 2 * weights.sum())
    use_left_pole = (
        1 + (weights / (poles - poles[:, None] - widths[:, None] / 2)).sum(axis=1) > 0
    )
    use_left_pole[-1] = True
    origins = np.where(use_left_pole, poles, next_poles)
    starts = np.where(use_left_pole, 0.0, -widths)
    ends = np.where(use_left_pole, widths, 0.0)
    shifted_poles = poles - origins[:, None]
    left_mask = np.tri(len(poles))

    low = starts
    high = ends
    offsets = (starts + ends) / 2
    for _ in range(MAX_ITERATIONS):
        gaps = shifted_poles - offsets[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        converged = np.abs(residual) <= TOLERANCE * (1 + np.abs(terms).sum(axis=1))
        if converged.all():
            return origins + offsets, gaps
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        slopes = terms / gaps
        left_slope = np.vecdot(slopes, left_mask)
        right_slope = np.vecdot(slopes, 1 - left_mask)
        step = _two_pole_step(
            residual, starts - offsets, left_slope, ends - offsets, right_slope
        )
        proposed = offsets + step
        proposed = np.where(
            (low < proposed) & (proposed < high), proposed, (low + high) / 2
        )
        offsets = np.where(converged, offsets, proposed)
    raise ConvergenceError(
        f"the secular equation was not solved in {MAX_ITERATIONS} steps"
    )


def _two_pole_step(
    residual: np.ndarray,
    left_gap: np.ndarray,
    left_slope: np.ndarray,
    right_gap: np.ndarray,
    right_slope: np.ndarray,
) -> np.ndarray:
    """Return the step to the root of the two-pole interpolant matching the residual and slopes."""
    quadratic = residual - left_gap * left_slope - right_gap * right_slope
    linear = (left_gap + right_gap) * residual - left_gap * right_gap * (
        left_slope + right_slope
    )
    constant = left_gap * right_gap * residual
    sqrt_disc = np.sqrt(np.abs(linear * linear - 4 * quadratic * constant))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            linear > 0,
            2 * constant / (linear + sqrt_disc),
            (linear - sqrt_disc) / (2 * quadratic),
        )


def _compute_eigenvector_rotation(
    poles: np.ndarray, gaps: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Compute the new eigenvectors in the old basis, using the update that makes the roots exact."""
    pole_diffs = poles[:, None] - poles + np.eye(len(poles))
    coeffs = signs * np.sqrt(np.abs(np.prod(gaps / pole_diffs, axis=0)))
    eigvecs = (coeffs / gaps).T
    return eigvecs / np.linalg.norm(eigvecs, axis=0)
