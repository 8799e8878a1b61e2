"""Limited-memory BFGS (Liu and Nocedal, 1989) for the classifiers' smooth convex losses."""

from collections import deque
from collections.abc import Callable

import numpy as np

from metricmill.errors import ConvergenceError

HISTORY_SIZE = 8
SUFFICIENT_DECREASE = 1e-4


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    tolerance: float = 1e-4,
    max_steps: int = 2000,
) -> np.ndarray:
    """Return the weight vector that minimizes the loss, starting from zeros.

    Converges when the relative loss decrease per step, averaged over the last ``HISTORY_SIZE``
    steps, is within ``tolerance``. Raises ``ConvergenceError`` if ``max_steps`` is reached first.
    """
    weights = np.zeros(num_weights)
    loss, gradient = loss_and_gradient(weights)
    history = deque(maxlen=HISTORY_SIZE)
    losses = deque([loss], maxlen=HISTORY_SIZE + 1)
    for _ in range(max_steps):
        step = _search_direction(gradient, history)
        while True:
            new_loss, new_gradient = loss_and_gradient(weights + step)
            if new_loss <= loss + SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta, step @ grad_delta))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)
        if len(losses) > HISTORY_SIZE and losses[
            0
        ] - loss <= HISTORY_SIZE * tolerance * max(loss, 1.0):
            return weights
    raise ConvergenceError(f"the loss was still falling after {max_steps} steps")


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / curvature) * step
    return direction
