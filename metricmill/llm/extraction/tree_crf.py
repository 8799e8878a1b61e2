"""A tree conditional random field (CRF) that labels nodes as wrapper, content or boilerplate.

Each node has a potential for every (parent state, node state) pair. Descendants of boilerplate are
always boilerplate, and content cannot contain a wrapper; the other pairs are learned from the
node's features. Evidence on one element, such as its class name, therefore propagates to its whole
subtree through message passing alone. A root's parent is treated as a wrapper. All trees in a
batch are processed together, level by level.
"""

from typing import NamedTuple

import numpy as np

from metricmill.llm.common.arrays import find_runs
from metricmill.llm.common.lbfgs import minimize

WRAPPER, CONTENT, BOILERPLATE = range(3)

# The (parent state, child state) pairs with learned weights, and those with a potential of 1.
WEIGHTED_PAIRS = ([WRAPPER, WRAPPER, CONTENT], [WRAPPER, CONTENT, BOILERPLATE])
NEUTRAL_PAIRS = ([WRAPPER, CONTENT, BOILERPLATE], [BOILERPLATE, CONTENT, BOILERPLATE])

# Maps a node's three scores to the weighted pairs. The last score favours boilerplate under any
# parent, so weights learned for an advert outside the article also apply to one inside it.
SCORES_TO_STATE_PAIRS = np.array([[1.0, 0, 0], [0, 1, 0], [-1, -1, 1]])


class Trees:
    """A forest in document order, stored as parent indices (-1 for a root) and depth levels."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depths))[:-1]
        )
        self.tree_of = np.cumsum(parents < 0) - 1
        self.siblings = np.where(parents < 0, 1, np.bincount(parents + 1)[parents + 1])

    def add_to_parents(
        self, totals: np.ndarray, level: np.ndarray, values: np.ndarray
    ) -> None:
        """Add the values of one level's nodes to their parents' totals, in place."""
        run_starts, _ = find_runs(self.parents[level])
        totals[self.parents[level[run_starts]]] += np.add.reduceat(values, run_starts)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            self.add_to_parents(sums, level, sums[level])
        return sums

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parents + 1, values, len(values) + 1)[1:]

    def below(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node has an ancestor selected by ``mask``."""
        is_descendant = np.zeros_like(mask)
        for level in self.levels:
            is_descendant[level] = (
                is_descendant[self.parents[level]] | mask[self.parents[level]]
            )
        return is_descendant


class NodeFeatures(NamedTuple):
    """A feature matrix with one row per node: ``dense`` columns, then ``n_slots`` sparse columns.

    The sparse part is binary, in COO format: row indices in ``holders`` and columns in ``slots``.
    """

    dense: np.ndarray
    holders: np.ndarray
    slots: np.ndarray
    n_slots: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the feature matrix by ``weights``, which has one row per feature."""
        dense_w, sparse_w = np.split(weights, [self.dense.shape[1]])
        sparse_sums = [
            np.bincount(self.holders, w[self.slots], len(self.dense))
            for w in sparse_w.T
        ]
        return self.dense @ dense_w + np.transpose(sparse_sums)

    def gathered(self, values: np.ndarray) -> np.ndarray:
        """Multiply the transposed feature matrix by ``values``, which has one row per node."""
        sparse_sums = [
            np.bincount(self.slots, v[self.holders], self.n_slots) for v in values.T
        ]
        return np.vstack([self.dense.T @ values, np.transpose(sparse_sums)])


def sum_product(trees: Trees, potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the ``[node, parent state, node state]`` marginals and the log partition function.

    ``potentials`` holds log potentials of the same shape. In the upward pass, each node sends its
    parent the total weight of its subtree for each parent state. The downward pass multiplies each
    node's conditional probabilities by its parent's marginals.
    """
    # Put nodes on the last axis so each sum over states takes only a few vectorized operations.
    by_state = np.ascontiguousarray(potentials.transpose(1, 2, 0))
    inside = np.zeros(by_state.shape[1:])
    conditionals = []
    for level in (*reversed(trees.levels), trees.roots):
        weights = by_state.take(level, axis=2) + inside.take(level, axis=1)
        max_log_weight = weights.max(axis=1, keepdims=True)
        weights = np.exp(weights - max_log_weight)
        total = weights.sum(axis=1, keepdims=True)
        conditionals.append(weights / total)
        messages = (np.log(total) + max_log_weight)[:, 0]
        if level is not trees.roots:
            trees.add_to_parents(inside.T, level, messages.T)

    # The last column is a sentinel for the parent of the roots.
    marginals = np.empty_like(by_state)
    state_probs = np.zeros((len(inside), len(potentials) + 1))
    state_probs[WRAPPER, -1] = 1
    for level in (trees.roots, *trees.levels):
        pair_probs = (
            conditionals.pop() * state_probs.take(trees.parents[level], axis=1)[:, None]
        )
        marginals[:, :, level], state_probs[:, level] = pair_probs, pair_probs.sum(
            axis=0
        )
    return marginals.transpose(2, 0, 1), messages[WRAPPER].sum()


def log_potentials(
    trees: Trees, features: NodeFeatures, weights: np.ndarray
) -> np.ndarray:
    """Compute the ``[node, parent state, node state]`` log potentials for ``sum_product``."""
    potentials = np.full((3, 3, len(features.dense)), -np.inf)
    potentials[NEUTRAL_PAIRS] = 0
    potentials[WEIGHTED_PAIRS] = features.times(weights @ SCORES_TO_STATE_PAIRS).T
    # Normalize to avoid bias from subtree size. A wrapper's children split the probability of
    # containing the article, and potentials under content sum to 1, as they do under boilerplate.
    potentials[WRAPPER, [WRAPPER, CONTENT]] -= np.log(trees.siblings)
    potentials[CONTENT] -= np.logaddexp(0, potentials[CONTENT, BOILERPLATE])
    return potentials.transpose(2, 0, 1)


def content_marginals(
    trees: Trees, features: NodeFeatures, weights: np.ndarray
) -> np.ndarray:
    """Return the marginal probability that each node is content."""
    marginals, _ = sum_product(trees, log_potentials(trees, features, weights))
    return marginals[:, :, CONTENT].sum(axis=1)


def fit_weights(
    trees: Trees, features: NodeFeatures, states: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights to the observed ``states`` by maximum likelihood with L2 regularization."""
    observed = np.arange(len(states)), np.append(states, WRAPPER)[trees.parents], states
    shape = features.dense.shape[1] + features.n_slots, len(WEIGHTED_PAIRS[0])
    # Precondition for faster convergence: rare features take larger steps than frequent ones.
    feature_sums = features.gathered(np.ones((len(states), 1)))
    scale = 1 / np.sqrt(1 + feature_sums / 200)

    def loss_and_gradient(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights.reshape(shape) * scale
        potentials = log_potentials(trees, features, weights)
        errors, log_partition = sum_product(trees, potentials)
        errors[observed] -= 1
        content_errors = errors[:, CONTENT]
        content_errors -= content_errors.sum(axis=1)[:, None] * np.exp(
            potentials[:, CONTENT]
        )
        loss = (
            log_partition
            - potentials[observed].sum()
            + l2_penalty * np.sum(weights**2) / 2
        )
        gradient = (
            features.gathered(errors[:, *WEIGHTED_PAIRS]) @ SCORES_TO_STATE_PAIRS.T
        )
        return loss, ((gradient + l2_penalty * weights) * scale).ravel()

    return (
        minimize(loss_and_gradient, np.prod(shape), tolerance=3e-4).reshape(shape)
        * scale
    )
