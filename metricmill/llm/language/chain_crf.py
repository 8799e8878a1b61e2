"""Batched forward-backward algorithm for linear-chain CRFs."""

from itertools import pairwise

import numpy as np

from metricmill.llm.common.arrays import sizes_to_offsets, parent_indices, concat_ranges


class Chains:
    """Variable-length chains packed in time-major order, so each time step is a contiguous slice.

    Chains are sorted longest first, so those active at a step are a prefix of the previous step.
    ``order`` maps each packed element to its index in the original concatenated chains.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        longest_first = np.argsort(-lengths, kind="stable")
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.order = sizes_to_offsets(lengths)[
            longest_first[concat_ranges(n_active)]
        ] + parent_indices(n_active)
        self.steps = [
            slice(*bounds) for bounds in pairwise(sizes_to_offsets(n_active).tolist())
        ]

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned (predecessor, current) slices for every step after the first."""
        return [
            (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
            for prev_step, step in pairwise(self.steps)
        ]


def forward_backward(
    chains: Chains, emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-element marginals, expected transition counts and the log partition function.

    ``emissions[element, label]``, in packed order, and ``transitions[from, to]`` are positive
    potentials. Forward values are rescaled at every step to prevent underflow on long chains.
    """
    forward = emissions.copy()
    scales = np.ones((len(emissions), 1), emissions.dtype)
    ones = np.ones((len(transitions), 1), emissions.dtype)
    step_pairs = chains.links()
    # Forward values of each element's predecessor; zero at the start of a chain.
    prev_forward = np.zeros_like(emissions)
    for first_step in chains.steps[:1]:
        scales[first_step] = forward[first_step] @ ones
        forward[first_step] /= scales[first_step]
    for prev_step, step in step_pairs:
        current = forward[step]
        prev_forward[step] = previous = forward[prev_step]
        current *= previous.dot(transitions)
        scales[step] = scale = current.dot(ones)
        current /= scale

    backward = np.ones_like(emissions)
    weighted_emissions = emissions / scales
    transitions_t = transitions.T.copy()
    for prev_step, step in reversed(step_pairs):
        backward[prev_step] = (weighted_emissions[step] * backward[step]).dot(
            transitions_t
        )
    weighted_emissions *= backward
    forward *= backward
    return (
        forward,
        prev_forward.T @ weighted_emissions * transitions,
        float(np.log(scales).sum()),
    )
