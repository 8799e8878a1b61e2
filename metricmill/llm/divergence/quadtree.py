"""A k^2-tree (Brisaboa, Ladra and Navarro, 2009) with k = 2, and joint traversal of two such trees.

The tree recursively splits a sparse matrix into quadrants. Each level is a bitmap with four bits
per non-empty quadrant of the level above, so an all-zero quadrant takes a single unset bit.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

# Side length of the leaf quadrants, which are stored as dense blocks.
LEAF_SIDE = 4

LEAF_PAIR_BATCH_SIZE = 1 << 12

# Sentinel index shared by every all-zero quadrant and its descendants.
EMPTY = 0


class QuadTree(NamedTuple):
    """A sparse matrix with ``rows`` rows.

    The non-empty quadrants of each level are indexed from 1 in Z-order. ``levels[depth][quadrant]``
    is a quadrant's 2x2 child bitmap, and ``leaves[quadrant]`` holds the cells of a leaf.
    """

    rows: int
    levels: list[np.ndarray]
    leaves: np.ndarray

    @classmethod
    def build(
        cls,
        num_rows: int,
        side: int,
        row: np.ndarray,
        column: np.ndarray,
        values: np.ndarray,
    ) -> Self:
        """Build a tree from nonzero cells in COO format, spanning at least ``side`` by ``side``."""
        quadrant = np.ones(len(values), np.int64)
        levels = []
        count = 1
        for shift in reversed(range(max(((side - 1) // LEAF_SIDE).bit_length(), 1))):
            child = (
                quadrant,
                (row // LEAF_SIDE >> shift) & 1,
                (column // LEAF_SIDE >> shift) & 1,
            )
            bits = np.zeros((count + 1, 2, 2), bool)
            bits[child] = True
            levels.append(bits)
            quadrant = _child_indices(bits)[child]
            count = np.count_nonzero(bits)
        leaves = np.zeros((count + 1, LEAF_SIDE, LEAF_SIDE), values.dtype)
        leaves[quadrant, row % LEAF_SIDE, column % LEAF_SIDE] = values
        return cls(num_rows, levels, leaves)


def _child_indices(bits: np.ndarray) -> np.ndarray:
    """Return each child's index in the next level, which is the rank of its bit."""
    return np.where(bits, np.cumsum(bits).reshape(bits.shape), EMPTY)


def find_aligned_leaf_pairs(
    tree_a: QuadTree, tree_b: QuadTree
) -> tuple[np.ndarray, ...]:
    """Find all leaf pairs that cover the same columns and have at least one non-empty leaf.

    Traverses both trees together, pruning a branch as soon as both quadrants are all zero.
    Returns the leaf indices and block row indices for ``tree_a``, then the same for ``tree_b``.
    """
    half_a, half_b, col_half = np.indices((2, 2, 2)).reshape(3, 1, 8)
    a, row_a, b, row_b = (np.array([start]) for start in (1, 0, 1, 0))
    for depth, (bits_a, bits_b) in enumerate(
        zip(tree_a.levels, tree_b.levels, strict=True), 1
    ):
        height = LEAF_SIDE << (len(tree_a.levels) - depth)
        a, row_a = (
            _child_indices(bits_a)[a[:, None], half_a, col_half],
            2 * row_a[:, None] + half_a,
        )
        b, row_b = (
            _child_indices(bits_b)[b[:, None], half_b, col_half],
            2 * row_b[:, None] + half_b,
        )
        in_bounds = (row_a * height < tree_a.rows) & (row_b * height < tree_b.rows)
        should_visit = in_bounds & ((a != EMPTY) | (b != EMPTY))
        a, row_a, b, row_b = (array[should_visit] for array in (a, row_a, b, row_b))
    return a, row_a, b, row_b


def compute_pairwise_costs(
    tree_a: QuadTree,
    defaults_a: np.ndarray,
    tree_b: QuadTree,
    defaults_b: np.ndarray,
    cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed cost and visited column count for each row pair across the two matrices.

    The sum covers the columns from ``find_aligned_leaf_pairs``, with zeros replaced by the row's
    default value. In all other columns both rows have their defaults, so the caller can compute
    that cost without visiting them.
    """
    fill_a, fill_b = (
        np.pad(defaults, (0, -len(defaults) % LEAF_SIDE), "edge").reshape(
            -1, LEAF_SIDE, 1
        )
        for defaults in (defaults_a, defaults_b)
    )
    costs = np.zeros((len(fill_a), len(fill_b), LEAF_SIDE, LEAF_SIDE), np.int64)
    visited = np.zeros_like(costs)
    leaf_pairs = find_aligned_leaf_pairs(tree_a, tree_b)
    for start in range(0, len(leaf_pairs[0]), LEAF_PAIR_BATCH_SIZE):
        a, row_a, b, row_b = (
            array[start : start + LEAF_PAIR_BATCH_SIZE] for array in leaf_pairs
        )
        cells_a = np.where(tree_a.leaves[a], tree_a.leaves[a], fill_a[row_a])
        cells_b = np.where(tree_b.leaves[b], tree_b.leaves[b], fill_b[row_b])
        np.add.at(
            costs,
            (row_a, row_b),
            cost_fn(cells_a[:, :, None], cells_b[:, None]).sum(axis=3),
        )
        np.add.at(visited, (row_a, row_b), LEAF_SIDE)

    def blocks_to_matrix(blocks: np.ndarray) -> np.ndarray:
        return blocks.swapaxes(1, 2).reshape(fill_a.size, -1)[
            : tree_a.rows, : tree_b.rows
        ]

    return blocks_to_matrix(costs), blocks_to_matrix(visited)
