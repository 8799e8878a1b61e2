"""Per-shard ball tree for branch-and-bound maximum inner product search (Ram and Gray, 2012).

For a query ``q``, ``dot(q, c) + |q| * r`` bounds the score of any point in a ball with centre ``c``
and radius ``r``. Points and queries are integer vectors, so scores and ties are exact.
"""

from typing import NamedTuple, Self

import numpy as np

from metricmill.llm.common.arrays import find_runs

LEAF_POINTS = 256

# Relative padding added to radii so that floating-point error cannot underestimate a bound.
ROUNDING_MARGIN = 1e-9

# Float matrix multiplication is much faster than integer, and is exact below these limits.
EXACT_INTEGER_LIMITS = {np.float32: 2**23, np.float64: 2**52, np.int64: np.inf}

# A kth score is far below a bound if the gap exceeds this fraction of radius * query norm.
FAR_BELOW = 0.5

# Sentinels for an empty top-k slot; any real match ranks higher.
NO_SCORE, NO_ID = -(2**63) + 1, 2**63 - 1


class TopKMatches(NamedTuple):
    """Running top-k matches, one row per query, sorted by descending score, then ascending id."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def vacant(cls, n_queries: int, k: int) -> Self:
        """Create ``k`` empty slots for each query."""
        return cls(np.full((n_queries, k), NO_SCORE), np.full((n_queries, k), NO_ID))

    def last(self) -> Self:
        """Return each query's kth match, the threshold a new candidate must beat."""
        return TopKMatches(self.scores[:, -1:], self.ids[:, -1:])

    def are_full(self, query_idx: np.ndarray) -> np.ndarray:
        """Return whether each given query already has k matches."""
        return self.scores[query_idx, -1] != NO_SCORE

    def are_beaten(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate outranks its query's kth match."""
        kth_scores = self.scores[query_idx, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_idx, -1])
        )

    def admit(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates in place, keeping the top k for each query."""
        k = self.scores.shape[1]
        affected = np.unique(query_idx)
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[find_runs(query_idx[order])[0][:, None] + np.arange(k)]
        self.scores[affected], self.ids[affected] = scores[top_idx], ids[top_idx]


class BallTree(NamedTuple):
    """A ball tree stored as a complete binary tree: node ``n`` has children ``2n+1`` and ``2n+2``.

    Each node covers a half-open span of ``points`` and records the minimum id in that span.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_points: int = LEAF_POINTS
    ) -> Self:
        """Build a tree by repeated median splits along the axis between two distant points.

        Requires at least one point.
        """
        n_leaves = 1 << ((len(ids) - 1) // max(leaf_points, 2)).bit_length()
        n_nodes = 2 * n_leaves - 1
        order = np.argsort(ids, kind="stable")
        spans = np.full((n_nodes, 2), (0, len(ids)))
        least_ids = np.empty(n_nodes, np.int64)
        centres = np.empty((n_nodes, points.shape[1]))
        radii = np.empty(n_nodes)
        for node in range(n_nodes):
            start, end = spans[node]
            members = order[start:end]
            centres[node] = points[members].mean(axis=0)
            offsets = points[members] - centres[node]
            sq_distances = np.vecdot(offsets, offsets)
            radii[node], least_ids[node] = (
                np.sqrt(sq_distances.max()),
                ids[members].min(),
            )
            if node < n_leaves - 1:
                pivot_a = offsets[sq_distances.argmax()]
                pivot_b = offsets[(sq_distances - 2 * (offsets @ pivot_a)).argmax()]
                members[:] = members[
                    np.argsort(offsets @ (pivot_a - pivot_b), kind="stable")
                ]
                middle = (start + end) // 2
                spans[2 * node + 1], spans[2 * node + 2] = (start, middle), (
                    middle,
                    end,
                )
        radii += ROUNDING_MARGIN * (radii + np.linalg.norm(centres, axis=1))
        return cls(ids[order], points[order], spans, centres, radii, least_ids)

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray | None, top_k: TopKMatches
    ) -> int:
        """Update ``top_k`` with this tree's best matches and return the number of scores computed.

        Each query visits the child with the higher bound first and prunes nodes that cannot beat
        its kth match. Queries that reach a node together are batched. Those whose kth score is far
        below both bounds gain nothing from their own traversal order, so they use the majority's.
        If ``query_ids`` is given, points with the same id as the query are excluded.
        """
        n_dims = min(queries.shape[1], self.points.shape[1])
        queries, points, centres = (
            a[:, :n_dims] for a in (queries, self.points, self.centres)
        )
        query_norms = np.linalg.norm(queries, axis=1)
        max_score = query_norms.max() * (
            np.linalg.norm(self.centres[0]) + self.radii[0]
        )
        queries = queries.astype(
            next(
                dtype
                for dtype, limit in EXACT_INTEGER_LIMITS.items()
                if max_score < limit
            )
        )

        def scan_leaf(node: int, query_idx: np.ndarray) -> int:
            leaf = slice(*self.spans[node])
            scores = queries[query_idx] @ points[leaf].astype(queries.dtype).T
            is_candidate = scores >= top_k.scores[query_idx, -1:].astype(scores.dtype)
            row, column = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
            matches = (
                query_idx[row],
                scores[row, column].astype(np.int64),
                self.ids[leaf][column],
            )
            is_better = top_k.are_beaten(*matches)
            if query_ids is not None:
                is_better &= query_ids[matches[0]] != matches[2]
            if is_better.any():
                top_k.admit(*(values[is_better] for values in matches))
            return scores.size

        def visit(node: int, query_idx: np.ndarray, bounds: np.ndarray) -> int:
            query_idx = query_idx[
                top_k.are_beaten(query_idx, bounds, self.least_ids[node])
            ]
            left, right = children = [2 * node + 1, 2 * node + 2]
            if not len(query_idx):
                return 0
            if left >= len(self.spans):
                return scan_leaf(node, query_idx)
            scaled_radii = np.outer(self.radii[children], query_norms[query_idx])
            left_bounds, right_bounds = np.floor(
                centres[children] @ queries[query_idx].T + scaled_radii
            )
            left_first = left_bounds >= right_bounds
            slack = np.minimum(left_bounds, right_bounds) - top_k.scores[query_idx, -1]
            use_majority = (
                slack > FAR_BELOW * scaled_radii.min(axis=0)
            ) & top_k.are_full(query_idx)
            left_first[use_majority] = 2 * np.count_nonzero(left_first) >= len(
                query_idx
            )
            return (
                visit(left, query_idx[left_first], left_bounds[left_first])
                + visit(right, query_idx, right_bounds)
                + visit(left, query_idx[~left_first], left_bounds[~left_first])
            )

        return visit(0, np.arange(len(queries)), np.full(len(queries), np.inf))
