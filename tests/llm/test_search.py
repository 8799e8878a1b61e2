"""Tests for maximum inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from metricmill.llm import sql
from metricmill.llm.queries import best_matches
from metricmill.llm.search.ball_tree import BallTree, TopKMatches
from metricmill.llm.search.inner_products import (
    WAVE_GROWTH,
    VectorIndex,
    build_index,
    top_inner_products,
)
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    make_embeddings,
    with_conflicting_columns,
)


def brute_force(rows, queries, k, scale=256, skip_own_id=True):
    matches = []
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(
                    math.floor(scale * a) * math.floor(scale * b)
                    for a, b in zip(query, row)
                ),
                id_,
            )
            for id_, row in rows
            if id_ != query_id or not skip_own_id
        )
        matches += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        ]
    return sorted(matches)


def make_clustered_vectors(rng, size):
    centres = rng.integers(-200, 200, (20, 16))
    return centres[rng.integers(20, size=size)] + rng.integers(-9, 10, (size, 16))


@pytest.mark.parametrize("size", [1, 2, 3, 5, 33, 200])
@pytest.mark.parametrize("largest", [1, 100, 1500, 4000, 10**9])
def test_ball_tree_search_matches_brute_force(size, largest):
    rng = np.random.default_rng(size)
    ids = rng.permutation(size) - 3
    points = rng.integers(-largest, largest + 1, (size, 3))
    top_k = TopKMatches.vacant(size, 4)
    BallTree.build(ids, points, leaf_points=2).search(points, ids, top_k)
    actual = [
        (ids[query], rank + 1, top_k.ids[query, rank], top_k.scores[query, rank])
        for query in range(size)
        for rank in range(min(4, size - 1))
    ]
    rows = list(zip(ids.tolist(), points.tolist()))
    assert sorted(actual) == brute_force(rows, rows, 4, scale=1)


def test_bounds_prune_most_candidates_and_shared_kth_score_prunes_more():
    points = make_clustered_vectors(np.random.default_rng(0), 22_100)
    queries = points[:100]
    ids = np.arange(len(points))
    other_tree, tree = (
        BallTree.build(ids[s], points[s], 16) for s in np.s_[2100:, 100:2100]
    )
    baseline_count = tree.search(queries, None, TopKMatches.vacant(100, 5))
    shared_top_k = TopKMatches.vacant(100, 5)
    other_tree.search(queries, None, shared_top_k)
    assert tree.search(queries, None, shared_top_k) < baseline_count < 100 * 2000 / 2


def test_duplicate_vectors_are_pruned_by_id():
    tree = BallTree.build(np.arange(4096)[::-1], np.full((4096, 8), 3), leaf_points=16)
    top_k = TopKMatches.vacant(1, 5)
    assert tree.search(tree.points[:1], np.array([2]), top_k) == 16
    assert top_k.ids.tolist() == [[0, 1, 3, 4, 5]]


def test_multi_wave_shard_search_matches_brute_force(spark):
    points = make_clustered_vectors(np.random.default_rng(1), 600) / 256
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(make_embeddings(spark, rows), shard_entries=400, leaf_points=4)
    assert index.shards > WAVE_GROWTH
    result_df = top_inner_products(index, make_embeddings(spark, rows[::7]), k=5)
    assert sorted(result_df.collect()) == brute_force(rows, rows[::7], 5)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_search_handles_edge_cases_and_ignores_invalid_rows(
    spark, configure, skip_own_id
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    valid = [
        *[(1, [0.5, -0.25, 0.001])] * 3,
        (2**63 - 1, [0.0, 0.0, 0.0]),
        (-(2**63), [-0.001, 0.5, 4e6 + 0.004]),
        (4, []),
        (5, [1.0]),
        (6, [0.25] * 5000),
        (7, [0.3, 0.3, 4e6 + 0.012]),
    ]
    invalid = [
        *enumerate([*EDGE_CASE_VECTORS, [1e308, 0.0, 0.0]], 10),
        (None, [1.0, 1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings(spark, valid + invalid), "shard", "score", "rank", "home"
    )
    result_df = top_inner_products(build_index(df), df, 20, skip_own_id)
    assert sorted(result_df.collect()) == brute_force(
        valid, valid, 20, skip_own_id=skip_own_id
    )


def test_search_returns_no_rows_without_candidates_and_rejects_zero_k(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    for df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(build_index(df), queries_df, 3).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        top_inner_products(build_index(single_row_df), single_row_df, 0)


def test_best_matches_query_matches_sql(spark, sample_dir):
    assert_matches_sql(best_matches(spark, sample_dir), sql.BEST_MATCHES, sample_dir)


def test_saved_index_merges_new_batch_without_rebuilding(spark, output, mounted):
    rows = list(
        enumerate((make_clustered_vectors(np.random.default_rng(3), 90) / 256).tolist())
    )
    build_index(make_embeddings(spark, rows[:60])).save(mounted(output))
    saved_index = VectorIndex.load(spark, mounted(output))
    merged_index = saved_index.plus(build_index(make_embeddings(spark, rows[60:])))
    result_df = top_inner_products(merged_index, make_embeddings(spark, rows[::9]), k=3)
    assert sorted(result_df.collect()) == brute_force(rows, rows[::9], 3)
    with pytest.raises(ValueError, match="do not compare"):
        saved_index.plus(VectorIndex(saved_index.trees, saved_index.shards, 100))
