"""Tests for the source divergence audit against a brute-force pairwise reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from metricmill.llm import sql
from metricmill.llm.divergence import audit
from metricmill.llm.divergence.audit import audit_counts, audit_sources
from metricmill.llm.divergence.counts import update_term_counts, term_counts
from metricmill.llm.divergence.quadtree import (
    QuadTree,
    find_aligned_leaf_pairs,
    compute_pairwise_costs,
)
from metricmill.llm.queries import source_divergence
from metricmill.operators.reshape import create_literal_df
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    prose,
    with_conflicting_columns,
)


def compute_smoothed_shares(counts, vocabulary):
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def brute_force(rows, top_terms):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        tokens = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        term_freqs[lang or ""][source or ""].update(tokens)
        doc_freqs[lang or ""].update(set(tokens))

    def rank_by_score(lang, source, scores):
        order = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (lang, source, item, scores[item], rank)
            for rank, item in enumerate(order, 1)
        ]

    pairs, terms = [], []
    for lang, sources in term_freqs.items():
        vocabulary = [term for term, count in doc_freqs[lang].items() if count >= 3]
        lang_shares = compute_smoothed_shares(
            sum(sources.values(), Counter()), vocabulary
        )
        shares = {
            source: compute_smoothed_shares(counts, vocabulary)
            for source, counts in sources.items()
        }
        for source, p in shares.items():
            pair_divergences = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary)
                for other, q in shares.items()
                if other != source
            }
            term_divergences = {
                term: (p[term] - q) ** 2 // q
                for term, q in lang_shares.items()
                if sources[source][term] and p[term] > q
            }
            pairs += rank_by_score(lang, source, pair_divergences)
            terms += rank_by_score(lang, source, term_divergences)[:top_terms]
    return sorted(pairs), sorted(terms)


def collect_tables(result):
    terms = result.terms.select("lang", "source", "term", "divergence", "rank")
    return sorted(result.pairs.collect()), sorted(terms.collect())


def tree_of(matrix, side):
    return QuadTree.build(len(matrix), side, *np.nonzero(matrix), matrix[matrix != 0])


@pytest.mark.parametrize(
    ("rows", "other_rows", "width"), [(1, 1, 1), (5, 18, 3), (9, 2, 300)]
)
@pytest.mark.parametrize("density", [0, 0.02, 1])
def test_visited_and_skipped_column_costs_equal_dense_sum(
    rows, other_rows, width, density
):
    rng = np.random.default_rng(width)
    a, b = (
        rng.integers(50, 99, (n, width)) * (rng.random((n, width)) < density)
        for n in (rows, other_rows)
    )
    fill_a = rng.integers(1, 40, rows)
    fill_b = rng.integers(1, 40, other_rows)
    side = max(rows, other_rows, width)

    def cost_fn(p, q):
        return (p - q) ** 2 // q

    sums, n_visited = compute_pairwise_costs(
        tree_of(a, side), fill_a, tree_of(b, side), fill_b, cost_fn
    )
    dense = cost_fn(
        np.where(a, a, fill_a[:, None])[:, None], np.where(b, b, fill_b[:, None])
    )
    assert (
        sums + (width - n_visited) * cost_fn(fill_a[:, None], fill_b)
        == dense.sum(axis=2)
    ).all()


def test_all_zero_quadrants_are_not_stored_or_traversed():
    tree = QuadTree.build(
        8, 2**40, np.array([0, 7]), np.array([5, 2**39]), np.array([3, 4])
    )
    assert sum(bits.size for bits in tree.levels) < 500
    assert len(find_aligned_leaf_pairs(tree, tree)[0]) == 6


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    sources = ["web"] * 5 + [None, "", "Ａ", "\U0001f4da", *"abcdefg"]
    rows = [
        (n, prose(rng, rng.randint(1, 120), lang), lang, rng.choice(sources))
        for n, lang in enumerate(["aa", "aa", "cc"] * 40)
    ]
    rows += [rows[0], rows[0], (None, prose(rng, 200_000), "aa", "web")]
    rows += [(500, f"{'Z' * 70_000} É é x1y_z", "aa", source) for source in "aab"]
    rows += [
        (600, text, lang, None)
        for text in EDGE_CASE_TEXTS * 2
        for lang in (None, "", "aa")
    ]
    rows += [
        (700, "12 ?", "aa", "mute"),
        (701, None, "aa", "silent"),
        (702, None, None, "x"),
    ]
    return rows + [
        (800, "rare", "bb", "a"),
        (801, "rare rare", "bb", "b"),
        (802, "a", "dd", "a"),
    ]


def test_audit_matches_brute_force_on_edge_case_rows(spark, corpus):
    docs = with_conflicting_columns(
        make_documents(spark, corpus), "term", "share", "rank", "documents"
    )
    assert collect_tables(audit_sources(docs, top_terms=15)) == brute_force(corpus, 15)


def test_audit_matches_brute_force_with_small_tiles_and_salted_joins(
    spark, corpus, as_if_large
):
    result = audit_sources(
        make_documents(spark, corpus), top_terms=15, band_sources=3, strip_terms=50
    )
    assert collect_tables(result) == brute_force(corpus, 15)


def test_smoothed_frequency_is_exact_for_large_counts(spark):
    count, size = 3 * 10**13 - 2, 9 * 10**13 - 7
    df = create_literal_df(
        spark, [(count, size, 7)], "count long, size long, vocabulary long"
    )
    share = df.select(audit._smoothed_frequency("count", "size")).first()[0]
    assert share == 1 + 10**9 * (count + 1) // (size + 7)


def test_source_divergence_matches_sql(spark, sample_dir):
    assert_matches_sql(
        source_divergence(spark, sample_dir), sql.SOURCE_DIVERGENCE, sample_dir
    )


def test_incremental_term_counts_match_full_recompute(spark):
    def make_df(*rows):
        return create_literal_df(spark, rows, "lang string, source string, text string")

    retained = [
        ("en", "a", "oak elm"),
        ("en", "b", "oak oak ash"),
        ("en", "mute", None),
    ]
    removed = [("en", "a", "oak elm"), ("en", "spam", "elm"), ("en", "mute", "")]
    added = [("en", "b", "ash fir"), (None, None, "oak")]
    counts = update_term_counts(
        term_counts(make_df(*retained, *removed)), make_df(*added), make_df(*removed)
    )
    assert sorted(counts.collect()) == sorted(
        term_counts(make_df(*retained, *added)).collect()
    )
    top_terms = audit_counts(counts, min_documents=2).terms.select("source", "term")
    assert sorted(top_terms.collect()) == [("a", "oak"), ("b", "ash")]
    with pytest.raises(Exception, match="not all in the corpus"):
        update_term_counts(
            term_counts(make_df(*retained)), removed=make_df(*removed)
        ).collect()
