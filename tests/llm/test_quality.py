"""Tests for text statistics, robust covariance estimation and quality filtering."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill.llm.common.frames import read_corpus_table
from metricmill.llm.quality.mcd import (
    chi_square_cdf,
    chi_square_quantile,
    fit_mcd,
    find_mcd_support,
)
from metricmill.llm.quality.rules import drop_low_quality, evaluate_quality
from metricmill.llm.quality.statistics import COUNTS, RESOLUTIONS, feature_vector
from metricmill.llm.queries import quality_verdicts
from metricmill.llm.sql import BASE_QUALITY_COUNTS
from metricmill.operators.reshape import create_literal_df
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    spaced_words,
    with_conflicting_columns,
    words,
)

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_counts(text):
    tokens = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_are_exact_on_edge_cases_and_small_strata_have_no_outliers(spark):
    rng = random.Random(1)
    phrase = prose(rng, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a " * 50_000,
        "x\r\nx\nx \nx",
        "<b>&</b> 5% | #",
    ]
    texts += [f"{phrase} {prose(rng, size)} {phrase}" for size in (41, 42)]
    texts += [prose(rng, size) for size in (19, 20, 200_000)]
    rows = [*enumerate(texts), (None, phrase), (3, "one"), (3, phrase)]
    actual = evaluate_quality(
        with_conflicting_columns(make_documents(spark, rows), "counts", "kept")
    ).collect()

    assert Counter(
        (row.doc_id, *(row[name] for name in BASE_COUNTS)) for row in actual
    ) == Counter((doc_id, *brute_force_counts(text)) for doc_id, text in rows)
    assert all(row.distance >= 0 and row.kept != row.base_failed for row in actual)
    assert sorted(row.n_words for row in actual if row.kept) == [20, 60, 200_000]


def test_outlier_detection_is_per_source_and_robust_to_duplicates(spark, as_if_large):
    rng = random.Random(2)

    def make_table_text():
        return prose(rng, rng.randint(60, 400)).replace(" ", " | ")

    good = [(prose(rng, rng.randint(40, 400)), "aa", "web") for _ in range(120)]
    good += [(make_table_text(), "aa", None) for _ in range(60)]
    good += [(prose(rng, 100), "aa", "tiny"), (prose(rng, 100), None, None)]
    bad = [
        (make_table_text(), "aa", "web"),
        (make_table_text(), "aa", "tiny"),
        (prose(rng, 100), "aa", None),
    ]
    bad += [(prose(rng, 100).upper(), "aa", "web")] * 400 + [(None, "aa", "web")]
    docs_df = make_documents(spark, [(n, *row) for n, row in enumerate(good + bad)])
    docs_df = with_conflicting_columns(docs_df, "counts", "kept", "vector", "centre")
    filtered_df = drop_low_quality(docs_df)

    assert filtered_df.columns == docs_df.columns
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.where(f"doc_id < {len(good)}").collect()
    )


def test_mcd_support_matches_exhaustive_search():
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(size=(7, 2)), rng.normal(9, 3, size=(5, 2))])
    expected = min(
        combinations(range(12), 7),
        key=lambda subset: np.linalg.det(np.cov(vectors[subset,].T)),
    )
    assert find_mcd_support(vectors, np.full(2, 1e-6)).tolist() == list(expected)


def test_pooled_mcd_recovers_covariance_with_25_percent_outliers(spark):
    rng = np.random.default_rng(4)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([1, 2], covariance, 6000)
    vectors = np.vstack([inliers, rng.normal([3, -4], 1, size=(2000, 2))]).tolist()
    rows = [*((7, vector) for vector in vectors), (8, [0.0, 0.0])]
    points_df = create_literal_df(spark, rows, "stratum long, vector array<double>")
    pooled_fit, singleton_fit = sorted(fit_mcd(points_df, np.full(2, 1e-3)).collect())

    assert pooled_fit.centre == pytest.approx([1, 2], abs=0.1)
    assert pooled_fit.scatter == pytest.approx(covariance.ravel(), rel=0.15)
    assert singleton_fit.scatter == pytest.approx([2e-6, 0, 0, 2e-6])


def dense_estimate(vectors):
    """Return the inlier count, centre and scatter matrix of one block using reweighted MCD."""

    def estimate(rows, fraction):
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, 8), 10
        )
        variance_floor = RESOLUTIONS**2 * ((rows == 0).mean(axis=0) + 1 / len(rows))
        return rows.mean(axis=0), consistency_factor * np.cov(rows.T, ddof=0) + np.diag(
            variance_floor
        )

    vectors = np.unique(vectors, axis=0)
    raw_fit = estimate(vectors[find_mcd_support(vectors, RESOLUTIONS)], 0.5)
    inliers = vectors[
        squared_mahalanobis_distances(vectors, *raw_fit)
        <= chi_square_quantile(0.975, 8)
    ]
    return len(inliers), *estimate(inliers, 0.975)


def squared_mahalanobis_distances(vectors, centre, scatter):
    return np.vecdot(vectors - centre, np.linalg.solve(scatter, (vectors - centre).T).T)


def test_distances_match_numpy_and_detect_correlation_outlier(spark):
    rng = random.Random(5)

    def make_text(capital_interval, sentence_length):
        return " ".join(
            (word if n % capital_interval else word.title())
            + ("" if n % sentence_length else ".")
            for n, word in enumerate(words(rng, rng.randint(80, 400)))
        )

    texts = [
        make_text(length, length) for length in rng.choices(range(4, 13), k=600)
    ] + [make_text(5, 12)]
    in_small_source = np.arange(len(texts)) < 25
    docs_df = make_documents(
        spark,
        [(n, text, "aa", str(in_small_source[n])) for n, text in enumerate(texts)],
    )
    scored_df = evaluate_quality(docs_df).withColumn(
        "vector", feature_vector(F.struct(*COUNTS))
    )
    actual = scored_df.orderBy("doc_id").toPandas()
    vectors = np.vstack(actual.vector)
    assert list(actual.kept) == [True] * 600 + [False]
    inliers, outlier = vectors[:-1], vectors[-1]
    assert (inliers.min(axis=0) <= outlier).all() and (
        outlier <= inliers.max(axis=0)
    ).all()

    _, prior_centre, prior_scatter = dense_estimate(vectors)
    for mask in (in_small_source, ~in_small_source):
        size, centre, scatter = dense_estimate(vectors[mask])
        weights = [size**4, 20**4]
        centres = np.array([centre, prior_centre])
        between = np.cov(centres.T, ddof=0, aweights=weights)
        within = np.average([scatter, prior_scatter], axis=0, weights=weights)
        sq_distances = squared_mahalanobis_distances(
            vectors[mask], np.average(centres, 0, weights), within + between
        )
        expected = np.sqrt(sq_distances * np.minimum(actual.n_words[mask] / 100, 1))
        np.testing.assert_allclose(actual.distance[mask], expected, rtol=1e-6)


@pytest.mark.parametrize(
    ("share", "freedom", "value"), [(0.95, 1, 3.8415), (0.975, 7, 16.0128)]
)
def test_chi_square_quantiles_match_reference_values(share, freedom, value):
    assert chi_square_quantile(share, freedom) == pytest.approx(value, abs=1e-4)


def test_quality_verdicts_match_sql_and_held_out_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "distance"), BASE_QUALITY_COUNTS, sample_dir
    )
    labelled = verdicts_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert (
        np.mean([row.kept for row in labelled if row.quality and not row.base_failed])
        > 0.99
    )
    assert np.mean([row.kept for row in labelled if not row.quality]) < 0.05
