"""Test sparse logistic regression against a dense reference fit using Newton's method."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from metricmill import ConvergenceError, commands
from metricmill.operators.reshape import create_literal_df
from metricmill.operators.sparse_logistic import INTERCEPT, fit_sparse_logistic
from metricmill.plans.models.queries import comment_term_weights
from metricmill.plans.models.term_weights import fit_term_weights, score_texts
from metricmill.sources.schemas import SHOP_COMMENTS
from tests.brute_force import roc_auc
from tests.compare import read_stored_rows
from tests.tables import frame, write_part


def fit_dense_model(features, labels, penalty=1.0):
    """Fit L2-regularized logistic regression and return the weights, with the intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 0)
    weights = np.zeros(design.shape[1])
    for _ in range(10):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * probs * (1 - probs) @ design + np.diag(ridge)
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + ridge * weights
        )
    return weights


def terms_of(comment):
    return Counter(re.findall(r"\w{2,}", (comment["body"] or "").lower()))


def compute_dense_tfidf(comments, idf):
    tfidf = np.array(
        [[tf[term] * idf[term] for term in idf] for tf in map(terms_of, comments)]
    )
    return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-9)


def make_label_and_feature_dfs(spark, features, labels):
    nonzero_entries = [
        (int(i), str(j), features[i, j]) for i, j in zip(*np.nonzero(features))
    ]
    return (
        create_literal_df(spark, enumerate(labels.tolist()), "example long, label int"),
        create_literal_df(
            spark, nonzero_entries, "example long, feature string, value double"
        ),
    )


def test_stored_weights_and_metrics_match_dense_fit(
    spark, sample_dir, tmp_path, output
):
    comments = pq.read_table(SHOP_COMMENTS.path(sample_dir)).to_pylist()[:400]
    write_part(tmp_path, SHOP_COMMENTS, comments)
    commands.comment_terms(spark, str(tmp_path), output)

    labelled = [row for row in comments if row["is_negative"] in (0, 1)]
    train = [row for row in labelled if row["comment_id"] % 5]
    doc_freqs = Counter(term for row in train for term in terms_of(row))
    idf = {
        term: np.log((1 + len(train)) / (1 + freq)) + 1
        for term, freq in doc_freqs.items()
    }
    weights = fit_dense_model(
        compute_dense_tfidf(train, idf), np.array([row["is_negative"] for row in train])
    )
    stored = {row["term"]: row for row in read_stored_rows(output, "term_weights")}
    assert {term: row["df"] for term, row in stored.items()} == {
        **doc_freqs,
        INTERCEPT: len(train),
    }
    assert [stored[term]["idf"] for term in idf] == pytest.approx(list(idf.values()))
    actual = [stored[term]["weight"] for term in (*idf, INTERCEPT)]
    assert actual == pytest.approx(weights, abs=2e-4)

    test = [row for row in labelled if row["comment_id"] % 5 == 0]
    margins = (compute_dense_tfidf(test, idf) @ weights[:-1]).round(9)
    scored = zip(test, margins.tolist())
    auc = roc_auc(
        [{"label": row["is_negative"], "score": margin} for row, margin in scored]
    )
    metrics = {
        row["measure"]: row["value"]
        for row in read_stored_rows(output, "model_quality")
    }
    assert metrics["roc_auc"] == pytest.approx(auc, abs=2e-3)
    assert min(metrics["roc_auc"], metrics["naive_bayes_roc_auc"]) > 0.75

    unlabelled = [row for row in comments if row["is_negative"] not in (0, 1)]
    probs = 1 / (
        1 + np.exp(-compute_dense_tfidf(unlabelled, idf) @ weights[:-1] - weights[-1])
    )
    triage = commands.triage_comments(spark, str(tmp_path), output, output)
    expected = {row["comment_id"]: prob for row, prob in zip(unlabelled, probs)}
    assert expected
    assert dict(triage.select("comment_id", "score").collect()) == pytest.approx(
        expected, abs=1e-3
    )


def test_fit_without_broadcasting_weights_matches_dense_fit(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": 2})
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 2)) * [30, 1] * (rng.random((60, 2)) < [0.9, 0.3])
    labels = (features @ [0.02, 1] + rng.logistic(size=60) > 0).astype(int)
    fitted = fit_sparse_logistic(
        *make_label_and_feature_dfs(spark, features, labels), penalty=2.0
    )
    actual = dict(fitted.select("feature", "weight").collect())
    expected = fit_dense_model(features, labels, penalty=2.0)
    assert [actual[name] for name in ("0", "1", INTERCEPT)] == pytest.approx(
        expected, abs=1e-4
    )


def test_fit_raises_convergence_error_after_max_passes(spark):
    tables = make_label_and_feature_dfs(
        spark, np.array([[1.0], [2.0], [0.0]]), np.array([1, 1, 0])
    )
    with pytest.raises(ConvergenceError, match="after 1 passes"):
        fit_sparse_logistic(*tables, max_passes=1)


def test_single_class_input_returns_all_terms_with_null_weights(spark):
    # Synthetic comment text.
    bodies = [("Ёж ёж a", 1), (None, 1), ("ЁЖ x_1", 1), ("unlabelled", None)]
    rows = [
        {"comment_id": comment_id, "body": body, "is_negative": label}
        for comment_id, (body, label) in enumerate(bodies)
    ]
    comments = frame(spark, SHOP_COMMENTS, rows)
    weights = fit_term_weights(comments, "comment_id", "body", "is_negative")
    expected = [(INTERCEPT, 3, None), ("x_1", 1, None), ("ёж", 2, None)]
    assert sorted(weights.drop("idf").collect()) == expected
    scores = score_texts(weights, comments.select("comment_id", "body"), "body")
    assert dict(scores.collect()) == dict.fromkeys(range(4))


def test_empty_input_returns_only_the_intercept(spark, empty_dir):
    weights = comment_term_weights(spark, empty_dir)
    assert weights.dtypes == [
        ("term", "string"),
        ("df", "bigint"),
        ("weight", "double"),
    ]
    assert weights.collect() == [(INTERCEPT, 0, None)]
