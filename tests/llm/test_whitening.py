"""Tests for PCA whitening against a dense eigendecomposition reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from metricmill.llm import sql
from metricmill.llm.queries import whitened_embeddings
from metricmill.llm.whitening.secular import rank_one_update, solve_secular_equation
from metricmill.llm.whitening.spectrum import BLOCK_FACTOR, Spectrum
from metricmill.llm.whitening.transform import (
    FAN_IN,
    WhiteningModel,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    make_embeddings,
    with_conflicting_columns,
)

TERMS = {
    "ordinary": lambda rng: rng.normal(size=12),
    "repeated eigenvalues": lambda rng: np.eye(12)[rng.integers(12, size=2)].sum(
        axis=0
    ),
    "nearly repeated": lambda rng: np.eye(12)[rng.integers(12)]
    + 1e-13 * rng.normal(size=12),
    "low rank": lambda rng: np.repeat(rng.normal(size=3), 4),
    "graded entries": lambda rng: rng.normal(size=12) * 10.0 ** -np.arange(0, 24, 2),
    "wild lengths": lambda rng: rng.normal(size=12) * 10.0 ** rng.integers(-40, 40),
    "some zero": lambda rng: rng.normal(size=12) * rng.integers(2),
}


def dense_whitening(points, n_components):
    """Return whitened points and explained variance ratios using the full covariance matrix."""
    centred = points - points.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / len(points))
    leading = np.argsort(-eigvals)[:n_components]
    return (
        centred @ eigvecs[:, leading] / np.sqrt(eigvals[leading]),
        eigvals[leading] / eigvals.sum(),
    )


def assert_allclose_up_to_sign(actual, expected):
    signs = np.sign(np.sum(actual * expected, axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-8)


@pytest.mark.parametrize("kind", TERMS)
@pytest.mark.parametrize("seed", range(5))
def test_rank_one_updates_match_dense_eigendecomposition(kind, seed):
    rng = np.random.default_rng(seed)
    eigvals = np.zeros(12)
    eigvecs = np.eye(12)
    matrix = np.zeros((12, 12))
    for _ in range(60):
        update = TERMS[kind](rng)
        eigvals, eigvecs = rank_one_update(eigvals, eigvecs, update)
        matrix += np.outer(update, update)
        tolerance = 1e-12 * np.abs(matrix).max()
        np.testing.assert_allclose(
            eigvals, np.linalg.eigvalsh(matrix), rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            eigvecs * eigvals @ eigvecs.T, matrix, rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(12), atol=1e-13)


def test_secular_solver_preserves_gap_precision_near_pole():
    roots, gaps = solve_secular_equation(np.array([1.0, 2.0]), np.array([1e-30, 1.0]))
    assert roots == pytest.approx([1, 3])
    assert gaps[0, 0] == pytest.approx(-0.5e-30, rel=1e-12, abs=0)


def test_block_updates_and_merges_account_for_different_means():
    rng = np.random.default_rng(0)
    sizes = (BLOCK_FACTOR * 16 + 1, 0, 1, 300, 2)
    batches = [rng.normal(1e5 + 7 * i, size=(size, 4)) for i, size in enumerate(sizes)]
    points = np.vstack(batches)
    for split in range(len(batches) + 1):
        spectrum = Spectrum.of(batches[:split], 4).merged(
            Spectrum.of(batches[split:], 4)
        )
        assert spectrum.size == len(points)
        covariance = (
            spectrum.vectors * spectrum.values @ spectrum.vectors.T / spectrum.size
        )
        np.testing.assert_allclose(covariance, np.cov(points.T, ddof=0), rtol=1e-9)


@pytest.mark.parametrize("parts", [1, FAN_IN**2 + 1])
def test_whitening_matches_dense_reference_regardless_of_partitioning(spark, parts):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 30)) @ rng.normal(size=(30, 30)) + 1e6
    points[:100] = points[0]
    df = make_embeddings(spark, enumerate(points.tolist()), parts)
    model = fit_whitening(df, components=3)
    whitened_df = whiten(df, model)
    expected, explained = dense_whitening(points, 3)
    actual = [row.whitened for row in sorted(whitened_df.collect())]
    assert_allclose_up_to_sign(np.array(actual), expected)
    assert model.explained == pytest.approx(explained, rel=1e-9)
    assert identity_error(whitened_df, model) < 1e-9
    assert identity_error(whitened_df.where("vec_id >= 100"), model) > 0.1


def test_whitening_ignores_invalid_vectors_and_preserves_other_columns(spark):
    valid = [
        (1, [0.0, 0.0, 1.0]),
        (1, [0.0, 0.0, 1.0]),
        (None, [4.0, 0.0, 1.0]),
        (3, [4, 0, 1.0]),
    ]
    invalid = list(enumerate([*EDGE_CASE_VECTORS, [], [1.0] * 5000], 10))
    df = with_conflicting_columns(
        make_embeddings(spark, valid + invalid),
        "vector",
        "result",
        "whitened",
        "length",
    )
    model = fit_whitening(df)
    assert (model.size, model.explained) == (4, pytest.approx([1, 0, 0]))
    whitened_df = whiten(df, model)
    assert (
        whitened_df.columns == df.columns and identity_error(whitened_df, model) < 1e-12
    )
    actual = whitened_df.collect()
    assert len(actual) == len(valid + invalid) and {row.result for row in actual} == {
        "mine"
    }
    by_id = {row.vec_id: row.whitened for row in actual}
    assert all(by_id[vec_id] is None for vec_id, _ in invalid)
    assert by_id[1] == [pytest.approx(-1), None, None]
    assert by_id[None] == by_id[3] == [pytest.approx(1), None, None]


def test_equal_variances_yield_identity_covariance(spark):
    corners = [[x, y, z] for x in (0.0, 2.0) for y in (0.0, 2.0) for z in (0.0, 2.0)]
    df = make_embeddings(spark, enumerate(corners))
    model = fit_whitening(df)
    assert model.variances == pytest.approx([1, 1, 1])
    assert identity_error(whiten(df, model), model) < 1e-12


@pytest.mark.parametrize("copies", [1, 7])
def test_identical_vectors_yield_null_components(spark, copies):
    df = make_embeddings(spark, [(1, [0.1, 0.7])] * copies)
    model = fit_whitening(df)
    assert model.explained == [None, None]
    assert [row.whitened for row in whiten(df, model).collect()] == [
        [None, None]
    ] * copies


@pytest.mark.parametrize("vectors", [[], [[]], EDGE_CASE_VECTORS])
def test_model_has_no_components_without_valid_vectors(spark, vectors):
    df = make_embeddings(spark, enumerate(vectors))
    model = fit_whitening(df)
    assert (model.size, model.explained) == (0, [])
    assert [row.whitened for row in whiten(df, model).collect()] == [None] * len(
        vectors
    )


def test_whitened_embeddings_query_matches_sql_and_dense_reference(spark, sample_dir):
    report_df = whitened_embeddings(spark, sample_dir)
    first_component_df = report_df.where("component = 1").select(
        "vec_id", "n", "deviation"
    )
    assert_matches_sql(first_component_df, sql.EMBEDDING_DEVIATIONS, sample_dir)

    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    points = np.floor(1024 * np.array(embeddings["embedding"].to_pylist())) + 100_000
    expected, explained = dense_whitening(points, 8)
    actual = report_df.orderBy("vec_id", "component").toPandas()
    assert_allclose_up_to_sign(actual.whitened.to_numpy().reshape(-1, 8), expected)
    np.testing.assert_allclose(
        actual.explained, np.tile(explained, len(points)), rtol=1e-10
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-10


@pytest.mark.parametrize("far", [8e5, 1e7], ids=["in the sum", "in one square"])
def test_deviation_is_null_on_int64_overflow(spark, output, far):
    rows = [
        (1, [0.0, 0.0]),
        (2, [far, far]),
        (3, [-far, -far]),
        (4, [1e30, 0.0]),
        (5, None),
    ]
    make_embeddings(spark, rows).write.parquet(f"{output}/embeddings.parquet")
    report_df = whitened_embeddings(spark, output)
    assert dict(report_df.select("vec_id", "deviation").collect()) == {
        1: 0,
        2: None,
        3: None,
    }


def test_incremental_fit_from_saved_model_matches_full_fit(spark, output):
    points = (
        np.random.default_rng(5).integers(-40, 40, (90, 12)) * np.arange(1.0, 13)
        + 10**5
    )
    points[60:, 0] += 900
    rows = list(enumerate(points.tolist()))
    fit_whitening(make_embeddings(spark, rows[:60]), components=2).save(spark, output)
    new_batch_df = make_embeddings(spark, [*rows[60:], *[(-1, [1.0])] * 40, (-2, None)])
    model = fit_whitening(
        new_batch_df, components=3, earlier=WhiteningModel.load(spark, output)
    )

    expected, explained = dense_whitening(points, 3)
    actual = (
        (points - model.total / model.size)
        @ model.components
        / np.sqrt(model.variances)
    )
    assert model.size == 90
    assert model.explained == pytest.approx(explained, rel=1e-10)
    assert np.abs(actual) == pytest.approx(np.abs(expected), abs=1e-9)
