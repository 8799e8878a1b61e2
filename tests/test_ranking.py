"""Test ranks, quantiles and significance tests on groups that span many partitions."""

import random

import numpy as np
import pytest
from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricmill.operators import ranking, shapes
from metricmill.operators.reshape import create_literal_df
from metricmill.operators.shapes import density_curve, histogram
from metricmill.operators.significance import (
    mann_whitney_test,
    student_test,
    welch_test,
)
from tests import brute_force
from tests.tables import NOT_FINITE

pytestmark = pytest.mark.usefixtures("as_if_large")

tied_samples = st.lists(
    st.integers(-6, 6).map(lambda n: n / 4), min_size=2, max_size=40
)


def make_observations_df(spark, **samples_by_test):
    rows = [
        (name, arm, value)
        for name, samples in samples_by_test.items()
        for arm, sample in zip(("control", "treatment"), samples)
        for value in sample
    ]
    return create_literal_df(
        spark, rows, "test string, arm string, x double"
    ).repartition(5)


def collect_by_test(result):
    return {row["test"]: row for row in result.collect()}


def test_row_numbers_span_partitions_and_include_null_group(spark):
    rows = [(None if n % 3 else "few", n) for n in range(500)]
    df = create_literal_df(spark, rows, "g string, n int").repartition(4)
    expected = {
        (group, n, rank)
        for group in (None, "few")
        for rank, n in enumerate(
            sorted((n for g, n in rows if g == group), reverse=True), 1
        )
    }
    assert (
        set(map(tuple, ranking.with_row_number(df, ["g"], [F.desc("n")]).collect()))
        == expected
    )
    top_rows = set(map(tuple, ranking.top_k(df, ["g"], [F.desc("n")], 7).collect()))
    assert top_rows == {row for row in expected if row[2] <= 7}


def test_exact_and_interpolated_quantiles_match_reference(spark):
    values = random.Random(1).choices(range(60), k=100)
    ranked = ranking.rank_distinct_values(
        make_observations_df(spark, a=[[*values, None]]), ["test"], "x"
    )
    levels = [0, 0.25, 0.29, 0.9, 1]
    exact = ranked.agg(
        *(ranking.exact_quantile("x", level) for level in levels)
    ).first()
    interpolated = ranked.agg(
        *(ranking.interpolated_quantile("x", level) for level in levels)
    ).first()
    assert list(exact) == [sorted(values)[position] for position in (0, 25, 29, 90, 99)]
    assert list(interpolated) == pytest.approx(np.quantile(values, levels))


def test_welch_student_and_mann_whitney_match_known_values(spark):
    df = make_observations_df(spark, a=([1, 2, 3, 4], [2, 4, 6, 8, 10]))
    columns = ("t_stat", "df", "p_value")
    welch = welch_test(df, "x").select(*columns).first()
    student = student_test(df, "x").select(*columns).first()
    mann_whitney = mann_whitney_test(df, "x").select("u_stat", "z", "p_value").first()
    assert tuple(welch) == pytest.approx((-2.251436, 5.520788, 0.069134), abs=1e-6)
    assert tuple(student) == pytest.approx((-2.057807, 7, 0.078619), abs=1e-6)
    assert tuple(mann_whitney) == pytest.approx((3, 1.605605, 0.108361), abs=1e-6)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(a=tied_samples, b=tied_samples)
def test_welch_and_mann_whitney_match_brute_force(spark, a, b):
    assume(len(set(a)) > 1)
    df = make_observations_df(spark, forward=(a, b), backward=(b, a))
    welch, mann_whitney = (
        collect_by_test(test_fn(df, "x", ["test"]))
        for test_fn in (welch_test, mann_whitney_test)
    )
    actual = welch["forward"]["t_stat"], welch["forward"]["p_value"]
    assert actual == pytest.approx(brute_force.welch(a, b))
    actual = mann_whitney["forward"]["u_stat"], mann_whitney["forward"]["p_value"]
    assert actual == pytest.approx(brute_force.mann_whitney(a, b))
    assert mann_whitney["forward"]["u_stat"] + mann_whitney["backward"][
        "u_stat"
    ] == len(a) * len(b)


def test_undefined_p_values_are_null(spark):
    df = make_observations_df(
        spark,
        constants=([0.1] * 37, [1 / 3] * 53),
        one_constant=([0.1] * 37, [1, 2]),
        single=([1], [1, 2, 3]),
        empty=([None], [1, 2]),
        tied=([5, 5], [5, 5, 5]),
    )

    def get_defined_cases(test_fn):
        return {
            row["test"]
            for row in test_fn(df, "x", ["test"]).dropna(subset="p_value").collect()
        }

    assert (
        get_defined_cases(welch_test)
        == get_defined_cases(student_test)
        == {"one_constant"}
    )
    assert get_defined_cases(mann_whitney_test) == {
        "constants",
        "one_constant",
        "single",
    }


def test_histograms_share_bins_and_last_bin_includes_upper_edge(spark):
    a, b = np.random.default_rng(2).normal([[0], [3]], 1, (2, 200)).tolist()
    df = make_observations_df(spark, wide=([*a, *NOT_FINITE], b), flat=([7, 7], [7]))
    bins = (
        histogram(df, "x", ["test"], ["arm"], bins=12)
        .orderBy("test", "arm", "bin")
        .collect()
    )
    edges = np.histogram_bin_edges(a + b, 12)
    expected = [2, 1, *np.histogram(a, edges)[0], *np.histogram(b, edges)[0]]
    assert [row["count"] for row in bins] == expected
    assert [row["bin_low"] for row in bins[-12:]] == pytest.approx(edges[:-1])


def test_density_is_the_mean_of_gaussian_kernels(spark):
    values = np.array([0, 0, 1, 2, 2, 2, 9.5])
    df = make_observations_df(spark, spread=[values.tolist()], flat=[[4, 4]])
    curve = density_curve(df, "x", ["test"], points=5).orderBy("point").collect()
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(
        -0.5 * ((np.linspace(0, 9.5, 5)[:, None] - values) / bandwidth) ** 2
    )
    expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    assert [row["density"] for row in curve] == pytest.approx(expected)


def test_histogram_counts_extreme_outlier_without_emitting_empty_bins(spark):
    values = [-2e9, *(n / 1000 for n in range(1000))]
    df = create_literal_df(
        spark, ((1, value) for value in values), "chart int, x double"
    )
    bins = histogram(df, "x", ["chart"], empty_bins=False).orderBy("bin").collect()
    assert (bins[0]["bin"], bins[0]["count"]) == (0, 1) and bins[-1]["bin"] > 2**31
    assert sum(row["count"] for row in bins) == len(values) and len(bins) < 20


def test_histogram_includes_empty_bins_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(shapes, "BINS_PER_BLOCK", 4)
    df = create_literal_df(spark, [(1, 0.0), (1, 1.0)], "chart int, x double")
    bins = (
        histogram(df, "x", ["chart"], bins=9)
        .orderBy("bin")
        .select("bin", "count")
        .collect()
    )
    assert bins == [(n, int(n in (0, 8))) for n in range(9)]
