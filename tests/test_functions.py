"""Tests for column expressions."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill.functions import distributions, numeric, text, times
from metricmill.functions.hashing import hash_bucket
from metricmill.operators.reshape import create_literal_df
from tests.brute_force import bucket_of
from tests.tables import NOT_FINITE, at


@pytest.fixture
def evaluate(spark):
    """Provide a function that evaluates an expression for the given values of column ``x``."""

    def evaluate_expression(expression, values, data_type="double"):
        df = create_literal_df(spark, ([value] for value in values), f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.mark.parametrize("places", [2, 3, 4])
def test_round_half_even_matches_numpy(evaluate, places):
    values = [0.125, 1.015, 2.675, *(np.arange(-2000, 2000) / 8000).tolist()]
    rounded = evaluate(numeric.round_half_even(F.col("x"), places), values)
    assert rounded == np.round(values, places).tolist()


def test_formatted_change_pct_avoids_negative_zero(evaluate):
    change = text.format_or_na("%.2f", numeric.change_pct(F.lit(100_000), "x"))
    assert evaluate(change, [100_001, 125_000, 0, None]) == [
        "0.00",
        "-20.00",
        "n/a",
        "n/a",
    ]


def test_non_finite_values_become_null(evaluate):
    assert evaluate(numeric.finite("x"), [*NOT_FINITE, -1]) == [None] * 4 + [-1]
    assert evaluate(numeric.positive_or_null("x"), [*NOT_FINITE, 0, 2]) == [
        None
    ] * 5 + [2]


@pytest.mark.parametrize("buckets", [1, 50, 64, 997])
def test_hash_bucket_matches_standard_xxh64(evaluate, buckets):
    ids = [-(2**63), 2**63 - 1, *range(-200, 200)]
    actual = evaluate(hash_bucket("x", buckets), ids, "bigint")
    assert actual == [bucket_of(i, buckets) for i in ids]


def test_t_p_values_match_closed_forms(evaluate):
    t_stats = [0.0, 1e-8, -0.5, 1.0, 3.0, -1e6]
    p_dof1, p_dof2 = (
        evaluate(distributions.t_two_sided_p(F.col("x"), F.lit(dof)), t_stats)
        for dof in (1, 2)
    )
    roots = [math.sqrt(2 + t * t) for t in t_stats]
    assert p_dof1 == pytest.approx(
        [2 * math.atan2(1, abs(t)) / math.pi for t in t_stats], rel=1e-12, abs=0
    )
    expected = [2 / (root * (root + abs(t))) for t, root in zip(t_stats, roots)]
    assert p_dof2 == pytest.approx(expected, rel=1e-12, abs=0)


def test_t_p_values_converge_to_normal_for_large_samples(evaluate):
    t_stats = [1e-5, 0.3, 1.96, 6.0]
    actual = evaluate(
        distributions.t_two_sided_p(F.col("x"), F.lit(1e9)), [*t_stats, None]
    )
    assert actual.pop() is None
    assert actual == pytest.approx(
        [math.erfc(t / math.sqrt(2)) for t in t_stats], rel=1e-5, abs=0
    )


def test_normal_p_values_are_accurate_in_extreme_tails(evaluate):
    actual = evaluate(
        distributions.normal_two_sided_p(F.col("x")), [-0.2, 1.0, 36.0, None]
    )
    expected = [1.0, math.erfc(1 / math.sqrt(2)), math.erfc(36 / math.sqrt(2))]
    assert actual.pop() is None
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)


def test_time_truncation_uses_utc_before_and_after_epoch(evaluate):
    timestamps = [
        at("2023-04-09 23:59:59.999999"),
        at("2023-04-10"),
        at("1969-12-31 23:59:59.5"),
    ]
    quarter_hours = evaluate(
        times.minute_label(times.quarter_start("x")), timestamps, "timestamp"
    )
    assert quarter_hours == ["2023-04-09 23:45", "2023-04-10 00:00", "1969-12-31 23:45"]
    week_starts = evaluate(times.week_start("x"), timestamps, "timestamp")
    assert week_starts == [date(2023, 4, 3), date(2023, 4, 10), date(1969, 12, 29)]


def test_words_tokenizes_unicode_text(evaluate):
    tokens = evaluate(text.words("x"), ["Ёлка, a NAÏVE\nx_1!", None], "string")
    assert tokens == [["ёлка", "naïve", "x_1"], []]
