"""Test rollout decisions on two synthetic users per arm, so t-test p-values have a closed form."""

import math
from datetime import date

from metricmill.plans.experiments.rollout import run_rollout_review
from metricmill.sources.schemas import EXPERIMENTS, FEED
from tests.compare import assert_same_rows, collect_rows, read_stored_rows
from tests.tables import make_event, make_experiment, frame


def arm(group, day, min_likes, views=20):
    """Build events for two users, the second with two more likes than the first."""
    return [
        make_event(user, day, action, exp_group=group)
        for user in (0, 1)
        for action in ["like"] * (min_likes + 2 * user) + ["view"] * views
    ]


def p_value(likes_diff):
    """Return the two-sided p-value for a difference in mean likes.

    Each arm has a variance of 2, so t^2 = likes_diff^2 / 2, with two degrees of freedom.
    """
    return 1 - likes_diff / math.sqrt(likes_diff**2 + 4)


def test_all_decision_types_are_returned_and_stored_with_statistics(spark, output):
    week_before = "2023-02-23 00:00"
    last_day = "2023-03-08 23:59:59"
    arms = [
        *(arm(group, week_before, 0) for group in (1, 2, 3, 5)),
        arm(4, week_before, 16),
        arm(1, "2023-02-22 23:59:59", 9),
        arm(1, last_day, 0),
        arm(2, last_day, 16),
        arm(3, last_day, 1),
        arm(4, last_day, 16),
        arm(5, last_day, 16, views=0),
        arm(2, "2023-03-09 00:00", 0),
    ]
    pairs = [(1, 2), (2, 1), (1, 3), (1, 4), (1, 5), (8, 9)]
    registry = [
        *(
            make_experiment(n, "2023-03-02", "2023-03-08", *pair)
            for n, pair in enumerate(pairs)
        ),
        make_experiment(6, "2023-03-02", "2023-03-09", 1, 2),
    ]
    expected = [
        (0, 0.05, 0.85, 1.0, p_value(16), "roll_out"),
        (1, 0.85, 0.05, 1.0, p_value(16), "keep_control"),
        (2, 0.05, 0.1, 1.0, p_value(1), "inconclusive"),
        (3, 0.05, 0.85, p_value(16), p_value(16), "arms_differed"),
        (4, 0.05, None, 1.0, None, "no_data"),
        (5, None, None, None, None, "no_data"),
        (6, 0.05, 0.85, 1.0, p_value(16), "unfinished"),
    ]
    feed = frame(spark, FEED, [row for rows in arms for row in rows])
    result = run_rollout_review(
        feed, frame(spark, EXPERIMENTS, registry), date(2023, 3, 9), output
    )
    assert_same_rows(
        collect_rows(result), [dict(zip(result.columns, row)) for row in expected]
    )

    stored = {
        row["experiment_id"]: row
        for row in read_stored_rows(output, "rollout_decisions")
    }
    assert [stored[row[0]]["decision"] for row in expected] == [
        row[-1] for row in expected
    ]
    assert (stored[0]["n_control"], stored[0]["split_n_treatment"]) == (2, 2)
    assert math.isclose(stored[0]["effect_t"], -16 / math.sqrt(2))
