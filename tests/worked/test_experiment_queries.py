"""Test experiment queries on two synthetic users per arm, so t-test p-values have a closed form."""

import math
from datetime import date

from metricmill.sources.schemas import EXPERIMENTS, FEED, MESSAGES
from tests.tables import make_event, make_message


def make_user_events(user, group, likes, views, day="2023-03-02", **overrides):
    actions = ["like"] * likes + ["view"] * views
    return [
        make_event(user, day, action, exp_group=group, os="iOS", **overrides)
        for action in actions
    ]


CONTROL_EVENTS = [
    *make_user_events(1, 1, 0, 4, source="ads"),
    *make_user_events(2, 1, 2, 4),
]
BOTH_ARMS_EVENTS = [
    *CONTROL_EVENTS,
    *make_user_events(3, 2, 2, 4),
    *make_user_events(4, 2, 4, 4),
]

# CTRs of 0 and 0.5 versus 0.5 and 1. With two degrees of freedom, p = 1 - |t| / sqrt(t^2 + 2).
T, P = -math.sqrt(2), 1 - math.sqrt(2) / 2
NO_DATA = (0, 0, None, None, None, None)

EXPERIMENT_ROWS = [
    dict(zip(EXPERIMENTS.types, values, strict=True))
    for values in (
        (1, "week", date(2023, 3, 2), date(2023, 3, 8), 1, 2),
        (2, None, date(2023, 3, 8), date(2099, 1, 1), 2, 3),
    )
]
CONTAMINATED_EXPERIMENT_TABLES = {
    FEED: [*BOTH_ARMS_EVENTS, *make_user_events(1, 2, 1, 0, "2023-03-08 23:59:59")],
    EXPERIMENTS: EXPERIMENT_ROWS,
}


def test_experiment_user_ctr(check):
    expected = [
        (1, "control", 1, 1, 0, 4, 0.0),
        (1, "control", 2, 1, 2, 4, 0.5),
        (1, "treatment", 1, 2, 1, 0, None),
        (1, "treatment", 3, 2, 2, 4, 0.5),
        (1, "treatment", 4, 2, 4, 4, 1.0),
        (2, "control", 1, 2, 1, 0, None),
    ]
    check("experiment_user_ctr", CONTAMINATED_EXPERIMENT_TABLES, expected)


def test_experiment_arm_summary(check):
    expected = [
        (1, "control", 2, 2, 2, 8, 0.25, 0.25),
        (1, "treatment", 3, 2, 7, 8, 0.75, 0.875),
        (2, "control", 1, 0, 1, 0, None, None),
        (2, "treatment", 0, 0, 0, 0, None, None),
    ]
    check("experiment_arm_summary", CONTAMINATED_EXPERIMENT_TABLES, expected)


def test_arm_balance_check(check):
    expected = [
        (1, 2, 3, 1, 0.2, math.erfc(math.sqrt(0.1)), True),
        (2, 1, 0, 0, 1.0, math.erfc(math.sqrt(0.5)), True),
    ]
    check("arm_balance_check", CONTAMINATED_EXPERIMENT_TABLES, expected)


def test_experiment_scorecard(check):
    """When one arm has zero variance there is one degree of freedom, so t = 1 gives p = 0.5."""
    feed = [
        *BOTH_ARMS_EVENTS,
        make_event(2, "2023-03-15 23:59:59", None),
        make_event(3, "2023-03-16"),
    ]
    messages = [make_message(1, 2, "2023-03-08")] * 2
    messages += [make_message(1, None, "2023-03-08"), make_message(1, 2, "2023-03-09")]
    stats_by_metric = {
        "likes": (1.0, 3.0, T, P),
        "views": (4.0, 4.0, None, None),
        "ctr": (0.25, 0.75, T, P),
        "messages": (1.0, 0.0, 1.0, 0.5),
        "returned": (0.5, 0.0, 1.0, 0.5),
    }
    expected = [
        (1, metric, 2, 2, *values) for metric, values in stats_by_metric.items()
    ]
    expected += [(2, metric, *NO_DATA) for metric in stats_by_metric]
    check(
        "experiment_scorecard",
        {FEED: feed, MESSAGES: messages, EXPERIMENTS: EXPERIMENT_ROWS},
        expected,
    )


def test_segment_welch_tests(check):
    all_user_segments = [("os", "iOS"), ("gender", None), ("country", None)]
    expected = [
        *(
            (1, 2, *segment, 2, 2, 0.25, 0.75, T, 2.0, P)
            for segment in all_user_segments
        ),
        (1, 2, "source", "ads", 1, 0, 0.0, None, None, None, None),
        (1, 2, "source", None, 1, 2, 0.5, 0.75, None, None, None),
    ]
    check("segment_welch_tests", CONTAMINATED_EXPERIMENT_TABLES, expected)


def test_weekly_arm_pair_tests(check):
    feed = [
        *BOTH_ARMS_EVENTS,
        *make_user_events(5, 0, 1, 1, "2023-03-05"),
        *make_user_events(6, 0, 1, 1, "2023-03-06"),
    ]
    week = date(2023, 2, 27)
    expected = [
        (week, 0, other_group, 1, 2, None, None, None) for other_group in (1, 2)
    ]
    check(
        "weekly_arm_pair_tests",
        {FEED: feed},
        [*expected, (week, 1, 2, 2, 2, T, P, False)],
    )


def test_experiment_cumulative_test(check):
    """Linearized likes are -1 and 1 in control versus 1 and 3 in treatment."""
    feed = [
        *CONTROL_EVENTS,
        *make_user_events(3, 2, 2, 4),
        *make_user_events(4, 2, 4, 4, "2023-03-04"),
    ]
    days = [date(2023, 3, day) for day in range(2, 9)]
    expected = [(1, 2, day, 2, 1, 0.25, 0.5, None, None) for day in days[:2]]
    expected += [(1, 2, day, 2, 2, 0.25, 0.75, T, P) for day in days[2:]]
    expected += [(0, 3, day, *NO_DATA) for day in days]
    check("experiment_cumulative_test", {FEED: feed}, expected)


def test_experiment_before_after(check):
    pre_period = [
        row
        for user in (1, 2, 3, 4)
        for row in make_user_events(user, 1 + user // 3, 1, 4, "2023-03-01")
    ]
    feed = [
        *pre_period,
        *BOTH_ARMS_EVENTS,
        *make_user_events(5, 1, 1, 1),
        *make_user_events(5, 1, 1, 1, "2023-02-22"),
    ]
    expected = [(1, 2, 2, 2, 0.0, 0.5, T, P), (0, 3, *NO_DATA)]
    check("experiment_before_after", {FEED: feed}, expected)


def test_t_test_is_null_when_ctr_deltas_vary_only_by_rounding_error(check):
    feed = []
    for user, (group, likes_before, likes_after) in enumerate(
        [(1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 3, 5)]
    ):
        feed += [
            *make_user_events(user, group, likes_before, 10, "2023-03-01"),
            *make_user_events(user, group, likes_after, 10),
        ]
    expected = [(1, 2, 2, 2, 0.1, 0.2, None, None), (0, 3, *NO_DATA)]
    check("experiment_before_after", {FEED: feed}, expected)


def test_t_test_is_null_when_linearized_likes_vary_only_by_rounding_error(check):
    feed = [
        *make_user_events(1, 1, 7, 10),
        *make_user_events(2, 1, 63, 90),
        *make_user_events(3, 2, 8, 10),
        *make_user_events(4, 2, 64, 90),
    ]
    expected = [
        (1, 2, date(2023, 3, day), 2, 2, 0.7, 0.72, None, None) for day in range(2, 9)
    ]
    check(
        "experiment_cumulative_test", {FEED: feed}, expected, where="control_group = 1"
    )
