"""Tests for audience metrics on small, hand-calculated cases."""

from datetime import date, timedelta

from metricmill import Period
from metricmill.plans.audience import lifecycle
from metricmill.plans.audience.active_users import trailing_active_users
from metricmill.plans.audience.activity import app_activity
from metricmill.plans.audience.contacts import contact_groups
from metricmill.plans.audience.segments import rank_segments_by_user_drop
from metricmill.sources.schemas import FEED, MESSAGES
from tests.tables import make_event, frame, logs, make_message

MONDAY = date(2023, 1, 2)


def nth_day(offset):
    return MONDAY + timedelta(offset)


def make_visits(user_id, *day_offsets, **overrides):
    return [
        make_event(user_id, str(nth_day(offset)), **overrides) for offset in day_offsets
    ]


def test_inactive_user_is_counted_as_gone_then_new_on_return(spark):
    feed_df = frame(spark, FEED, make_visits(1, 6, 7, 8, 21))
    assert sorted(
        lifecycle.weekly_lifecycle_counts(
            feed_df, Period(nth_day(7), nth_day(60))
        ).collect()
    ) == [
        (nth_day(7), "retained", 1),
        (nth_day(14), "gone", -1),
        (nth_day(21), "new", 1),
        (nth_day(28), "gone", -1),
    ]
    summary = lifecycle.summarize_active_weeks(feed_df).first()
    assert summary == (1, "2023-01-02,2023-01-09,2023-01-23", 3, 1, 1, 2)


def test_acquisition_source_comes_from_first_event(spark):
    rows = [
        *make_visits(1, 0, source=None),
        *make_visits(1, 0, 30, source="ads"),
        *make_visits(2, 0, source=None),
        *make_visits(2, 1, source="ads"),
        *make_visits(3, 1, 30, source="ads"),
    ]
    cohorts_df = lifecycle.acquisition_retention(frame(spark, FEED, rows))
    assert sorted(cohorts_df.collect()) == [
        (nth_day(0), 1, 1, 1.0, True),
        (nth_day(1), 1, 0, 0.0, False),
    ]


def test_trailing_windows_span_7_and_30_days(spark):
    events = logs(
        spark, make_visits(1, 6, 7, 29, 30), [make_message(2, 3, str(nth_day(0)))]
    )
    active_users_df = trailing_active_users(app_activity(*events)).select(
        "date", "wau", "mau"
    )
    assert sorted(active_users_df.collect()) == [
        (nth_day(0), 1, 1),
        (nth_day(6), 2, 2),
        (nth_day(7), 1, 2),
        (nth_day(29), 1, 2),
        (nth_day(30), 1, 1),
    ]


def test_equal_user_drops_tie_despite_different_quotients(spark):
    week = range(7)
    rows = [
        *make_visits(1, *week, os="gone"),
        *make_visits(2, 0, os="small"),
        *make_visits(3, 0, os="large"),
        *make_visits(4, *week, 7, os="large"),
        *make_visits(5, 7, os="growing"),
    ]
    ranks_df = rank_segments_by_user_drop(
        frame(spark, FEED, rows), nth_day(7), ["os"]
    ).select("os", "loss_rank")
    assert dict(ranks_df.collect()) == {"gone": 1, "small": 2, "large": 2, "growing": 4}


def test_contact_groups_require_reciprocal_messages(spark):
    pairs = [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 2),
        (3, 2),
        (4, 3),
        (5, 5),
        (5, 0),
        (0, 5),
        (5, None),
    ]
    messages_df = frame(
        spark, MESSAGES, (make_message(*pair, str(MONDAY)) for pair in pairs)
    )
    assert sorted(contact_groups(messages_df).collect()) == [
        (0, 0, 0, 1),
        (1, 1, 1, 3),
        (2, 2, 1, 3),
        (3, 1, 1, 3),
        (4, 0, 4, 1),
        (5, 0, 5, 1),
    ]
