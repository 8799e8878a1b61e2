"""Test sessionization and the adoption funnel on a few synthetic users."""

from datetime import date

import pytest

from metricmill.sources.schemas import FEED, MESSAGES
from tests.tables import make_event, make_message, moment


def test_app_sessions(check):
    feed = [
        *[make_event(1, "2023-03-01 23:45")] * 2,
        make_event(1, "2023-03-02 00:45", "like"),
        make_event(1, "2023-03-02 01:15:00.000001", "View"),
        make_event(2, "2023-03-02 00:00", None),
    ]
    messages = [
        make_message(1, 9, "2023-03-02 00:15"),
        make_message(2, None, "2023-03-02 00:00"),
        make_message(3, 1, "2023-03-02 01:00"),
    ]
    after_timeout = moment("2023-03-02 01:15:00.000001")
    expected = [
        (1, 1, moment("2023-03-01 23:45"), moment("2023-03-02 00:45"), 3, 1, 2, 1),
        (1, 2, after_timeout, after_timeout, 1, 0, 0, 0),
        (2, 1, moment("2023-03-02 00:00"), moment("2023-03-02 00:00"), 1, 1, 0, 0),
        (3, 1, moment("2023-03-02 01:00"), moment("2023-03-02 01:00"), 0, 1, 0, 0),
    ]
    check("app_sessions", {FEED: feed, MESSAGES: messages}, expected)


@pytest.mark.parametrize("large", [False, True])
def test_service_adoption_funnel(check, request, large):
    if large:
        request.getfixturevalue("as_if_large")

    def make_ts(second):
        return f"2023-03-05 23:59:{second:02}"

    feed = [
        *(make_event(user, make_ts(10)) for user in (1, 2, 3, 4)),
        make_event(1, make_ts(10), "like"),
        *(make_event(2, make_ts(second), "like") for second in (5, *range(14, 60))),
        make_event(3, make_ts(9), "like"),
        make_event(5, "2023-03-06 00:00"),
        make_event(6, make_ts(10), "like"),
    ]
    messages = [
        # User 1 completes all four funnel steps in the same second.
        make_message(1, 7, make_ts(10)),
        make_message(7, 1, make_ts(10)),
        # User 2 messages user 7 before the like step. User 8's first message is not a reply.
        make_message(2, 7, make_ts(12)),
        make_message(2, 2, make_ts(15)),
        make_message(2, 0, make_ts(16)),
        make_message(2, 9, make_ts(20)),
        make_message(7, 2, make_ts(21)),
        make_message(8, 2, make_ts(22)),
        make_message(2, 8, make_ts(23)),
        make_message(8, 2, make_ts(41)),
    ]
    first_week = date(2023, 2, 27)
    second_week = date(2023, 3, 6)
    expected = [
        (first_week, 1, 4, 1.0, 0.0),
        (first_week, 2, 2, 0.5, 2.0),
        (first_week, 3, 2, 0.5, 5.0),
        (first_week, 4, 2, 0.5, 15.5),
        (second_week, 1, 1, 1.0, 0.0),
        *((second_week, step, 0, 0.0, None) for step in (2, 3, 4)),
    ]
    check("service_adoption_funnel", {FEED: feed, MESSAGES: messages}, expected)
