"""Test alert replays on short synthetic time series."""

from datetime import timedelta

from metricmill.sources.schemas import FEED, MESSAGES
from tests.tables import at, make_event, make_message, moment

# The fifth value is checked against quartiles 3.5 and 6.5, and the sixth against 5.5 and 11.25.
MESSAGE_COUNTS = {
    "12:00": 2,
    "12:15": 4,
    "13:00": 6,
    "13:15": 8,
    "13:30": 21,
    "14:00": 1000,
}
MESSAGE_SPIKE_TABLES = {
    FEED: [],
    MESSAGES: [
        make_message(1, 2, f"2023-03-01 {hhmm}")
        for hhmm, count in MESSAGE_COUNTS.items()
        for _ in range(count)
    ],
}


def test_alert_history_replay(check):
    bounds = (-11.5 - 23.25) / 2, (21.5 + 40) / 2
    caption = "num_messages 2023-03-01 14:00 1,000.00"
    alert = (
        "num_messages",
        moment("2023-03-01 14:00"),
        1000,
        *bounds,
        100 - 1e5 / 21,
        caption,
    )
    check("alert_history_replay", MESSAGE_SPIKE_TABLES, [alert])


def test_alert_threshold_sweep(check):
    iqr_multipliers = (2, 3, 5)
    metrics = ("num_messages", "num_users")
    expected = [
        ("num_messages", a, 4, 2, alerts)
        for a, alerts in zip(iqr_multipliers, (2, 2, 1))
    ]
    expected += [("num_users", a, 4, 2, 0) for a in iqr_multipliers]
    expected += [
        (metric, a, n, 0, 0)
        for metric in metrics
        for a in iqr_multipliers
        for n in (8, 16)
    ]
    check("alert_threshold_sweep", MESSAGE_SPIKE_TABLES, expected)


def test_segment_alert_replay(check):
    """A step change alerts twice: the second window's bound averages 1.5 and two flat bounds."""
    evening_views = [
        make_event(1, at("2023-03-01 22:00") + timedelta(minutes=15 * n))
        for n in range(8)
    ]
    single_view = make_event(2, "2023-03-01 12:00", country="A", os="iOS")
    single_like = make_event(3, "2023-03-01 12:00", "like", country="B")
    first_alerts = [
        ("A", "iOS", 1, 0, moment("2023-03-01 12:00")),
        (None, None, 2, 0, moment("2023-03-01 22:00")),
        (None, None, 0, 2, moment("2023-03-02 00:00")),
    ]
    expected = [(*row[:2], row[-1].date(), *row[2:]) for row in first_alerts]
    check(
        "segment_alert_replay",
        {FEED: [*evening_views, single_view, single_like]},
        expected,
    )
