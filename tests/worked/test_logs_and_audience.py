"""Test log, mart and audience queries on small synthetic tables."""

from datetime import date

from metricmill.plans.audience.active_users import get_first_visits, intraday_metrics
from metricmill.sources.schemas import FEED, MESSAGES
from tests.tables import at, make_event, frame, make_message, moment

FEB_28, MAR_1, MAR_2, MAR_7 = date(2023, 2, 28), *(
    date(2023, 3, day) for day in (1, 2, 7)
)

IOS_USER_ATTRS = {"gender": 0, "age": 20, "os": "iOS", "country": "A"}
ANDROID_USER_ATTRS = {"os": "Android", "source": "organic"}
LOG_TABLES = {
    FEED: [
        make_event(1, "2023-02-28 23:59:59", source="ads", **IOS_USER_ATTRS),
        make_event(1, "2023-03-01", "like", source="ads", **IOS_USER_ATTRS),
        make_event(
            1,
            "2023-03-01",
            "like",
            source="ads",
            loaded_at=at("2023-03-02 11:00"),
            **IOS_USER_ATTRS,
        ),
        make_event(
            2,
            "2023-03-01 00:14:59",
            loaded_at=at("2023-03-01 00:15"),
            **ANDROID_USER_ATTRS,
        ),
        make_event(
            2, "2023-03-01 00:14:59", "View", os="IOS", loaded_at=at("2023-03-02 23:00")
        ),
        make_event(
            1,
            "2023-03-07 10:00",
            source="organic",
            loaded_at=at("2023-03-07 09:59"),
            **IOS_USER_ATTRS,
        ),
        make_event(
            1,
            "2023-03-07 10:00",
            source="organic",
            loaded_at=at("2023-03-07 09:59"),
            **IOS_USER_ATTRS,
        ),
    ],
    MESSAGES: [
        make_message(1, 3, "2023-03-01 00:05", os="iOS", source="ads"),
        make_message(3, 1, "2023-03-01 00:20"),
        make_message(3, None, "2023-03-01 00:20"),
        make_message(3, 0, "2023-03-01 01:00"),
        make_message(4, 2, "2023-03-01 01:00"),
    ],
}

COHORT_TABLES = {
    FEED: [
        *(make_event(1, f"2023-03-0{day}", source="ads") for day in (1, 2, 4)),
        *(
            make_event(2, "2023-03-01", source=source)
            for source in (None, "organic", "ads")
        ),
        *[make_event(2, "2023-03-04", None)] * 2,
        make_event(3, "2023-03-01", source="organic"),
        make_event(4, "2023-03-02", source="ads"),
        make_event(5, "2023-03-02"),
        make_event(5, "2023-03-02 08:00", source="ads"),
    ]
}


def test_active_users_by_period(check):
    expected = [
        ("day", FEB_28, 1, 1, 0, 0.0),
        ("day", MAR_1, 2, 1, 2, 2.0),
        ("day", MAR_7, 1, 2, 0, 0.0),
        ("week", date(2023, 2, 27), 2, 2, 2, 1.0),
        ("week", date(2023, 3, 6), 1, 2, 0, 0.0),
        ("month", date(2023, 2, 1), 1, 1, 0, 0.0),
        ("month", MAR_1, 2, 3, 2, 2 / 3),
    ]
    check("active_users_by_period", LOG_TABLES, expected)


def test_app_activity_log(check):
    expected = [
        ("feed", 1, FEB_28, "view", "iOS", "ads", 1),
        *[("feed", 1, MAR_1, "like", "iOS", "ads", 4)] * 2,
        ("feed", 2, MAR_1, "view", "Android", "organic", 4),
        ("feed", 2, MAR_1, "View", "IOS", None, 4),
        *[("feed", 1, MAR_7, "view", "iOS", "organic", 1)] * 2,
        ("message", 1, MAR_1, "message", "iOS", "ads", 4),
        ("message", 3, MAR_1, "message", None, None, 4),
        *[("message", 3, MAR_1, "n", None, None, 4)] * 2,
        ("message", 4, MAR_1, "message", None, None, 4),
    ]
    check("app_activity_log", LOG_TABLES, expected)


def test_top_active_users(check):
    feed = [make_event(user, "2023-03-01", None) for user in (7, 7, 6, 5, 4, 3, 2, 1)]
    expected = [
        ("feed", MAR_1, 1, 7, 2, 0.25),
        *(("feed", MAR_1, user + 1, user, 1, 0.125) for user in (1, 2, 3, 4)),
        ("message", MAR_1, 1, 3, 3, 0.6),
        ("message", MAR_1, 2, 1, 1, 0.2),
        ("message", MAR_1, 3, 4, 1, 0.2),
    ]
    check("top_active_users", LOG_TABLES | {FEED: feed}, expected)


def test_audience_breakdown(check):
    expected = [
        *(
            (dimension, str(value), 1, 0.5, 3, 2)
            for dimension, value in IOS_USER_ATTRS.items()
        ),
        *(
            (dimension, None, 1, 0.5, 1, 0)
            for dimension in ("gender", "age", "country")
        ),
        ("os", "Android", 1, 0.5, 1, 0),
        ("os", "IOS", 1, 0.5, 0, 0),
        ("source", "ads", 1, 0.5, 1, 2),
        ("source", "organic", 2, 1.0, 3, 0),
        ("source", None, 1, 0.5, 0, 0),
    ]
    check("audience_breakdown", LOG_TABLES, expected)


def test_service_overlap(check):
    expected = [
        ("both", "all", "all", 1, 5, 1),
        ("both", "os", "iOS", 1, 5, 1),
        ("both", "source", "ads", 1, 3, 1),
        ("both", "source", "organic", 1, 2, 0),
        ("feed_only", "all", "all", 1, 2, 0),
        ("feed_only", "os", "Android", 1, 1, 0),
        ("feed_only", "os", "IOS", 1, 1, 0),
        ("feed_only", "source", "organic", 1, 1, 0),
        ("feed_only", "source", None, 1, 1, 0),
        ("messenger_only", "all", "all", 2, 0, 4),
        ("messenger_only", "os", None, 2, 0, 4),
        ("messenger_only", "source", None, 2, 0, 4),
    ]
    check("service_overlap", LOG_TABLES, expected)


def test_new_users_daily(check):
    expected = [
        (MAR_1, "ads", 2, 2),
        (MAR_1, "organic", 1, 1),
        (MAR_2, "ads", 1, 3),
        (MAR_2, None, 1, 1),
    ]
    check("new_users_daily", COHORT_TABLES, expected)


def test_cohort_retention(check):
    expected = [
        (MAR_1, 0, 3, 3, 1.0),
        (MAR_1, 1, 3, 1, 1 / 3),
        (MAR_1, 3, 3, 2, 2 / 3),
        (MAR_2, 0, 2, 2, 1.0),
    ]
    check("cohort_retention", COHORT_TABLES, expected)


def test_cohort_retention_by_source(check):
    expected = [
        (MAR_1, "ads", 0, 2, 2, 1.0),
        (MAR_1, "ads", 1, 2, 1, 0.5),
        (MAR_1, "ads", 3, 2, 2, 1.0),
        (MAR_1, "organic", 0, 1, 1, 1.0),
        (MAR_2, "ads", 0, 1, 1, 1.0),
        (MAR_2, None, 0, 1, 1, 1.0),
    ]
    check("cohort_retention_by_source", COHORT_TABLES, expected)


def test_intraday_comparison(check):
    feed = [
        make_event(1, "2023-04-03 19:00", os="iOS", source="ads"),
        make_event(1, "2023-04-10 19:14:59", os="iOS", source="ads"),
        make_event(1, "2023-04-10 19:14:59", "like", os="IOS"),
        make_event(2, "2023-04-10 19:00", **ANDROID_USER_ATTRS),
        make_event(3, "2023-04-10 19:15"),
        make_event(4, "2023-04-09 19:05", "like"),
    ]
    last_closed_window = {
        "users": (2, 1, 1),
        "views": (2, 0, 1),
        "likes": (1, 1, 0),
        "ctr": (0.5, None, 0),
        "new_users": (1, 1, 1),
        "ios_users": (1, 0, 1),
        "android_users": (1, 0, 0),
        "ads_users": (1, 0, 1),
        "organic_users": (1, 0, 0),
    }
    expected = [
        ("19:00", metric, *values) for metric, values in last_closed_window.items()
    ]
    expected += [
        (
            f"{minute // 60:02}:{minute % 60:02}",
            metric,
            *[None if metric == "ctr" else 0] * 3,
        )
        for minute in range(0, 19 * 60, 15)
        for metric in last_closed_window
    ]
    check("intraday_comparison", {FEED: feed}, expected)


def test_new_users_are_identified_from_stored_first_visits(spark):
    first_visits = get_first_visits(frame(spark, FEED, [make_event(1, "2023-01-01")]))
    today_events = frame(
        spark, FEED, [make_event(1, "2023-04-10"), make_event(2, "2023-04-10")]
    )
    metrics = intraday_metrics(today_events, at("2023-04-10 00:20"), first_visits)
    actual = dict(metrics.select("metric", "today").collect())
    assert (actual["users"], actual["new_users"]) == (2, 1)


def test_monitoring_metrics_15m(check):
    null_feed_metrics = (None,) * 4
    expected = [
        ("2023-02-28 23:45", 1, 1, 0, 0.0, None, None),
        ("2023-03-01 00:00", 2, 1, 2, 2.0, 1, 1),
        ("2023-03-01 00:15", *null_feed_metrics, 1, 1),
        ("2023-03-01 01:00", *null_feed_metrics, 2, 2),
        ("2023-03-07 10:00", 1, 2, 0, 0.0, None, None),
    ]
    rows = [
        (moment(ts), moment(ts).date(), ts[-5:], *values) for ts, *values in expected
    ]
    check("monitoring_metrics_15m", LOG_TABLES, rows)


def test_outage_intervals(check):
    expected = [
        (
            "feed",
            moment("2023-03-01 00:15"),
            moment("2023-03-07 10:00"),
            6 * 96 + 39,
            4,
            False,
        ),
        ("message", moment("2023-03-01 00:30"), moment("2023-03-01 01:00"), 2, 2, True),
    ]
    check("outage_intervals", LOG_TABLES, expected)


def test_log_column_profile(check):
    feed = [
        (7, 2),
        (7, 4),
        (7, 3),
        (0, 0),
        (5, 1),
        (5, 1),
        (7, 3),
        (6, 2),
        (5, 1),
        (7, 6),
    ]
    messages = [(5, 3), (4, 4), (5, 3), (0, 0), (0, 0), (1, 1), (1, 1), (5, 3)]
    expected = [
        ("feed", *column, 7, *counts)
        for column, counts in zip(FEED.types.items(), feed)
    ]
    expected += [
        ("message", *column, 5, *counts)
        for column, counts in zip(MESSAGES.types.items(), messages)
    ]
    check("log_column_profile", LOG_TABLES, expected)


def test_feed_distinct_events(check):
    ios_attrs = (None, 0, 20, "iOS")
    null_attrs = (None,) * 3
    expected = [
        (1, "02-28 23:59:59", "view", *ios_attrs, "ads", "A", 1, "02-28 23:59:59"),
        (1, "03-01 00:00:00", "like", *ios_attrs, "ads", "A", 2, "03-01 00:00"),
        (
            2,
            "03-01 00:14:59",
            "view",
            *null_attrs,
            "Android",
            "organic",
            None,
            1,
            "03-01 00:15",
        ),
        (2, "03-01 00:14:59", "View", *null_attrs, "IOS", None, None, 1, "03-02 23:00"),
        (1, "03-07 10:00:00", "view", *ios_attrs, "organic", "A", 2, "03-07 09:59"),
    ]
    rows = [
        (user, moment(f"2023-{event_time}"), *rest, moment(f"2023-{loaded_at}"))
        for user, event_time, *rest, loaded_at in expected
    ]
    check("feed_distinct_events", LOG_TABLES, rows)


def test_late_arrival_audit(check):
    expected = [
        ("feed", FEB_28, 1, 0, 0, 0, 0, 0),
        ("feed", MAR_1, 4, 3, 2, 1, 0, 47 * 3600 - 899),
        ("feed", MAR_7, 2, 0, 0, 0, 2, -60),
        ("message", MAR_1, 5, 0, 0, 0, 0, 0),
    ]
    check("late_arrival_audit", LOG_TABLES, expected)


def test_mart_message_coverage(check):
    check("mart_message_coverage", LOG_TABLES, [(MAR_1, 2, 1, 2, 4, 3, 2, 0.75)])


def test_feed_user_day(check):
    expected = [
        (FEB_28, 1, 0, 20, "iOS", 1, 0),
        (MAR_1, 1, 0, 20, "iOS", 0, 2),
        (MAR_1, 2, None, None, "Android", 1, 0),
        (MAR_1, 2, None, None, "IOS", 0, 0),
        (MAR_7, 1, 0, 20, "iOS", 2, 0),
    ]
    check("feed_user_day", LOG_TABLES, expected)


def test_country_kpi_changes(check):
    expected = [
        (FEB_28, "A", "dau", 1, None, None),
        (FEB_28, "A", "views", 1, None, None),
        (FEB_28, "A", "likes", 0, None, None),
        (MAR_1, "A", "dau", 1, 0.0, None),
        (MAR_1, "A", "views", 0, -100.0, None),
        (MAR_1, "A", "likes", 2, None, None),
        (MAR_1, None, "dau", 1, None, None),
        (MAR_1, None, "views", 1, None, None),
        (MAR_1, None, "likes", 0, None, None),
        (MAR_7, "A", "dau", 1, None, 0.0),
        (MAR_7, "A", "views", 2, None, 100.0),
        (MAR_7, "A", "likes", 0, None, None),
    ]
    check("country_kpi_changes", LOG_TABLES, expected)
