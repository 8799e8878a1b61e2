"""Tests for the tables and outbox messages written by the daily reports."""

from datetime import date

import pytest

from metricmill.plans.reports import app_report
from metricmill.plans.reports.feed_report import archive_digests, send_feed_report
from metricmill.storage.outbox import Outbox
from tests.compare import read_stored_rows
from tests.tables import make_event, logs, make_message

RUN_DATE = date(2023, 4, 10)

FEED_ROWS = [
    *(make_event(user, "2023-04-08", source="ads", os="iOS") for user in range(5)),
    make_event(0, "2023-04-08", "like"),
    *(make_event(user, "2023-04-09", source="ads", os="Android") for user in range(4)),
    make_event(0, "2023-04-09", "like"),
    make_event(0, "2023-04-10"),
]

EXPECTED_DIGEST = """09-04-2023
DAU 4 (-20.00)
Likes 1 (0.00)
Views 4 (-20.00)
CTR 25.000% (25.00)
Ads traffic 4 (-20.00)
Organic traffic 0 (n/a)
iOS users 0 (-100.00)
Android users 4 (n/a)"""


@pytest.fixture
def events(spark):
    return logs(spark, FEED_ROWS, [make_message(9, 1, "2023-04-09")])


def test_feed_report_is_idempotent(events, output):
    for _ in range(2):
        send_feed_report(events[0], RUN_DATE, output)
    (message,) = read_stored_rows(output, "outbox")
    assert (message["message_id"], message["text"]) == (
        "feed-digest/2023-04-09",
        EXPECTED_DIGEST,
    )
    assert len(read_stored_rows(output, "feed_kpis")) == 2 * 8


def test_feed_report_posts_digest_for_empty_day(events, output):
    send_feed_report(events[0], date(2023, 4, 12), output)
    (message,) = read_stored_rows(output, "outbox")
    assert message["text"].splitlines()[:2] == ["11-04-2023", "DAU n/a (n/a)"]


def test_archive_backfills_only_missing_digests(events, output):
    send_feed_report(events[0], RUN_DATE, output)
    for _ in range(2):
        archive_digests(events[0], output)
    headings = sorted(
        row["text"].splitlines()[0] for row in read_stored_rows(output, "outbox")
    )
    assert headings == ["08-04-2023", "09-04-2023", "10-04-2023"]


def test_app_report_notifies_once_and_only_after_successful_write(
    spark, events, output, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="no space"):
        patch.setattr(app_report, "publish", raise_disk_full)
        app_report.send_app_report(*events, RUN_DATE, output)
    assert Outbox(spark, f"{output}/outbox").read().isEmpty()

    for _ in range(2):
        app_report.send_app_report(*events, RUN_DATE, output)
    (message,) = read_stored_rows(output, "outbox")
    assert "10-04-2023" in message["text"]
    ctr = {
        (row["likes"], row["views"], row["ctr"])
        for row in read_stored_rows(output, "daily_ctr")
    }
    assert ctr == {(1, 5, 0.2), (1, 4, 0.25)}
    charts = ("activity_by_action", "activity_by_os", "activity_by_source", "lifecycle")
    assert [len(read_stored_rows(output, chart)) for chart in charts] == [5, 4, 4, 1]
