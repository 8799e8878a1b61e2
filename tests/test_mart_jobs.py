"""Tests for the mart's daily load, backfill and late-row upsert jobs."""

from datetime import date

import pytest

from metricmill import Period, ValidationError
from metricmill.plans.mart import build, jobs
from tests.compare import assert_same_rows, list_files_by_partition, collect_rows
from tests.tables import at, make_event, logs, make_message

FEED_ROWS = [make_event(day, f"2023-03-0{day} 10:00", os="iOS") for day in range(1, 6)]
MESSAGE_ROWS = [
    make_message(a, b, "2023-03-02", os="Android") for a, b in ((1, 2), (1, 2), (2, 3))
]


def march_dates(*days):
    return [date(2023, 3, day) for day in days]


@pytest.fixture
def mart(spark, output):
    return jobs.get_or_create_mart(spark, output)


@pytest.fixture
def events(spark):
    return logs(spark, FEED_ROWS, MESSAGE_ROWS)


def test_message_metrics_include_only_two_way_users_by_default(spark):
    def collect_metrics(**options):
        daily_df = build.build_daily_user_metrics(
            *logs(spark, messages=MESSAGE_ROWS), **options
        )
        return {
            row[0]: row[1:]
            for row in daily_df.select("user_id", *build.MESSAGE_METRICS).collect()
        }

    assert collect_metrics() == {2: (2, 1, 1, 1)}
    assert collect_metrics(two_way_only=False) == {
        1: (0, 2, 0, 1),
        2: (2, 1, 1, 1),
        3: (1, 0, 1, 0),
    }


def test_daily_load_is_idempotent_and_preserves_other_partitions(spark, events, mart):
    assert mart.read().collect() == []
    for run_date in march_dates(2, 3, 3):
        jobs.load_previous_day(*events, mart, run_date)
    expected = collect_rows(
        build.build_mart_rows(*events).filter("event_date <= '2023-03-02'")
    )
    assert_same_rows(collect_rows(mart.read()), expected)

    mart.register("daily_mart")
    assert_same_rows(collect_rows(spark.table("daily_mart")), expected)


def test_interrupted_backfill_resumes_without_rewriting_partitions(
    events, mart, monkeypatch
):
    checks = iter([jobs.check_totals])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(jobs, "check_totals", lambda df: next(checks)(df))
        jobs.backfill(*events, mart, rows_per_commit=5)
    assert mart.dates() == set(march_dates(1, 2))
    committed_files = list_files_by_partition(mart.path)

    assert jobs.backfill(*events, mart, Period(*march_dates(2, 3))) == march_dates(3)
    assert jobs.backfill(*events, mart) == march_dates(4, 5)
    assert jobs.backfill(*events, mart) == []
    assert committed_files.items() <= list_files_by_partition(mart.path).items()
    assert_same_rows(
        collect_rows(mart.read()), collect_rows(build.build_mart_rows(*events))
    )


def test_rejects_mismatched_totals_across_dimensions(events):
    incomplete_df = build.build_mart_rows(*events).filter(
        "dimension != 'age' OR event_date != '2023-03-04'"
    )
    with pytest.raises(ValidationError, match="2023-03-04"):
        jobs.check_totals(incomplete_df)


def test_late_rows_insert_update_and_delete_only_in_affected_partitions(
    spark, events, mart
):
    jobs.backfill(*events, mart)
    files_before = list_files_by_partition(mart.path)
    # The sender's max(os) changes, which moves all their messages to another mart row.
    late_message = make_message(
        2, 4, "2023-03-02 12:00", os="Tizen", loaded_at=at("2023-03-03 23:00")
    )
    all_events = logs(spark, FEED_ROWS, [*MESSAGE_ROWS, late_message])

    assert jobs.upsert_late_rows(
        *all_events, mart, arrived=Period(*march_dates(4, 9))
    ).isEmpty()
    changes_df = jobs.upsert_late_rows(*all_events, mart)
    actual = changes_df.select(
        "dimension", "dimension_value", "change", "messages_sent"
    ).collect()
    assert set(actual) == {
        ("os", "Android", "delete", None),
        ("os", "Tizen", "insert", 2),
        ("age", None, "update", 2),
        ("gender", None, "update", 2),
    }
    files_after = list_files_by_partition(mart.path)
    rewritten = {
        partition
        for partition in files_after
        if files_after[partition] != files_before[partition]
    }
    assert rewritten == {"event_date=2023-03-02"}
    assert_same_rows(
        collect_rows(mart.read()), collect_rows(build.build_mart_rows(*all_events))
    )

    assert jobs.upsert_late_rows(*all_events, mart).isEmpty()
    assert list_files_by_partition(mart.path) == files_after
