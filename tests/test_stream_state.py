"""Tests that streaming jobs evict state when, and only when, it can no longer affect a result."""

import random
from datetime import timedelta

import pytest

from metricmill.sources.schemas import FEED, MESSAGES
from metricmill.storage.tables import UpsertTable
from metricmill.streaming import sql
from metricmill.streaming.monitoring import AlertStream, MetricsStream
from metricmill.streaming.outages import OutageStream
from metricmill.streaming.replies import ReplyStream
from tests.compare import assert_matches_sql, collect_rows, read_stored_rows
from tests.counters import run_and_sum_metric
from tests.tables import at, make_event, make_message, write_part

NOON = at("2023-03-01 12:00")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def minutes_after_noon(minutes, seconds=0.0):
    return NOON + timedelta(minutes=minutes, seconds=seconds)


@pytest.fixture
def deliver(tmp_path, configure):
    """Provide a helper that writes rows, runs a job and returns its state and input row counts."""
    configure({"spark.sql.shuffle.partitions": 2})

    def write_and_run(job, table, rows):
        write_part(tmp_path, table, rows)
        running_job = job.start(str(tmp_path))
        running_job.awaitTermination()
        progress_by_query = [query.recentProgress for query in running_job.queries]
        num_state_rows = sum(
            progress[-1].stateOperators[0].numRowsTotal
            for progress in progress_by_query
        )
        return num_state_rows, sum(
            batch.numInputRows for progress in progress_by_query for batch in progress
        )

    return write_and_run


@pytest.mark.parametrize(
    ("kind", "table", "expected"),
    [
        pytest.param(MetricsStream, FEED, sql.STREAM_METRICS_15M, id="metrics"),
        pytest.param(AlertStream, FEED, sql.STREAM_ANOMALY_ALERTS, id="alerts"),
        pytest.param(ReplyStream, MESSAGES, sql.STREAM_REPLY_MONITOR, id="replies"),
    ],
)
def test_state_size_stays_bounded(
    spark, tmp_path, output, deliver, kind, table, expected
):
    def make_two_day_batch(start_day):
        hours = range(24 * start_day, 24 * (start_day + 2))
        return [
            make_message(n % 3 + 1, 2 - n % 2, minutes_after_noon(60 * h + n))
            for h in hours
            for n in range(6)
        ]

    write_part(tmp_path, MESSAGES, [])
    job = kind(spark, output)
    state_counts, input_counts = zip(
        *(deliver(job, table, make_two_day_batch(day)) for day in range(0, 8, 2))
    )
    assert len(set(state_counts)) == 1 and 0 < state_counts[0] < input_counts[0]
    assert set(input_counts) == {len(make_two_day_batch(0))}
    job.finish()
    assert_matches_sql(job.result(), expected, str(tmp_path))


def test_far_future_event_time_does_not_affect_other_windows(
    spark, output, deliver, configure
):
    configure({"spark.sql.streaming.stateStore.providerClass": ROCKSDB})
    job = MetricsStream(spark, output)
    next_year = at("2024-03-01")
    next_week = at("2023-03-08")
    deliver(job, FEED, [make_event(1, NOON), make_event(9, next_year, loaded_at=NOON)])
    deliver(
        job,
        FEED,
        [
            make_event(1, minutes_after_noon(1)),
            make_event(2, minutes_after_noon(2)),
            make_event(3, next_week),
        ],
    )
    deliver(
        job, FEED, [make_event(user, next_year, loaded_at=next_week) for user in (8, 9)]
    )
    totals = {
        str(row["ts"]): (row["users"], row["views"])
        for row in collect_rows(job.totals("feed"))
    }
    assert totals == {
        "2023-03-01 12:00:00": (2, 3),
        "2023-03-08 00:00:00": (1, 1),
        "2024-03-01 00:00:00": (2, 3),
    }


def test_outage_spanning_restart_is_posted_once_after_events_resume(
    spark, output, deliver
):
    initial_events = [
        make_event(1, NOON),
        make_event(2, NOON),
        make_event(1, minutes_after_noon(50)),
    ]
    deliver(OutageStream(spark, output, min_missed_users=4), FEED, initial_events)
    job = OutageStream(spark, output, min_missed_users=4)
    assert job.result().isEmpty()

    deliver(
        job,
        FEED,
        [
            make_event(3, minutes_after_noon(20), loaded_at=minutes_after_noon(55)),
            make_event(1, minutes_after_noon(60)),
        ],
    )
    job.finish()
    assert [row["text"] for row in read_stored_rows(output, "outbox")] == [
        "No feed rows came in time from 2023-03-01 12:15 to 2023-03-01 12:45 UTC\n"
        "Users per quarter: 2 before, 1 after"
    ]


def collect_replies_by_minute(job):
    return {
        f"{row.pop('ts'):%H:%M}": tuple(row.values())
        for row in collect_rows(job.result())
    }


def test_reply_window_is_appended_only_when_finalized(spark, output, deliver):
    job = ReplyStream(spark, output)
    deliver(
        job,
        MESSAGES,
        [
            make_message(1, 2, minutes_after_noon(14, 59)),
            make_message(7, 8, minutes_after_noon(134, 59)),
        ],
    )
    assert collect_replies_by_minute(job) == {}

    boundary_reply = make_message(
        2, 1, minutes_after_noon(74, 59), loaded_at=minutes_after_noon(134, 59)
    )
    deliver(
        job, MESSAGES, [boundary_reply, make_message(8, 7, minutes_after_noon(135))]
    )
    assert collect_replies_by_minute(job) == {"12:00": (1, 1, 3600)}

    job.finish()
    assert collect_replies_by_minute(job) == {
        "12:00": (1, 1, 3600),
        "13:00": (1, 0, None),
        "14:00": (1, 1, 1),
        "14:15": (1, 0, None),
    }
    assert len(read_stored_rows(output, "replies/changes/batch=3")) == 1


def test_message_filtering_and_reply_matching(spark, output, deliver):
    consecutive_messages = [
        make_message(1, 2, minutes_after_noon(0)),
        make_message(1, 2, minutes_after_noon(1)),
    ]
    replies = [
        make_message(2, 1, minutes_after_noon(2, 0.5)),
        make_message(2, 1, minutes_after_noon(3)),
    ]
    duplicates = [
        make_message(1, 2, minutes_after_noon(0), loaded_at=minutes_after_noon(30))
    ]
    simultaneous = [
        make_message(3, 4, minutes_after_noon(0)),
        make_message(4, 3, minutes_after_noon(0)),
    ]
    timed_out = [
        make_message(5, 6, minutes_after_noon(0)),
        make_message(6, 5, minutes_after_noon(60, 1e-6)),
    ]
    invalid_receivers = [
        make_message(1, receiver, minutes_after_noon(0))
        for receiver in (None, 0, -1, 1)
    ]
    clock_skewed = [
        make_message(
            6, 5, minutes_after_noon(5), loaded_at=minutes_after_noon(65, 1e-6)
        ),
        make_message(6, 5, NOON + timedelta(365), loaded_at=NOON),
    ]
    job = ReplyStream(spark, output)
    valid_messages = consecutive_messages + replies + simultaneous + timed_out
    deliver(
        job, MESSAGES, valid_messages + duplicates + invalid_receivers + clock_skewed
    )
    job.finish()
    assert collect_replies_by_minute(job) == {
        "12:00": (7, 2, 90.5),
        "13:00": (1, 0, None),
    }


def test_windows_finalized_together_shuffle_each_message_about_once(
    spark, output, deliver, monkeypatch
):
    shuffle_counts = []

    def record_shuffle_count(table, df, batch_id):
        shuffle_counts.append(run_and_sum_metric(df, "shuffleRecordsWritten"))

    monkeypatch.setattr(UpsertTable, "upsert", record_shuffle_count)
    # Synthetic messages, each between a distinct pair of users.
    messages = [
        make_message(n, n + 1, minutes_after_noon(n / 4)) for n in range(1, 4000)
    ]
    job = ReplyStream(spark, output)
    deliver(job, MESSAGES, messages)
    job.finish()
    assert len(messages) <= sum(shuffle_counts) < 1.5 * len(messages)


@pytest.mark.parametrize("idle_batches", [True, False])
def test_matches_replies_across_time_buckets_and_batches(
    spark, tmp_path, output, deliver, configure, idle_batches
):
    configure({"spark.sql.streaming.noDataMicroBatches.enabled": idle_batches})
    # Synthetic messages spanning the Unix epoch, with invalid receivers, clock skew and duplicates.
    rng = random.Random(5)
    start_time = at("1969-12-31 12:00")
    rows = []
    for _ in range(900):
        sent_at = start_time + timedelta(minutes=rng.randrange(24 * 60))
        loaded_at = sent_at + timedelta(
            minutes=rng.choice([-61, -60, 0, 0, 20, 60, 61])
        )
        receiver = rng.choice([None, 0, 1, 2, 3, 4])
        rows += [
            make_message(rng.randint(1, 4), receiver, sent_at, loaded_at=loaded_at)
        ] * rng.randint(1, 2)
    rows.sort(key=lambda row: row["loaded_at"])

    job = ReplyStream(spark, output)
    for offset in range(0, len(rows), 300):
        deliver(job, MESSAGES, rows[offset : offset + 300])
    job.finish()
    assert_matches_sql(job.result(), sql.STREAM_REPLY_MONITOR, str(tmp_path))
