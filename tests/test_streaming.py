"""Streaming results match batch results across restarts, replayed batches and late data."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from metricmill.plans.monitoring.sql import series_sql
from metricmill.sources.schemas import EXPERIMENTS, FEED, MESSAGES
from metricmill.sources.tables import read_table
from metricmill.streaming import experiments, monitoring, sql
from metricmill.streaming.audience import ActiveUsersStream, UserLifespanStream
from metricmill.streaming.experiments import ExperimentStream
from metricmill.streaming.mart import MartStream
from metricmill.streaming.monitoring import (
    AlertStream,
    MetricsStream,
    FinalizedMetricsStream,
)
from metricmill.streaming.queries import stream_settled_metrics
from metricmill.streaming.replay import replay
from metricmill.streaming.replies import ReplyStream
from tests.compare import assert_matches_sql, collect_rows, read_stored_rows
from tests.tables import at, make_event, frame, make_message, write_part

NOON = at("2023-03-01 12:00")


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that appends source rows and runs the job until they are processed."""

    def write_and_process(job, feed=(), messages=()):
        for table, rows in ((FEED, feed), (MESSAGES, messages)):
            if rows:
                write_part(tmp_path, table, rows)
        job.start(str(tmp_path)).awaitTermination()

    return write_and_process


def views(window_index, count, **overrides):
    return [
        make_event(1, NOON + timedelta(minutes=15 * window_index), **overrides)
    ] * count


def collect_views_by_minute(job):
    rows = collect_rows(job.result().filter("metric = 'views'"))
    return {f"{row['ts']:%H:%M}": row["value"] for row in rows}


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        pytest.param(MetricsStream, sql.STREAM_METRICS_15M, id="metrics"),
        pytest.param(
            FinalizedMetricsStream, sql.STREAM_SETTLED_METRICS, id="settled metrics"
        ),
        pytest.param(AlertStream, sql.STREAM_ANOMALY_ALERTS, id="alerts"),
        pytest.param(ReplyStream, sql.STREAM_REPLY_MONITOR, id="replies"),
        pytest.param(MartStream, sql.STREAM_DAILY_MART, id="mart"),
        pytest.param(ExperimentStream, sql.STREAM_EXPERIMENT_MONITOR, id="experiments"),
        pytest.param(UserLifespanStream, sql.STREAM_USER_LIFESPAN, id="lifespan"),
        pytest.param(ActiveUsersStream, sql.EXACT_USERS_BY_SERVICE, id="active users"),
    ],
)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, awkward_dir, output, deliver, monkeypatch, kind, expected
):
    extra_args = (
        [read_table(spark, awkward_dir, EXPERIMENTS)]
        if kind is ExperimentStream
        else []
    )
    job = kind(spark, output, *extra_args)
    # The cutoff splits a busy 15-minute window across batches.
    cutoff = at("2023-03-05 00:07")
    log_rows = [
        pq.read_table(log.path(awkward_dir)).to_pylist() for log in (FEED, MESSAGES)
    ]
    early = [[row for row in log if row["loaded_at"] < cutoff] for log in log_rows]
    late = [[row for row in log if row["loaded_at"] >= cutoff] for log in log_rows]
    first_load, second_load = (
        (early, late) if kind.needs_arrival_order else (late, early)
    )
    deliver(job, *first_load)
    failed_input = {"feed": second_load[0]}
    remaining_input = {"messages": second_load[1]}
    if kind is ReplyStream:
        failed_input, remaining_input = remaining_input, failed_input

    def store_then_fail(batch_df, batch_id, **kwargs):
        kind.store(job, batch_df, batch_id, **kwargs)
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job, "store", store_then_fail)
        deliver(job, **failed_input)

    restarted_job = kind(spark, output, *extra_args)
    deliver(restarted_job, **remaining_input)
    restarted_job.finish()
    restarted_job.finish()
    assert_matches_sql(restarted_job.result(), expected, awkward_dir)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        pytest.param(
            FinalizedMetricsStream, sql.STREAM_SETTLED_METRICS, id="settled metrics"
        ),
        pytest.param(UserLifespanStream, sql.STREAM_USER_LIFESPAN, id="lifespan"),
        pytest.param(ActiveUsersStream, sql.EXACT_USERS_BY_SERVICE, id="active users"),
    ],
)
def test_running_query_retains_state_for_idle_source(
    spark, configure, tmp_path, output, kind, expected
):
    # Mimic a busy stream: windows are finalized in a non-empty batch, here from a single source.
    configure({"spark.sql.streaming.noDataMicroBatches.enabled": False})
    write_part(tmp_path, FEED, views(0, 1))
    write_part(tmp_path, MESSAGES, [make_message(1, 2, NOON)])
    job = kind(spark, output)
    query = job.start(str(tmp_path), every="0 seconds")
    try:
        query.processAllAvailable()
        for table, rows in (
            (MESSAGES, [make_message(1, 3, NOON), make_message(2, 1, NOON)]),
            (FEED, [*views(0, 2), *views(1000, 1)]),
            (FEED, views(1000, 1)),
        ):
            write_part(tmp_path, table, rows)
            query.processAllAvailable()
    finally:
        query.stop()
    job.finish()
    assert_matches_sql(job.result(), expected, str(tmp_path))


def test_alert_is_emitted_on_window_close_and_never_updated(spark, output, deliver):
    job = AlertStream(spark, output)
    deliver(
        job, [*(row for window in range(5) for row in views(window, 2)), *views(5, 20)]
    )
    assert collect_views_by_minute(job) == {}

    deliver(job, [*views(5, 10), *views(6, 2)])
    assert collect_views_by_minute(job) == {"13:15": 30}

    deliver(job, views(5, 100))
    job.finish()
    assert collect_views_by_minute(job) == {"13:15": 30}


def test_window_accepts_late_rows_until_end_of_next_day(spark, output, deliver):
    job = MetricsStream(spark, output)
    deliver(job, views(0, 1))
    assert collect_views_by_minute(job) == {"12:00": 1}

    in_time = at("2023-03-02 23:59:59")
    too_late = at("2023-03-03")
    deliver(job, [*views(0, 2, loaded_at=in_time), *views(0, 4, loaded_at=too_late)])
    assert collect_views_by_minute(job) == {"12:00": 3}


def test_finalized_window_is_immutable_and_dropped_rows_are_counted(
    spark, output, deliver
):
    job = FinalizedMetricsStream(spark, output, grace=timedelta(hours=1))
    future_event = make_event(9, NOON + timedelta(365, minutes=30), loaded_at=NOON)
    feed = [*views(0, 2), *views(3, 1), future_event]
    deliver(job, feed, [make_message(1, 2, NOON), make_message(3, None, NOON)])
    assert collect_views_by_minute(job) == {}

    later = NOON + timedelta(minutes=90)
    deliver(
        job,
        [*views(0, 2), make_event(2, NOON, "like"), *views(6, 1)],
        [make_message(1, 2, later)],
    )
    deliver(job, views(0, 50, loaded_at=later))
    assert dict(job.result().select("metric", "value").collect()) == {
        "users_feed": 2,
        "views": 4,
        "likes": 1,
        "ctr": 0.25,
        "num_users": 2,
        "num_messages": 1,
    }
    assert job.missed_rows().collect() == [("feed", NOON.date(), 50)]
    job.finish()
    assert collect_views_by_minute(job) == {
        "12:00": 4,
        "12:30": 1,
        "12:45": 1,
        "13:30": 1,
    }


def test_finalized_windows_match_batch_metrics_over_all_rows(spark, sample_dir):
    assert_matches_sql(
        stream_settled_metrics(spark, sample_dir), series_sql("true"), sample_dir
    )


def test_smaller_batches_give_the_same_result(spark, awkward_dir, output):
    total_bytes = sum(
        Path(log.path(awkward_dir)).stat().st_size for log in (FEED, MESSAGES)
    )
    result = replay(
        MartStream(spark, output), awkward_dir, bytes_per_batch=total_bytes // 5 + 1
    )
    assert_matches_sql(result, sql.STREAM_DAILY_MART, awkward_dir)
    assert len(list(Path(output, "checkpoint", "commits").glob("[0-9]*"))) == 5
    assert {path.name for path in Path(output).glob("partials/*/*")} == {
        "slot=0",
        "slot=1",
    }


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, output):
    for window in range(2):
        write_part(tmp_path, FEED, views(window, 1))
    job = UserLifespanStream(spark, output)
    job.start(str(tmp_path), bytes_per_batch=1).awaitTermination()
    assert job.users.last_batch() == 1


def spy_on_input_row_counts(monkeypatch, module, func_name):
    """Patch a module function and return a list that records each call's input row count."""
    original = getattr(module, func_name)
    row_counts = []

    def spy(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def test_small_batch_aggregates_only_affected_windows(spark, output, deliver):
    job = MetricsStream(spark, output)
    deliver(job, [row for window in range(20) for row in views(window, 1)])
    deliver(job, views(3, 1))
    changed = read_stored_rows(
        output, f"quarters/feed/changes/batch={job.tallies['feed'].last_batch()}"
    )
    assert [(row["users"], row["views"]) for row in changed] == [(1, 2)]


def test_closing_window_is_evaluated_against_lookback_only(
    spark, output, deliver, monkeypatch
):
    job = AlertStream(spark, output)
    deliver(job, [row for window in range(20) for row in views(window, 1)])
    row_counts = spy_on_input_row_counts(monkeypatch, monitoring, "judge")
    deliver(job, views(20, 1))
    num_feed_metrics = 4
    assert row_counts == [num_feed_metrics * (job.rule.lookback + 1)]


def test_small_batch_recomputes_only_affected_experiments(
    spark, output, deliver, monkeypatch
):
    period = {"start_date": NOON.date(), "end_date": NOON.date()}
    registry = [
        {"experiment_id": n, "control_group": 2 * n, "treatment_group": 2 * n + 1}
        | period
        for n in range(3)
    ]
    job = ExperimentStream(spark, output, frame(spark, EXPERIMENTS, registry))
    deliver(job, [make_event(user, NOON, exp_group=user % 4) for user in range(20)])
    row_counts = spy_on_input_row_counts(monkeypatch, experiments, "ctr_tests")
    deliver(job, [make_event(2, NOON, exp_group=2)])
    assert row_counts == [10]
    assert [
        row["experiment_id"]
        for row in read_stored_rows(output, "tests/changes/batch=1")
    ] == [1]
    assert dict(job.result().select("experiment_id", "n_control").collect()) == {
        0: 5,
        1: 5,
        2: 0,
    }


def test_superseded_mart_row_is_removed(spark, tmp_path, output, deliver):
    def collect_sent_by_os():
        os_df = job.result().filter("dimension = 'os'")
        return os_df.select("dimension_value", "messages_sent").collect()

    job = MartStream(spark, output)
    deliver(job, messages=[make_message(1, 1, NOON, os="Android")])
    assert collect_sent_by_os() == [("Android", 1)]
    deliver(job, messages=[make_message(1, 2, NOON, os="iOS")])
    assert collect_sent_by_os() == [("iOS", 2)]

    with pytest.raises(ValueError, match="already run"):
        replay(job, str(tmp_path))
