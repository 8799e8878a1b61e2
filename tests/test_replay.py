"""Test that replays read only through Spark, batch large files, and resume after interruption."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from metricmill import commands
from metricmill.plans.logs.sql import EVENT_LOG_LOAD
from metricmill.sources.schemas import FEED, MESSAGES
from metricmill.storage import files
from metricmill.streaming import sql
from metricmill.streaming.audience import UserLifespanStream
from metricmill.streaming.monitoring import MetricsStream
from metricmill.streaming.replay import replay
from metricmill.streaming.replies import ReplyStream
from tests.compare import assert_matches_sql, read_stored_rows
from tests.tables import at, make_message, write_part


def test_splits_unsorted_file_into_balanced_batches_by_arrival_time(
    spark, awkward_dir, output
):
    replay(ReplyStream(spark, output), awkward_dir)
    batches = [
        [row["loaded_at"] for row in read_stored_rows(output, f"landing/{n}")]
        for n in range(3)
    ]
    assert max(batches[0]) < min(batches[1]) and max(batches[1]) < min(batches[2])
    assert max(map(len, batches)) < 1.5 * min(map(len, batches))


@pytest.mark.parametrize(
    ("kind", "entries", "expected"),
    [
        pytest.param(ReplyStream, 150, sql.STREAM_REPLY_MONITOR, id="replies"),
        pytest.param(MetricsStream, 30, sql.STREAM_METRICS_15M, id="metrics"),
    ],
)
def test_batch_and_file_sizes_respect_state_limit(
    spark, tmp_path, output, configure, kind, entries, expected
):
    configure(
        {"spark.metricmill.statePerTask": entries, "spark.sql.shuffle.partitions": 2}
    )
    start = at("2023-03-01 12:00")
    messages = [
        make_message(n % 3 + 1, 2 - n % 2, start + timedelta(minutes=7 * n))
        for n in range(230)
    ]
    write_part(tmp_path, MESSAGES, messages)
    write_part(tmp_path, FEED, [])
    assert_matches_sql(
        replay(kind(spark, output), str(tmp_path)), expected, str(tmp_path)
    )

    row_counts = [
        [pq.read_metadata(file).num_rows for file in batch_dir.glob("[!.]*.parquet")]
        for batch_dir in Path(output, "landing").iterdir()
    ]
    assert sum(map(sum, row_counts)) == len(messages)
    assert max(map(sum, row_counts)) <= 70 and max(map(max, row_counts)) <= 30


def test_replay_resumes_after_interruption(spark, awkward_dir, output, monkeypatch):
    def replay_until_failure(target, name, max_calls):
        original, calls = getattr(target, name), []

        def failing_wrapper(*args):
            original(*args)
            calls.append(args)
            if len(calls) == max_calls:
                raise OSError("stopped")

        expect_failure = pytest.raises(
            (OSError, StreamingQueryException), match="stopped"
        )
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(target, name, failing_wrapper)
            replay(UserLifespanStream(spark, output), awkward_dir)

    Path(output, "copies", "unfinished", "span=0").mkdir(parents=True)
    replay_until_failure(files, "move", 1)
    replay_until_failure(UserLifespanStream, "store", 2)
    for _ in range(2):
        result = replay(UserLifespanStream(spark, output), awkward_dir)
        assert_matches_sql(result, sql.STREAM_USER_LIFESPAN, awkward_dir)
    assert len(list(Path(output, "checkpoint", "commits").glob("[0-9]*"))) == 3


def test_load_and_replay_work_on_mounted_file_system(
    spark, awkward_dir, output, mounted
):
    loaded = commands.load_logs(spark, mounted(awkward_dir), mounted(f"{output}/store"))
    assert_matches_sql(loaded, EVENT_LOG_LOAD, awkward_dir)
    metrics = replay(
        MetricsStream(spark, mounted(f"{output}/live")), mounted(f"{output}/store")
    )
    assert_matches_sql(metrics, sql.STREAM_METRICS_15M, awkward_dir)
