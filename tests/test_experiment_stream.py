"""Tests that the experiment stream avoids recomputation and matches batch results on edge cases."""

import pytest
from pyspark.sql import functions as F

from metricmill.sources.schemas import EXPERIMENTS, FEED
from metricmill.sources.tables import read_table
from metricmill.streaming import experiments
from metricmill.streaming.experiments import ExperimentStream
from metricmill.streaming.sql import STREAM_EXPERIMENT_MONITOR
from tests.compare import assert_matches_sql
from tests.tables import make_event, make_experiment, frame, write_part

FIXED_PERIOD_EXPERIMENT = make_experiment(1, "2023-03-01", "2023-03-02", 0, 1)
OPEN_ENDED_EXPERIMENT = make_experiment(2, "2023-03-02", "9999-12-31", 1, 0)
EXPERIMENT_WITHOUT_DATA = make_experiment(3, "2023-03-01", "2023-03-02", 7, 8)


def run_micro_batches(job, data_dir, *batches):
    """Write one file per batch, then process them as separate micro-batches in a single run."""
    for rows in batches:
        write_part(data_dir, FEED, rows)
    stream_run = job.start(str(data_dir), bytes_per_batch=1)
    stream_run.awaitTermination()
    return stream_run


def make_view_batch(user_id):
    return [make_event(user_id, "2023-03-02", exp_group=0)]


def test_registry_is_cached_across_micro_batches(spark, tmp_path, output, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read(_):
        read_count.add(1)
        return True

    registry_df = frame(spark, EXPERIMENTS, [FIXED_PERIOD_EXPERIMENT]).filter(
        count_read("experiment_id")
    )
    job = ExperimentStream(spark, output, registry_df)
    run_micro_batches(job, tmp_path, make_view_batch(1))
    reads_per_run = read_count.value
    run_micro_batches(job, tmp_path, make_view_batch(2), make_view_batch(3))
    assert read_count.value == 2 * reads_per_run > 0

    monkeypatch.setattr(experiments, "SCHEDULE_SECONDS", 0)
    run_micro_batches(job, tmp_path, make_view_batch(4), make_view_batch(5))
    assert read_count.value == 4 * reads_per_run


@pytest.mark.parametrize(
    ("entry", "needs_copy"),
    [(FIXED_PERIOD_EXPERIMENT, False), (OPEN_ENDED_EXPERIMENT, True)],
)
def test_micro_batch_is_read_once_and_cached_only_when_reused(
    spark, tmp_path, output, monkeypatch, entry, needs_copy
):
    original = experiments.experiment_units
    cached_flags = []

    def experiment_units_spy(batch, schedule):
        cached_flags.append(batch.storageLevel.useMemory)
        return original(batch, schedule)

    monkeypatch.setattr(experiments, "experiment_units", experiment_units_spy)
    job = ExperimentStream(spark, output, frame(spark, EXPERIMENTS, [entry]))
    (query,) = run_micro_batches(job, tmp_path, make_view_batch(1) * 5).queries
    assert sum(progress.numInputRows for progress in query.recentProgress) == 5
    assert cached_flags == [needs_copy]


@pytest.mark.parametrize(
    "registry",
    [
        pytest.param([FIXED_PERIOD_EXPERIMENT, EXPERIMENT_WITHOUT_DATA], id="planned"),
        pytest.param([FIXED_PERIOD_EXPERIMENT, OPEN_ENDED_EXPERIMENT], id="open-ended"),
        pytest.param([], id="empty"),
    ],
)
def test_counts_null_duplicate_and_late_rows_across_batches(
    spark, tmp_path, output, registry
):
    # Synthetic rows with nulls in every column that the job reads.
    def make_day_events(event_time):
        return [
            make_event(user_id, event_time, action, exp_group=group)
            for likes, user_id in enumerate([None, 1, 2])
            for group in (None, 0, 1)
            for action in [
                None,
                "View",
                *["like"] * likes,
                *["view"] * (1 + bool(group)),
            ]
        ]

    write_part(tmp_path, EXPERIMENTS, registry)
    job = ExperimentStream(spark, output, read_table(spark, str(tmp_path), EXPERIMENTS))
    late_batch = [
        *make_day_events("2023-03-01") * 2,
        *make_day_events("2023-03-03"),
        *make_day_events(None),
        *make_view_batch(9),
    ]
    run_micro_batches(job, tmp_path, make_day_events("2023-03-02"), [], late_batch)
    assert_matches_sql(job.result(), STREAM_EXPERIMENT_MONITOR, str(tmp_path))
