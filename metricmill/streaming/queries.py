"""Queries that each replay the stored logs through a streaming job and return its result."""

from pyspark.sql import DataFrame, SparkSession

from metricmill.sources.schemas import EXPERIMENTS
from metricmill.sources.tables import read_table
from metricmill.storage.workspace import new_scratch_dir
from metricmill.streaming.audience import ActiveUsersStream, UserLifespanStream
from metricmill.streaming.experiments import ExperimentStream
from metricmill.streaming.mart import MartStream
from metricmill.streaming.monitoring import (
    AlertStream,
    MetricsStream,
    FinalizedMetricsStream,
)
from metricmill.streaming.outages import OutageStream
from metricmill.streaming.replay import replay
from metricmill.streaming.replies import ReplyStream


def stream_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six 15-minute metrics, updated with late rows through the following day."""
    return replay(
        MetricsStream(spark, new_scratch_dir(spark, "live-metrics")), data_dir
    )


def stream_settled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized 15-minute metrics, written once after a five-day grace period."""
    return replay(
        FinalizedMetricsStream(spark, new_scratch_dir(spark, "settled-metrics")),
        data_dir,
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly alerts, evaluating each 15-minute window once when it closes."""
    return replay(AlertStream(spark, new_scratch_dir(spark, "live-alerts")), data_dir)


def stream_outage_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notices emitted when a log resumes after 15-minute windows with no on-time rows."""
    return replay(OutageStream(spark, new_scratch_dir(spark, "live-outages")), data_dir)


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart, updated incrementally with each micro-batch."""
    return replay(MartStream(spark, new_scratch_dir(spark, "live-mart")), data_dir)


def stream_experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running CTR test results for every registered experiment."""
    experiments = read_table(spark, data_dir, EXPERIMENTS)
    output = new_scratch_dir(spark, "live-experiments")
    return replay(ExperimentStream(spark, output, experiments), data_dir)


def stream_user_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and latest activity across both logs."""
    return replay(
        UserLifespanStream(spark, new_scratch_dir(spark, "live-users")), data_dir
    )


def stream_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily active users for each service and the whole app."""
    return replay(
        ActiveUsersStream(spark, new_scratch_dir(spark, "live-audience")), data_dir
    )


def stream_reply_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute counts of messages answered within an hour and their mean reply latency."""
    return replay(ReplyStream(spark, new_scratch_dir(spark, "live-replies")), data_dir)


def stream_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that arrived after their live metrics window expired, per log and event date."""
    job = MetricsStream(spark, new_scratch_dir(spark, "live-metrics"))
    replay(job, data_dir)
    return job.missed_rows()
