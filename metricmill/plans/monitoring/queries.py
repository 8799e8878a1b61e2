"""Predefined monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from metricmill.operators.bands import DEFAULT_BAND_RULE, BandRule, with_bands
from metricmill.periods import Period
from metricmill.plans import defaults
from metricmill.plans.monitoring import alerts
from metricmill.plans.monitoring.metrics import (
    build_log_series,
    build_metrics_dashboard,
)
from metricmill.plans.monitoring.outages import find_outages
from metricmill.sources.tables import read_feed, read_logs
from metricmill.storage.workspace import new_scratch_dir


def monitoring_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed and messenger users, actions and CTR per 15-minute interval."""
    return build_metrics_dashboard(*read_logs(spark, data_dir))


def anomaly_alert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert check on the latest complete 15-minute interval of all six metrics."""
    output = new_scratch_dir(spark, "alerts")
    return alerts.check_latest_quarter(
        *read_logs(spark, data_dir), defaults.NOW, output
    )


def iqr_bands(
    spark: SparkSession, data_dir: str, rule: BandRule = DEFAULT_BAND_RULE
) -> DataFrame:
    """Return the six metrics with the quartiles and smoothed IQR bands used in alert charts."""
    bands = with_bands(
        build_log_series(*read_logs(spark, data_dir)), ["metric"], rule, hindsight=True
    )
    return bands.selectExpr(
        "metric", "ts", "value", "q25", "q75", "q75 - q25 AS iqr", "low", "up"
    )


def alert_history_replay(
    spark: SparkSession, data_dir: str, rule: BandRule = DEFAULT_BAND_RULE
) -> DataFrame:
    """Backtest the rule over the full history and return every alert."""
    return alerts.compute_alert_history(
        build_log_series(*read_logs(spark, data_dir)), rule
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each metric would have triggered under nine rule configurations."""
    return alerts.sweep_thresholds(build_log_series(*read_logs(spark, data_dir)))


def segment_alert_replay(
    spark: SparkSession,
    data_dir: str,
    period: Period = defaults.HISTORY_PERIOD,
    rule: BandRule = DEFAULT_BAND_RULE,
) -> DataFrame:
    """Count daily spikes and drops in views per country and OS."""
    return alerts.detect_segment_alerts(read_feed(spark, data_dir), period, rule=rule)


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges in which a log has no rows."""
    return find_outages(*read_logs(spark, data_dir))
