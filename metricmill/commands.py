"""Job entry points for schedulers. Each takes paths and parameters and returns a DataFrame.

Each function is also a subcommand of ``python -m metricmill``, with its parameters as options.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from metricmill.operators.bands import DEFAULT_BAND_RULE, BandRule
from metricmill.operators.reshape import create_literal_df
from metricmill.operators.seasonal import HOURS_PER_DAY
from metricmill.periods import Period, within
from metricmill.plans.audience.survival import run_survival_analysis
from metricmill.plans.experiments import power
from metricmill.plans.experiments.aa_test import REPLICATES, SAMPLE_SIZE, run_aa_test
from metricmill.plans.experiments.ab_test import run_ab_test, run_linearized_test
from metricmill.plans.experiments.registered import BOOTSTRAP_REPLICATES
from metricmill.plans.experiments.rollout import run_rollout_review
from metricmill.plans.experiments.sensitive import run_early_stopping_review
from metricmill.plans.experiments.units import GroupPair
from metricmill.plans.logs import warehouse
from metricmill.plans.logs.load import store_logs
from metricmill.plans.mart import jobs as mart_jobs
from metricmill.plans.models.backtest import get_daily_origins, run_backtest
from metricmill.plans.models.intervals import COVERAGE, run_interval_backtest
from metricmill.plans.models.reasons import NUM_REASONS, run_explanations
from metricmill.plans.models.releases import run_release_review
from metricmill.plans.models.scoring import (
    read_model_inputs,
    get_scoring_rows,
    run_scoring,
    run_training,
)
from metricmill.plans.models.store import ModelStore
from metricmill.plans.models.term_weights import train_comment_model, run_comment_triage
from metricmill.plans.models.upkeep import run_drift_check
from metricmill.plans.monitoring.alerts import check_latest_quarter
from metricmill.plans.reports.app_report import send_app_report
from metricmill.plans.reports.feed_report import archive_digests, send_feed_report
from metricmill.sources.checks import read_validated_logs
from metricmill.sources.database import read_database_log
from metricmill.sources.schemas import (
    EXPERIMENTS,
    LOG_TABLES,
    SHOP_COMMENTS,
    TAXI_ORDERS,
)
from metricmill.sources.tables import read_feed, read_logs, read_table
from metricmill.sources.templated_sql import run_sql
from metricmill.storage import files
from metricmill.streaming.audience import ActiveUsersStream, UserLifespanStream
from metricmill.streaming.experiments import ExperimentStream
from metricmill.streaming.job import BYTES_PER_BATCH
from metricmill.streaming.mart import MartStream
from metricmill.streaming.monitoring import (
    AlertStream,
    MetricsStream,
    FinalizedMetricsStream,
)
from metricmill.streaming.outages import OutageStream
from metricmill.streaming.replay import replay
from metricmill.streaming.replies import ReplyStream

STREAMS = {
    "metrics": MetricsStream,
    "settled-metrics": FinalizedMetricsStream,
    "alerts": AlertStream,
    "outages": OutageStream,
    "replies": ReplyStream,
    "mart": MartStream,
    "experiments": ExperimentStream,
    "user-lifespan": UserLifespanStream,
    "active-users": ActiveUsersStream,
}


def load_logs(
    spark: SparkSession, data_dir: str, store: str, period: Period | None = None
) -> DataFrame:
    """Validate the raw feed and message logs and load them into a date-partitioned store."""
    feed, messages = read_validated_logs(spark, data_dir)
    return store_logs(within(feed, period), within(messages, period), store)


def import_logs(
    spark: SparkSession, jdbc_url: str, store: str, period: Period
) -> DataFrame:
    """Import a date range of both logs over JDBC into a date-partitioned store."""
    tables = LOG_TABLES.values()
    logs = (
        read_database_log(spark, jdbc_url, table.name, table, period)
        for table in tables
    )
    return store_logs(*logs, store)


def publish_logs(
    spark: SparkSession,
    data_dir: str,
    feed_table: str,
    message_table: str,
    location: str,
    buckets: int | None = None,
) -> DataFrame:
    """Publish both logs as catalog tables bucketed by user, and report user activity patterns."""
    logs = read_validated_logs(spark, data_dir)
    tables = warehouse.publish_logs(*logs, feed_table, message_table, location, buckets)
    return warehouse.user_activity_patterns(tables)


def catch_up_logs(
    spark: SparkSession, data_dir: str, feed_table: str, message_table: str
) -> DataFrame:
    """Append newly loaded rows to the published tables without rewriting existing data."""
    tables = warehouse.get_log_tables(spark, feed_table, message_table)
    return warehouse.sync_log_tables(*read_validated_logs(spark, data_dir), tables)


def daily_mart(
    spark: SparkSession,
    data_dir: str,
    mart: str,
    run_date: date | None = None,
    register_as: str | None = None,
) -> DataFrame:
    """Load the previous day's activity into the mart."""
    table = mart_jobs.get_or_create_mart(spark, mart)
    loaded_df = mart_jobs.load_previous_day(
        *read_logs(spark, data_dir), table, run_date or _today()
    )
    if register_as:
        table.register(register_as)
    return loaded_df


def backfill_mart(
    spark: SparkSession,
    data_dir: str,
    mart: str,
    period: Period | None = None,
    rows_per_commit: int = mart_jobs.ROWS_PER_COMMIT,
) -> DataFrame:
    """Backfill the dates missing from the mart."""
    table = mart_jobs.get_or_create_mart(spark, mart)
    backfilled = mart_jobs.backfill(
        *read_logs(spark, data_dir), table, period, rows_per_commit
    )
    return table.read(backfilled)


def correct_mart(
    spark: SparkSession, data_dir: str, mart: str, arrived: Period | None = None
) -> DataFrame:
    """Upsert late-arriving rows into the mart."""
    table = mart_jobs.get_or_create_mart(spark, mart)
    return mart_jobs.upsert_late_rows(*read_logs(spark, data_dir), table, arrived)


def feed_report(
    spark: SparkSession, data_dir: str, output: str, run_date: date | None = None
) -> DataFrame:
    """Send the morning feed report."""
    return send_feed_report(read_feed(spark, data_dir), run_date or _today(), output)


def app_report(
    spark: SparkSession,
    data_dir: str,
    output: str,
    run_date: date | None = None,
    estimate_users: bool = False,
) -> DataFrame:
    """Send the morning app-wide report."""
    logs = read_logs(spark, data_dir)
    return send_app_report(*logs, run_date or _today(), output, estimate_users)


def digest_archive(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Post any missing feed digests for past days."""
    return archive_digests(read_feed(spark, data_dir), output)


def check_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str,
    now: datetime | None = None,
    rule: BandRule = DEFAULT_BAND_RULE,
    dashboard_link: str | None = None,
    count_silence: bool = False,
) -> DataFrame:
    """Check the latest complete 15-minute window for anomalies and post alerts."""
    return check_latest_quarter(
        *read_logs(spark, data_dir),
        now or datetime.now(UTC),
        output,
        rule,
        dashboard_link,
        count_silence,
    )


def aa_test(
    spark: SparkSession,
    data_dir: str,
    output: str,
    period: Period,
    pair: GroupPair,
    sample_size: int = SAMPLE_SIZE,
    replicates: int = REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Run an A/A test to check that two control groups do not differ."""
    feed = read_feed(spark, data_dir)
    return run_aa_test(feed, period, pair, output, sample_size, replicates, seed)


def ab_test(
    spark: SparkSession,
    data_dir: str,
    output: str,
    period: Period,
    pair: GroupPair,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compare the CTR of two groups using several statistical tests."""
    return run_ab_test(
        read_feed(spark, data_dir), period, pair, output, replicates, seed
    )


def linearized_test(
    spark: SparkSession,
    data_dir: str,
    output: str,
    period: Period,
    pairs: Sequence[GroupPair],
) -> DataFrame:
    """Test pairs of groups on linearized likes and on raw CTR."""
    return run_linearized_test(read_feed(spark, data_dir), period, pairs, output)


def power_analysis(
    spark: SparkSession,
    data_dir: str,
    output: str,
    period: Period,
    pair: GroupPair,
    losses: Sequence[int] = power.LOSSES_PCT,
    replicates: int = power.REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Estimate each CTR test's power to detect a given drop in likes, using two control groups."""
    feed = read_feed(spark, data_dir)
    return power.run_power_analysis(
        feed, period, pair, output, losses, replicates, seed
    )


def rollout_review(
    spark: SparkSession, data_dir: str, output: str, run_date: date | None = None
) -> DataFrame:
    """Recommend whether to roll out each registered experiment's treatment."""
    feed = read_feed(spark, data_dir)
    experiments = read_table(spark, data_dir, EXPERIMENTS)
    return run_rollout_review(feed, experiments, run_date or _today(), output)


def early_review(
    spark: SparkSession, data_dir: str, output: str, run_date: date | None = None
) -> DataFrame:
    """Run daily sequential tests and pre-period-adjusted tests on every registered experiment."""
    feed = read_feed(spark, data_dir)
    experiments = read_table(spark, data_dir, EXPERIMENTS)
    return run_early_stopping_review(feed, experiments, run_date or _today(), output)


def survival_review(
    spark: SparkSession, data_dir: str, output: str, cutoff: date
) -> DataFrame:
    """Compare the retention of paid and organic users with survival analysis."""
    return run_survival_analysis(read_feed(spark, data_dir), cutoff, output)


def train_models(
    spark: SparkSession,
    data_dir: str,
    models: str,
    cutoff: date,
    seed: int = 0,
    forest: bool = False,
) -> DataFrame:
    """Train and save new versions of the churn and price models."""
    return run_training(
        read_model_inputs(spark, data_dir, cutoff), seed, models, forest
    )


def review_models(
    spark: SparkSession,
    data_dir: str,
    models: str,
    output: str,
    cutoff: date,
    run_date: date | None = None,
) -> DataFrame:
    """Release each model's latest version if it clearly outperforms the active version."""
    new_rows = get_scoring_rows(read_model_inputs(spark, data_dir, cutoff))
    return run_release_review(new_rows, models, output, run_date or _today())


def release_model(
    spark: SparkSession, models: str, model: str, version: int
) -> DataFrame:
    """Release a saved model version without evaluating it, for example to roll back."""
    store = ModelStore(spark, f"{models}/{model}")
    store.release(version)
    return create_literal_df(
        spark, enumerate(store.releases(), 1), "release int, version int"
    )


def score_models(
    spark: SparkSession,
    data_dir: str,
    models: str,
    output: str,
    cutoff: date,
    run_date: date | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score the customers and adverts outside the training set with the saved models."""
    inputs = read_model_inputs(spark, data_dir, cutoff)
    return run_scoring(inputs, models, output, run_date or _today(), version)


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    models: str,
    output: str,
    cutoff: date,
    run_date: date | None = None,
    version: int | None = None,
    reasons: int = NUM_REASONS,
) -> DataFrame:
    """List the features that contribute most to each new row's score."""
    new_rows = get_scoring_rows(read_model_inputs(spark, data_dir, cutoff))
    return run_explanations(
        new_rows, models, output, run_date or _today(), version, reasons
    )


def check_drift(
    spark: SparkSession,
    data_dir: str,
    models: str,
    output: str,
    cutoff: date,
    run_date: date | None = None,
    version: int | None = None,
) -> DataFrame:
    """Check the scoring data for drift from the saved models' training data."""
    new_rows = get_scoring_rows(read_model_inputs(spark, data_dir, cutoff))
    return run_drift_check(new_rows, models, output, run_date or _today(), version)


def comment_terms(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Fit and save term weights for detecting negative comments."""
    return train_comment_model(read_table(spark, data_dir, SHOP_COMMENTS), output)


def triage_comments(
    spark: SparkSession,
    data_dir: str,
    models: str,
    output: str,
    run_date: date | None = None,
    reasons: int = NUM_REASONS,
) -> DataFrame:
    """Score unlabeled comments with the term weights saved by comment-terms."""
    comments = read_table(spark, data_dir, SHOP_COMMENTS)
    return run_comment_triage(comments, models, output, run_date or _today(), reasons)


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str,
    period: Period,
    nights: Period,
    horizon: int = HOURS_PER_DAY,
) -> DataFrame:
    """Backtest taxi order forecasts from rolling midnight origins, and save the errors."""
    orders = read_table(spark, data_dir, TAXI_ORDERS)
    return run_backtest(orders, period, get_daily_origins(nights), horizon, output)


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output: str,
    period: Period,
    nights: Period,
    horizon: int = HOURS_PER_DAY,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Backtest prediction intervals for the nightly taxi forecasts, and save their coverage."""
    orders = read_table(spark, data_dir, TAXI_ORDERS)
    return run_interval_backtest(
        orders, period, get_daily_origins(nights), horizon, coverage, output
    )


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output: str,
    every: str | None = None,
    backtest: bool = False,
    bytes_per_batch: int = BYTES_PER_BATCH,
    rule: BandRule = DEFAULT_BAND_RULE,
    dashboard_link: str | None = None,
) -> DataFrame:
    """Start or resume a streaming job."""
    if not files.list_names(spark, data_dir):
        raise FileNotFoundError(f"{data_dir} holds no logs")
    job_kwargs: dict[str, Any] = {}
    if job == "alerts":
        job_kwargs = {"rule": rule, "dashboard_link": dashboard_link}
    elif job == "experiments":
        job_kwargs = {"experiments": read_table(spark, data_dir, EXPERIMENTS)}
    streaming_job = STREAMS[job](spark, output, **job_kwargs)
    if backtest:
        return replay(streaming_job, data_dir, bytes_per_batch)
    streaming_job.start(data_dir, every, bytes_per_batch).awaitTermination()
    return streaming_job.result()


def sql(
    spark: SparkSession,
    text: str,
    parameters: Sequence[tuple[str, Any]] = (),
    data_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run templated SQL, where {db} is a placeholder for the tables' location."""
    return run_sql(spark, text, dict(parameters), data_dir=data_dir, database=database)


COMMANDS = (
    load_logs,
    import_logs,
    publish_logs,
    catch_up_logs,
    daily_mart,
    backfill_mart,
    correct_mart,
    feed_report,
    app_report,
    digest_archive,
    check_alerts,
    aa_test,
    ab_test,
    linearized_test,
    power_analysis,
    rollout_review,
    early_review,
    survival_review,
    train_models,
    review_models,
    release_model,
    score_models,
    explain_scores,
    check_drift,
    comment_terms,
    triage_comments,
    forecast_backtest,
    forecast_intervals,
    stream,
    sql,
)


def _today() -> date:
    return datetime.now(UTC).date()
