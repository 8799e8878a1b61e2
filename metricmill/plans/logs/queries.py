"""Predefined queries on the raw event logs."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from metricmill.operators.reshape import union_with_label
from metricmill.plans import defaults
from metricmill.plans.logs import audits
from metricmill.plans.logs.load import store_logs
from metricmill.plans.logs.warehouse import publish_logs, user_activity_patterns
from metricmill.sources.checks import read_validated_logs
from metricmill.sources.schemas import FEED, LOG_TABLES
from metricmill.sources.tables import read_feed, read_logs, read_table
from metricmill.sources.templated_sql import run_sql
from metricmill.storage.workspace import new_scratch_dir

USER_CTR_EXTRACT = """
WITH chosen AS (
    SELECT exp_group, user_id, action
    FROM {db}.feed_actions
    WHERE time BETWEEN :since AND :until AND exp_group IN (:first_arm, :second_arm)
)
SELECT *, try_divide(likes, views) AS ctr
FROM (
    SELECT exp_group, user_id,
           count_if(action = 'view') AS views, count_if(action = 'like') AS likes
    FROM chosen GROUP BY ALL
)
"""


def event_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both logs into a new date-partitioned store and return a summary per log and date."""
    return store_logs(
        *read_validated_logs(spark, data_dir), new_scratch_dir(spark, "event-store")
    )


def user_log_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both logs as new user-bucketed catalog tables and summarize each user's activity."""
    table_names = (
        f"{table.name}_{uuid.uuid4().hex[:8]}" for table in LOG_TABLES.values()
    )
    location = new_scratch_dir(spark, "user-tables")
    return user_activity_patterns(
        publish_logs(*read_logs(spark, data_dir), *table_names, location)
    )


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, completeness and cardinality of every column in both logs."""
    profiles = {
        log_name: audits.profile_columns(
            read_table(spark, data_dir, table).select(*table.types)
        )
        for log_name, table in LOG_TABLES.items()
    }
    return union_with_label("log", profiles)


def feed_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed log, adding each event's delivery count and first load time."""
    return audits.deduplicate_events(read_feed(spark, data_dir).select(*FEED.types))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that arrived too late for the alert check, the morning reports and the mart."""
    return audits.count_late_arrivals(*read_logs(spark, data_dir))


def templated_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an analyst's parameterized SQL for views, likes and CTR per user in the A/A week."""
    first_arm, second_arm = defaults.AA_PAIR
    parameters = {
        "since": defaults.AA_WEEK.start,
        "until": defaults.AA_WEEK.end,
        "first_arm": first_arm,
        "second_arm": second_arm,
    }
    return run_sql(spark, USER_CTR_EXTRACT, parameters, data_dir=data_dir)
