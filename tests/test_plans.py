"""Test the physical plan properties that determine whether queries scale."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from metricmill import Period
from metricmill.catalog import get_builtin_queries
from metricmill.periods import within
from metricmill.plans.logs.audits import deduplicate_events
from metricmill.plans.logs.load import store_logs
from metricmill.plans.logs.sql import FEED_DISTINCT_EVENTS
from metricmill.settings import ROWS_PER_TASK
from metricmill.sources.schemas import FEED
from metricmill.sources.tables import read_feed
from tests.compare import assert_matches_sql
from tests.counters import run_and_sum_metric
from tests.tables import at, make_event, frame, logs, write_part

QUERIES = get_builtin_queries()


@pytest.fixture
def final_plan(spark, sample_dir, capsys):
    """Provide a function that runs a built-in query and returns its final physical plan nodes."""

    def explain(name):
        result = QUERIES[name](spark, sample_dir)
        result.collect()
        result.explain("formatted")
        tree, details = capsys.readouterr().out.split("\n\n", 1)
        final_node_ids = set(
            re.findall(r"\((\d+)\)", tree.split("== Initial Plan ==")[0])
        )
        nodes = re.findall(r"^\((\d+)\) (.*?)\n\n", details, re.DOTALL | re.MULTILINE)
        return [node for node_id, node in nodes if node_id in final_node_ids]

    return explain


def find_parquet_scans(plan, table):
    return [node for node in plan if node.startswith("Scan parquet") and table in node]


@pytest.mark.parametrize(
    "name",
    [
        "active_users_by_period",
        "activity_cube",
        "alert_threshold_sweep",
        "bootstrap_difference_interval",
        "experiment_cumulative_test",
        "feed_daily_kpis",
        "linearized_user_likes",
        "smoothed_user_ctr",
        "top_active_users",
        "user_day_activity",
        "weekly_arm_pair_tests",
    ],
)
def test_each_log_is_scanned_once_without_cross_joins(final_plan, name):
    plan = final_plan(name)
    assert len(find_parquet_scans(plan, "feed_actions")) == 1
    assert len(find_parquet_scans(plan, "message_actions")) <= 1
    forbidden = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    assert not [node for node in plan if node.startswith(forbidden)]


@pytest.mark.parametrize(
    "name", ["smoothed_user_ctr", "experiment_before_after", "templated_sql_query"]
)
def test_scan_uses_predicate_pushdown_and_column_pruning(final_plan, name):
    (scan,) = find_parquet_scans(final_plan(name), "feed_actions")
    for pushed_filter in (
        "GreaterThanOrEqual(time",
        "LessThanOrEqual(time",
        "In(exp_group",
    ):
        assert pushed_filter in scan
    assert "struct<user_id:bigint,time:timestamp,action:string,exp_group:int>" in scan


def test_experiments_join_user_days_on_arm_and_date(final_plan):
    plan = final_plan("experiment_user_ctr")
    (join,) = [node for node in plan if "Join" in node.partition("\n")[0]]
    assert re.search(r"Left keys \[2\]: \[exp_group#\d+, date#\d+\]", join)
    assert (
        sum(node.startswith("HashAggregate") for node in plan[: plan.index(join)]) == 2
    )


def test_scorecard_reuses_materialized_feed_user_days(final_plan):
    plan = final_plan("experiment_scorecard")
    assert (
        not find_parquet_scans(plan, "feed_actions")
        and len(find_parquet_scans(plan, "message_actions")) == 1
    )


def test_events_per_task_stay_bounded_as_log_grows(spark, configure, capsys):
    configure({ROWS_PER_TASK.key: 500, "spark.sql.shuffle.partitions": 2})
    for size in (2000, 8000):
        log = spark.range(size + 10).select(
            (F.col("id") % 2).alias("user_id"),
            F.timestamp_seconds(F.col("id") % size).alias("time"),
            F.timestamp_seconds("id").alias("loaded_at"),
        )
        events = deduplicate_events(log)
        per_task = events.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("copies")
        )
        _, event_counts, copy_counts = zip(*per_task.collect())
        assert (sum(event_counts), sum(copy_counts)) == (size, size + 10)
        assert max(event_counts) < 600

    events.explain()
    assert "Aggregate" not in capsys.readouterr().out.rpartition("Exchange")[2]


def test_deduplication_shuffles_once_with_fewer_bytes_than_hashing_all_columns(
    spark, configure
):
    configure({ROWS_PER_TASK.key: 5000})
    # Synthetic sessions of eight events each.
    rng = random.Random(1)
    start = at("2023-03-01")
    rows = []
    for user in range(5000):
        attrs = {"age": rng.randrange(90), "exp_group": rng.randrange(5)}
        attrs |= {
            name: f"{name} {rng.randrange(9)}" for name in ("os", "source", "country")
        }
        rows += [
            make_event(user, start + timedelta(seconds=9 * user + n), **attrs)
            for n in range(8)
        ]
    log = frame(spark, FEED, rows)

    assert run_and_sum_metric(deduplicate_events(log), "shuffleRecordsWritten") == len(
        rows
    )
    baseline_bytes = run_and_sum_metric(
        log.repartition(10, *log.columns), "shuffleBytesWritten"
    )
    assert (
        run_and_sum_metric(deduplicate_events(log), "shuffleBytesWritten")
        < 0.7 * baseline_bytes
    )


@pytest.mark.parametrize("size", [0, 6000])
def test_deduplication_handles_skewed_users_and_edge_case_events(
    spark, tmp_path, configure, size
):
    configure({ROWS_PER_TASK.key: 500})
    # Synthetic rows: a quarter have a null user, a quarter share one user, and all arrive twice.
    rng = random.Random(2)
    start = at("2023-03-01")
    rows = []
    for i in range(size // 2):
        user = rng.choice([None, -1, rng.randrange(900), rng.randrange(900)])
        time = start + timedelta(microseconds=i) if i % 50 else None
        row = make_event(user, time, rng.choice([None, "", "view", "View"]))
        rows += [row, row | {"loaded_at": start + timedelta(days=rng.choice([-1, 1]))}]
    write_part(tmp_path, FEED, rows)

    events = deduplicate_events(read_feed(spark, str(tmp_path)))
    assert_matches_sql(events, FEED_DISTINCT_EVENTS, str(tmp_path))
    per_task = events.groupBy(F.spark_partition_id()).agg(F.sum("copies")).collect()
    assert all(input_count < 600 for _, input_count in per_task)


def test_period_filter_prunes_partitions(spark, output, capsys):
    store_logs(
        *logs(spark, [make_event(1, "2023-03-01"), make_event(1, "2023-03-02")]), output
    )
    day_df = within(
        read_feed(spark, output), Period(date(2023, 3, 2), date(2023, 3, 2))
    )
    day_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2023-03-02", capsys.readouterr().out
    )
    assert day_df.count() == 1
