"""Tests for log ingestion: schema validation, date-partitioned storage, SQL templates and JDBC."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from metricmill import Period, SchemaError, ValidationError, commands
from metricmill.operators.reshape import union_by_name
from metricmill.plans.logs.load import store_logs
from metricmill.plans.mart.queries import daily_mart_load
from metricmill.plans.mart.sql import DAILY_MART_LOAD
from metricmill.sources.checks import MISSING_COLUMN_SENTINELS, read_validated_logs
from metricmill.sources.database import read_database_log
from metricmill.sources.schemas import FEED, MESSAGES
from metricmill.sources.tables import read_feed, read_logs
from metricmill.sources.templated_sql import run_sql
from metricmill.streaming.queries import stream_user_lifespan
from metricmill.streaming.sql import STREAM_USER_LIFESPAN
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import to_arrow_table, make_event, frame, logs, write_part


def test_reports_missing_and_mistyped_columns_before_writing(spark, tmp_path, output):
    write_part(tmp_path, FEED, [make_event(1, "2023-03-01")])
    invalid_table = to_arrow_table(MESSAGES, []).drop_columns(["receiver_id", "age"])
    pq.write_table(
        invalid_table.append_column("age", pa.array([], pa.string())),
        MESSAGES.path(tmp_path),
    )
    with pytest.raises(
        SchemaError, match="receiver_id is missing; column age is string, not int"
    ):
        commands.load_logs(spark, str(tmp_path), output)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("column", "kind", "problem"),
    [("action", None, "is missing"), ("age", pa.string(), "is string, not int")],
)
def test_schema_error_identifies_invalid_file(
    spark, tmp_path, output, column, kind, problem
):
    rows = [make_event(1, "2023-03-01")]
    for table in (FEED, FEED, MESSAGES):
        write_part(tmp_path, table, rows)
    invalid_table = to_arrow_table(FEED, rows).drop_columns(column)
    if kind:
        invalid_table = invalid_table.append_column(column, pa.nulls(1, kind))
    pq.write_table(invalid_table, Path(FEED.path(tmp_path), "late delivery.parquet"))
    with pytest.raises(
        SchemaError, match=f"delivery.parquet: column {column} {problem}"
    ):
        commands.load_logs(spark, str(tmp_path), output)
    assert not Path(output).exists()


@pytest.mark.parametrize("column", ["user_id", "time", "age"])
def test_detects_missing_column_when_filename_has_special_characters(
    spark, tmp_path, column
):
    rows = [make_event(1, "2023-03-01")]
    for table in (FEED, MESSAGES):
        write_part(tmp_path, table, rows)
    invalid_table = to_arrow_table(FEED, rows).drop_columns(column)
    pq.write_table(invalid_table, Path(FEED.path(tmp_path), "50% [retry].parquet"))
    with pytest.raises(
        SchemaError, match=rf"50% \[retry\].parquet: column {column} is missing"
    ):
        read_validated_logs(spark, str(tmp_path))


def test_validation_accepts_null_columns_sentinel_values_and_extra_columns(
    spark, tmp_path
):
    write_part(tmp_path, MESSAGES, [])
    write_part(tmp_path, FEED, [])
    table = to_arrow_table(
        FEED,
        [make_event(1, "2023-03-01", None, age=int(MISSING_COLUMN_SENTINELS["int"]))],
    )
    for name, note in (("a", 1), ("b", "text")):
        extended_table = table.append_column("note", pa.array([note]))
        pq.write_table(extended_table, Path(FEED.path(tmp_path), f"{name}.parquet"))
    assert read_validated_logs(spark, str(tmp_path))[0].count() == 2


def test_load_logs_is_idempotent_and_output_can_replace_raw_logs(
    spark, awkward_dir, output
):
    first_run, second_run = (
        collect_rows(commands.load_logs(spark, awkward_dir, output)) for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    for raw_df, stored_df in zip(
        read_logs(spark, awkward_dir), read_logs(spark, output)
    ):
        assert_same_rows(
            collect_rows(stored_df.drop("event_date")), collect_rows(raw_df)
        )
    assert_matches_sql(daily_mart_load(spark, output), DAILY_MART_LOAD, awkward_dir)
    assert_matches_sql(
        stream_user_lifespan(spark, output), STREAM_USER_LIFESPAN, awkward_dir
    )


def test_rejects_partition_overwrite_that_would_lose_rows(spark, output):
    rows = [make_event(user, "2023-03-01") for user in range(3)]
    store_logs(*logs(spark, rows), output)
    with pytest.raises(ValidationError, match="lacks stored rows of 2023-03-01"):
        store_logs(*logs(spark, rows[:1]), output)
    store_logs(*logs(spark, [make_event(1, "2023-03-02")]), output)
    assert read_feed(spark, output).count() == 4


NESTED_SQL = """
WITH likers AS (SELECT user_id FROM {db}.feed_actions WHERE action = :action) -- it's {db}.nothing
SELECT count(*) AS n, '{db}.kept {braces}' AS note FROM (SELECT * FROM {db}.`feed_actions`)
WHERE user_id IN (SELECT user_id FROM likers) AND array_contains(:users, user_id)
"""


@pytest.fixture
def small_dir(tmp_path):
    rows = [
        make_event(1, "2023-03-01", "like"),
        make_event(1, "2023-03-01"),
        make_event(2, "2023-03-01"),
    ]
    write_part(tmp_path, FEED, rows)
    return str(tmp_path)


def test_resolves_db_placeholder_in_subqueries_but_not_in_literals_or_comments(
    spark, small_dir
):
    parameters = {"action": "like", "users": [1, 2]}
    expected = [(2, "{db}.kept {braces}")]
    assert (
        run_sql(spark, NESTED_SQL, parameters, data_dir=small_dir).collect() == expected
    )

    spark.sql("CREATE DATABASE warehouse_copy")
    read_feed(spark, small_dir).write.saveAsTable("warehouse_copy.feed_actions")
    assert (
        run_sql(spark, NESTED_SQL, parameters, database="warehouse_copy").collect()
        == expected
    )
    assert not any(table.isTemporary for table in spark.catalog.listTables())


# Synthetic SQL injection payloads.
@pytest.mark.parametrize(
    "action", ["x' OR '1' = '1", "x\\' OR true --", "{db}.feed_actions"]
)
def test_parameters_are_not_interpreted_as_sql(spark, small_dir, action):
    result_df = run_sql(
        spark, NESTED_SQL, {"action": action, "users": [1, 2]}, data_dir=small_dir
    )
    assert result_df.first()["n"] == 0


def test_rejects_unknown_table(spark, small_dir):
    with pytest.raises(ValueError, match="unknown table clicks"):
        run_sql(spark, "SELECT * FROM {db}.clicks", data_dir=small_dir)


def test_jdbc_partitions_cover_period_without_gaps_or_overlap(
    spark, configure, monkeypatch
):
    configure({"spark.sql.session.timeZone": "UTC"})
    times = [
        "02-28 23:59:59",
        "03-01 00:00",
        "03-01 03:25:42",
        "03-02 23:59:59.5",
        "03-03 00:00",
    ]
    feed_df = frame(
        spark,
        FEED,
        [make_event(user, f"2023-{time}") for user, time in enumerate(times)],
    )
    source_df = feed_df.withColumn("user_id", feed_df.user_id.cast("decimal(20, 0)"))

    def fake_jdbc(reader, url, table, predicates, properties):
        return union_by_name(*map(source_df.where, predicates))

    # No database is contacted: the URL is a placeholder and the stub filters a DataFrame.
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    period = Period(date(2023, 3, 1), date(2023, 3, 2))
    log_df = read_database_log(
        spark, "jdbc:example://db", "feed", FEED, period, slices_per_day=7
    )
    assert dict(log_df.dtypes) == FEED.types
    assert sorted(row["user_id"] for row in log_df.collect()) == [1, 2, 3]


def test_imports_feed_and_message_logs_over_jdbc(spark, configure, monkeypatch, output):
    configure({"spark.sql.session.timeZone": "UTC"})
    rows = [
        make_event(1, "2023-03-01 10:00"),
        make_event(2, "2023-03-01 23:00"),
        make_event(3, "2023-03-02"),
    ]
    source_tables = {
        table.name: frame(spark, table, rows) for table in (FEED, MESSAGES)
    }

    def fake_jdbc(reader, url, table, predicates, properties):
        return source_tables[table].filter(" OR ".join(predicates))

    # No database is contacted: the URL is a placeholder and the stub filters a DataFrame.
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    period = Period(date(2023, 3, 1), date(2023, 3, 1))
    summary_df = commands.import_logs(spark, "jdbc:example://db", output, period)
    assert dict(summary_df.select("log", "num_rows").collect()) == {
        "feed": 2,
        "message": 2,
    }
