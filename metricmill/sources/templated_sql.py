"""Run SQL templates that use ``{db}`` as a placeholder for the table location."""

import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.sources.schemas import EXPERIMENTS, FEED, MESSAGES
from metricmill.sources.tables import read_table

APP_TABLES = {table.name: table for table in (FEED, MESSAGES, EXPERIMENTS)}

# Match quoted text and comments first so placeholders inside them are not substituted.
_PLACEHOLDER = re.compile(
    r"""
      '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` | --[^\n]* | /\*.*?\*/
    | \{db\} \s* \. \s* `? (?P<table>\w+) `?
    """,
    re.VERBOSE | re.DOTALL,
)


def run_sql(
    spark: SparkSession,
    template: str,
    parameters: Mapping[str, Any] | None = None,
    *,
    data_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a Spark SQL template against a Parquet directory or a catalog database.

    Reference tables as ``{db}.feed_actions``, including in subqueries, and parameters as ``:name``.
    Spark binds parameters as values, which prevents SQL injection. Lists are bound as arrays for
    use with ``array_contains``.
    """
    if (data_dir is None) == (database is None):
        raise ValueError("give the tables' location as either data_dir or database")
    table_names = {match["table"] for match in _PLACEHOLDER.finditer(template)} - {None}
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in table_names}
    statement = _PLACEHOLDER.sub(
        lambda match: views.get(match["table"], match[0]), template
    )
    sql_args = {
        name: _to_sql_parameter(value) for name, value in (parameters or {}).items()
    }
    try:
        for name, view in views.items():
            _open_table(spark, name, data_dir, database).createTempView(view)
        return spark.sql(statement, args=sql_args)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def _open_table(
    spark: SparkSession, name: str, data_dir: str | None, database: str | None
) -> DataFrame:
    if data_dir is None:
        return spark.table(f"{database}.{name}")
    if name not in APP_TABLES:
        raise ValueError(
            f"unknown table {name}; the tables are {', '.join(APP_TABLES)}"
        )
    return read_table(spark, data_dir, APP_TABLES[name])


def _to_sql_parameter(value: Any) -> Any:
    return F.array(*map(F.lit, value)) if isinstance(value, list | tuple) else value
