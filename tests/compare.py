"""Helpers for comparing Spark results with DuckDB results over the same files."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}

# P-values can be as small as 1e-300, so they are compared with effectively no absolute tolerance.
P_VALUE_COLUMNS = {"p_value", "linearized_p", "ctr_p", "split_p", "effect_p"}


def run_duckdb(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[dict]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        names = result.columns
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(names, types)), [
            dict(zip(names, row)) for row in result.fetchall()
        ]


def duckdb_rows(sql: str, data_dir: str) -> list[dict]:
    return run_duckdb(sql, data_dir)[1]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    rows = df.toArrow().to_pylist()
    return [{name: normalize(value) for name, value in row.items()} for row in rows]


def read_stored_rows(output: Path | str, table: str) -> list[dict]:
    """Read the rows of a job's output table without using Spark."""
    return pq.read_table(Path(output, table)).to_pylist()


def list_files_by_partition(table_path: str) -> dict[str, list[str]]:
    """List the file names in each partition. Spark generates new names on every rewrite."""
    partition_dirs = (path for path in Path(table_path).iterdir() if path.is_dir())
    return {
        path.name: sorted(file.name for file in path.iterdir())
        for path in partition_dirs
    }


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> list:
        names = sorted(row, key=lambda name: (name in float_cols, name))
        return [(row[name] is not None, row[name]) for name in names]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row.keys() == expected_row.keys()
            assert all(
                _close(name, actual_row[name], expected_row[name])
                for name in actual_row
            ), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    expected_schema, expected_rows = run_duckdb(sql, data_dir)
    assert df.dtypes == expected_schema
    assert_same_rows(collect_rows(df), expected_rows)


def _close(name: str, actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        abs_tol = 1e-300 if name in P_VALUE_COLUMNS else 1e-9
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=abs_tol)
    return actual == expected
