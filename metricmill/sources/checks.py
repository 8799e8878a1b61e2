"""Validate inputs against their declared schemas.

All file access goes through Spark's reader, so any path Spark can read can be validated.
"""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from metricmill.errors import SchemaError
from metricmill.sources.schemas import LOG_TABLES, TableSchema
from metricmill.sources.tables import read_logs, read_table

# One sentinel per log data type, chosen to fall outside the min/max range of almost any real file.
MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "string": "'\U0010ffff'",
    "timestamp": "TIMESTAMP '9999-01-01 00:00:00Z'",
}


def validate_schema(
    actual_types: Mapping[str, str], table: TableSchema, source: str
) -> None:
    """Raise a ``SchemaError`` naming the source and all missing or mistyped columns, if any."""
    errors = [
        (
            f"column {name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, expected_type in table.types.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table.name} in {source}: {'; '.join(errors)}")


def read_validated_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Validate untrusted files, then call ``read_logs``. Schema errors name the file and column.

    Schema merging detects type mismatches, but not columns missing from only some files, which
    would be read as nulls. A separate scan finds those files.
    """
    for table in LOG_TABLES.values():
        if not _merged_schema_matches(spark, [table.path(data_dir)], table):
            _bisect_invalid_file(
                spark, sorted(read_table(spark, data_dir, table).inputFiles()), table
            )
        for (file,) in _find_files_missing_columns(
            spark, data_dir, table
        ).toLocalIterator():
            _bisect_invalid_file(spark, [file], table)
    return read_logs(spark, data_dir)


def _merged_schema_matches(
    spark: SparkSession, paths: Sequence[str], table: TableSchema
) -> bool:
    """Return whether the merged schema, read on the executors, has all declared columns and types."""
    try:
        merged_df = spark.read.parquet(*paths, mergeSchema=True)
    except (PySparkException, Py4JJavaError):
        return False
    return table.types.items() <= set(merged_df.dtypes)


def _bisect_invalid_file(
    spark: SparkSession, files: Sequence[str], table: TableSchema
) -> None:
    """Bisect the files and raise on an invalid one. If it is unreadable, Spark's error propagates."""
    if len(files) == 1:
        validate_schema(
            dict(spark.read.parquet(_to_escaped_glob(*files)).dtypes),
            table,
            unquote(*files),
        )
    elif files:
        for half in (files[: len(files) // 2], files[len(files) // 2 :]):
            if not _merged_schema_matches(
                spark, list(map(_to_escaped_glob, half)), table
            ):
                _bisect_invalid_file(spark, half, table)


def _find_files_missing_columns(
    spark: SparkSession, data_dir: str, table: TableSchema
) -> DataFrame:
    """Find files that may be missing a column by using sentinels as column defaults.

    The sentinel filter is pushed down, so Parquet statistics let Spark skip valid files.
    """
    sentinels = {
        name: MISSING_COLUMN_SENTINELS[dtype] for name, dtype in table.types.items()
    }
    schema = StructType(
        [
            StructField(
                field.name,
                field.dataType,
                True,
                {"EXISTS_DEFAULT": sentinels[field.name]},
            )
            for field in StructType.fromDDL(table.ddl)
        ]
    )
    df = spark.read.schema(schema).parquet(table.path(data_dir))
    flagged_df = df.filter(
        " OR ".join(f"{name} = {value}" for name, value in sentinels.items())
    )
    return flagged_df.select("_metadata.file_path").distinct()


def _to_escaped_glob(uri: str) -> str:
    """Decode a file URI and escape glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
