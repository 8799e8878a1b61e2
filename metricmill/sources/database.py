"""Read a log from a database over JDBC. The driver JAR must be on Spark's classpath."""

import itertools
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.periods import Period
from metricmill.sources.checks import validate_schema
from metricmill.sources.schemas import TableSchema


def read_database_log(
    spark: SparkSession,
    url: str,
    relation: str,
    table: TableSchema,
    period: Period,
    properties: Mapping[str, str] | None = None,
    slices_per_day: int = 24,
) -> DataFrame:
    """Read a log for ``period`` in parallel ``time`` partitions and cast to the declared types.

    ``relation`` is a table name, or a parenthesized subquery that aliases columns to the declared
    names. The connection must use UTC. Pass credentials in ``properties``.
    """
    predicates = _build_time_predicates(period, slices_per_day)
    raw_df = spark.read.jdbc(
        url, relation, predicates=predicates, properties=dict(properties or {})
    )
    typed_df = raw_df.select(
        *(
            F.col(name).cast(dtype)
            for name, dtype in table.types.items()
            if name in raw_df.columns
        )
    )
    validate_schema(dict(typed_df.dtypes), table, relation)
    return typed_df


def _build_time_predicates(period: Period, slices_per_day: int) -> list[str]:
    num_slices = ((period.last - period.first).days + 1) * slices_per_day
    bounds = (
        period.start + timedelta(days=i / slices_per_day) for i in range(num_slices + 1)
    )
    literals = (f"TIMESTAMP '{bound:%Y-%m-%d %H:%M:%S}'" for bound in bounds)
    return [
        f"time >= {start} AND time < {end}"
        for start, end in itertools.pairwise(literals)
    ]
