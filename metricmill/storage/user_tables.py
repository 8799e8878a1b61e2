"""Catalog tables of event logs, bucketed and sorted by user."""

import math
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.errors import ValidationError
from metricmill.settings import ROWS_PER_TASK, get_max_parallelism
from metricmill.sources.checks import validate_schema
from metricmill.sources.schemas import TableSchema
from metricmill.storage import files

# Table property listing the accounts whose row count exceeds the target bucket size.
SKEWED_ACCOUNTS_PROPERTY = "metricmill.busyAccounts"

# Table properties recording the bucket count and schema.
BUCKETS = "metricmill.buckets"
COLUMNS = "metricmill.columns"


@dataclass(frozen=True)
class BucketedUserTable:
    """A log stored as a catalog table, bucketed by ``user_id`` so per-user queries avoid a shuffle.

    Each bucket is read by one task, so a shared account or a bot would cause a straggler. These
    skewed accounts are recorded in a table property and spread across multiple tasks on write and,
    in ``per_user``, on read.
    """

    spark: SparkSession
    name: str
    table: TableSchema

    def publish(self, log: DataFrame, location: str, num_buckets: int) -> None:
        """Replace the table's contents with ``log``.

        Rows are written to a new directory under ``location``, and the table is pointed at it only
        after the row count is validated. Old directories are kept for in-flight queries. Unless the
        bucket count or schema changes, the swap is atomic, so readers never see a missing table.
        """
        exists = self.spark.catalog.tableExists(self.name)
        properties = self._properties() if exists else {}
        if exists and SKEWED_ACCOUNTS_PROPERTY not in properties:
            raise ValueError(
                f"the table {self.name} exists and was not published by this job"
            )
        df = log.select(*self.table.types)
        expected_count = df.count()
        salt_counts = _find_skewed_accounts(df, expected_count, num_buckets)

        version = uuid.uuid4().hex
        staging_table = f"{self.name}_{version}"
        version_dir = files.qualify_path(
            self.spark, f"{location}/{self.table.name}/{version}"
        )
        writer = _repartition_by_bucket(df, num_buckets, salt_counts).write.bucketBy(
            num_buckets, "user_id"
        )
        try:
            writer.sortBy("user_id", "time").saveAsTable(
                staging_table, "parquet", path=version_dir
            )
            actual_count = self.spark.table(staging_table).count()
        finally:
            self._forget(staging_table)
        if actual_count != expected_count:
            raise ValidationError(
                f"{self.name}: {actual_count} rows were stored of {expected_count}"
            )
        if (properties.get(BUCKETS), properties.get(COLUMNS)) == (
            str(num_buckets),
            self.table.ddl,
        ):
            self._alter("LOCATION :value", version_dir)
            self._note_busy(salt_counts)
            return
        self._forget(self.name)
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({self.table.ddl}) USING parquet "
            f"CLUSTERED BY (user_id) SORTED BY (user_id, time) INTO {num_buckets:d} BUCKETS "
            f"LOCATION :folder TBLPROPERTIES ('{SKEWED_ACCOUNTS_PROPERTY}' = :busy, "
            f"'{BUCKETS}' = '{num_buckets:d}', '{COLUMNS}' = '{self.table.ddl}')",
            args={
                "name": self.name,
                "folder": version_dir,
                "busy": " ".join(map(str, salt_counts)),
            },
        )

    def catch_up(self, log: DataFrame) -> int:
        """Append log rows loaded after the table's latest ``loaded_at`` and return their count.

        Only new rows are shuffled and written, as additional files in the existing buckets, and
        reruns are idempotent. Raises ``ValidationError`` before writing if the table's row count
        differs from the log's up to that timestamp, e.g. after a backdated delivery or a partial
        write. Use ``publish`` to repair the table, which also compacts its files.
        """
        num_buckets = int(self._properties().get(BUCKETS, 0))
        if not num_buckets:
            raise ValueError(
                f"the table {self.name} must be published by this job first"
            )
        self.spark.catalog.refreshTable(self.name)
        existing_count, max_loaded_at = (
            self.read().agg(F.count("*"), F.unix_micros(F.max("loaded_at"))).first()
        )
        df = log.select(*self.table.types)
        is_new = (
            F.col("loaded_at") > F.timestamp_micros(F.lit(max_loaded_at))
            if existing_count
            else F.lit(True)
        )
        expected_count, new_count = df.agg(F.count("*"), F.count_if(is_new)).first()
        if expected_count - new_count != existing_count:
            raise ValidationError(
                f"{self.name} holds {existing_count} rows, but the log {expected_count - new_count} that are as old"
            )
        if new_count:
            new_df = df.filter(is_new)
            bucketed_df = _repartition_by_bucket(
                new_df,
                num_buckets,
                _find_skewed_accounts(new_df, new_count, num_buckets),
            )
            bucketed_df.write.insertInto(self.name)
        if (actual_count := self.read().count()) != expected_count:
            raise ValidationError(
                f"{self.name}: {actual_count} rows were stored of {expected_count}"
            )
        self._note_busy(_find_skewed_accounts(df, expected_count, num_buckets))
        return new_count

    def read(self) -> DataFrame:
        """Read the log's declared columns, raising if any is missing or has the wrong type."""
        df = self.spark.table(self.name)
        validate_schema(dict(df.dtypes), self.table, f"the table {self.name}")
        return df.select(*self.table.types)

    def busy_accounts(self) -> list[int] | None:
        """Return the skewed account ids, or ``None`` if this job did not publish the table."""
        property_value = self._properties().get(SKEWED_ACCOUNTS_PROPERTY)
        return (
            None if property_value is None else list(map(int, property_value.split()))
        )

    def per_user(self, query: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Run a query that processes each user independently.

        Regular accounts use a bucketed scan; skewed accounts use a scan split across tasks.
        """
        df = self.read()
        skewed_ids = self.busy_accounts()
        user_id = F.col("user_id")
        if not skewed_ids:
            return query(df)
        # The no-op OR avoids a bucketed scan: Spark does not treat a derived column as a bucket key.
        skewed_df = df.filter(user_id.isin(skewed_ids)).withColumn(
            "user_id", user_id.bitwiseOR(0)
        )
        return query(
            df.filter(~user_id.isin(skewed_ids) | user_id.isNull())
        ).unionByName(query(skewed_df))

    def _properties(self) -> dict[str, str]:
        properties_df = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": self.name}
        )
        return dict(properties_df.collect())

    def _note_busy(self, skewed_ids: Iterable[int]) -> None:
        """Record the skewed accounts. A stale list affects only the query plan, not the results."""
        self._alter(
            f"TBLPROPERTIES ('{SKEWED_ACCOUNTS_PROPERTY}' = :value)",
            " ".join(map(str, skewed_ids)),
        )

    def _alter(self, clause: str, value: str) -> None:
        sql_args = {"name": self.name, "value": value}
        self.spark.sql(f"ALTER TABLE IDENTIFIER(:name) SET {clause}", args=sql_args)
        self.spark.catalog.refreshTable(self.name)

    def _forget(self, name: str) -> None:
        """Drop one of this job's external tables from the catalog, keeping its data files."""
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def estimate_num_buckets(spark: SparkSession, row_count: int) -> int:
    """Estimate the bucket count needed to use the whole cluster and fit each bucket in one task."""
    num_buckets = max(
        get_max_parallelism(spark), math.ceil(row_count / ROWS_PER_TASK.get(spark))
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _find_skewed_accounts(
    df: DataFrame, row_count: int, num_buckets: int
) -> dict[int, int]:
    """Map each account that exceeds the target bucket size to the number of salts it needs.

    There are always fewer such accounts than buckets.
    """
    target_size = max(row_count / num_buckets, ROWS_PER_TASK.get(df.sparkSession))
    counts_df = df.filter("user_id IS NOT NULL").groupBy("user_id").count()
    skewed_counts = counts_df.filter(F.col("count") > target_size).collect()
    return {
        user_id: math.ceil(count / target_size)
        for user_id, count in sorted(skewed_counts)
    }


def _repartition_by_bucket(
    df: DataFrame, num_buckets: int, salt_counts: dict[int, int]
) -> DataFrame:
    """Repartition to one task and file per bucket, salting skewed accounts across several tasks."""
    partition_key = user_id = F.col("user_id")
    if salt_counts:
        num_salts = F.map_from_arrays(
            F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
        )[user_id]
        salted_key = F.xxhash64(
            user_id, F.pmod(F.xxhash64("time", "loaded_at"), num_salts)
        )
        partition_key = F.when(user_id.isin(list(salt_counts)), salted_key).otherwise(
            user_id
        )
    return df.repartition(num_buckets, partition_key)
