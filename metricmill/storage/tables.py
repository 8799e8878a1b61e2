"""Parquet tables with idempotent writes, so retries neither lose nor duplicate rows."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.periods import count_rows_by_date
from metricmill.settings import get_max_parallelism
from metricmill.storage import files
from metricmill.storage.workspace import cached, materialize


def replace_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Spark stages the files and swaps each partition in on commit, so an interrupted job leaves no
    partially written partition.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of a table's first partition column, parsed from directory names."""
    prefix = f"{column}="
    names = files.list_names(spark, path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def read_partitions(
    spark: SparkSession, schema: str, base_path: str, partitions: Sequence[str]
) -> DataFrame:
    """Read the given partition directories under ``base_path`` without listing the others."""
    reader = spark.read.schema(schema)
    if not partitions:
        return reader.parquet()
    return reader.option("basePath", base_path).parquet(
        *(f"{base_path}/{name}" for name in partitions)
    )


def publish(output: str, run_id: object, tables: Mapping[str, DataFrame]) -> None:
    """Write each table to ``output/<name>/run=<run_id>``. A rerun overwrites only its partition."""
    spark = next(iter(tables.values())).sparkSession
    run_col = F.lit(str(run_id))
    run_concurrently(
        spark,
        (
            partial(
                replace_partitions,
                df.withColumn("run", run_col),
                f"{output}/{name}",
                "run",
            )
            for name, df in tables.items()
        ),
    )


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by ``event_date``, so dates can be read or overwritten independently."""

    spark: SparkSession
    path: str
    schema: str

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        files.make_folder(self.spark, self.path)

    def dates(self) -> set[date]:
        """Return the dates of the existing partitions."""
        return set(
            map(
                date.fromisoformat,
                list_partition_values(self.spark, self.path, "event_date"),
            )
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for the given dates, or all partitions by default."""
        dates_to_read = (
            self.dates() if dates is None else self.dates().intersection(dates)
        )
        partitions = [f"event_date={day}" for day in sorted(dates_to_read)]
        return read_partitions(self.spark, self.schema, self.path, partitions).select(
            self._columns
        )

    def replace(self, rows: DataFrame, file_per_date: bool = True) -> None:
        """Overwrite whole date partitions. ``file_per_date`` suits aggregates, but not raw logs."""
        rows = rows.select(self._columns)
        if file_per_date:
            rows = rows.repartition(get_max_parallelism(self.spark), "event_date")
        replace_partitions(rows, self.path, "event_date")

    def register(self, name: str) -> None:
        """Create the catalog table if it does not exist and recover its partitions."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema}) "
            "USING parquet PARTITIONED BY (event_date) LOCATION :path",
            args={"name": name, "path": files.qualify_path(self.spark, self.path)},
        )
        self.spark.catalog.recoverPartitions(name)

    @property
    def _columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table that a stream upserts into once per micro-batch.

    Each batch writes only its changed rows to its own partition, so write cost scales with the
    change and replays are idempotent. Reads return the latest row per key. After ``max_changes``
    batches a full snapshot is written instead, which bounds the number of partitions to read.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    max_changes: int = 24

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. The input must have at most one row per key."""
        rows = rows.withColumn("batch", F.lit(batch_id))
        subdir = "changes"
        if len(self._live_batches(batch_id)["changes"]) >= self.max_changes:
            merged_df = self._latest(self._versions(batch_id).unionByName(rows))
            rows = merged_df.withColumn("batch", F.lit(batch_id))
            subdir = "snapshots"
        replace_partitions(rows, f"{self.path}/{subdir}", "batch")

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally as of just before ``before_batch``."""
        return self._latest(self._versions(before_batch))

    def last_batch(self) -> int:
        """Return the id of the last batch that wrote rows, or -1 if there is none."""
        live_batches = self._live_batches(None)
        return max(live_batches["snapshots"] + live_batches["changes"], default=-1)

    def _live_batches(self, before_batch: int | None) -> dict[str, list[int]]:
        def list_batch_ids(subdir: str) -> list[int]:
            batch_ids = map(
                int, list_partition_values(self.spark, f"{self.path}/{subdir}", "batch")
            )
            return sorted(
                n for n in batch_ids if before_batch is None or n < before_batch
            )

        snapshot_ids = list_batch_ids("snapshots")[-1:]
        change_ids = [
            n for n in list_batch_ids("changes") if n > max(snapshot_ids, default=-1)
        ]
        return {"snapshots": snapshot_ids, "changes": change_ids}

    def _versions(self, before_batch: int | None) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        snapshot_df, changes_df = (
            read_partitions(
                self.spark,
                schema,
                f"{self.path}/{subdir}",
                [f"batch={n}" for n in batch_ids],
            )
            for subdir, batch_ids in self._live_batches(before_batch).items()
        )
        return snapshot_df.unionByName(changes_df)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        ranked_df = versions_df.withColumn("_age", F.row_number().over(newest_first))
        return ranked_df.filter("_age = 1").drop("_age", "batch")


@dataclass(frozen=True)
class MergedTable:
    """Running totals per ``event_date``, updated incrementally by each micro-batch.

    Each date is double-buffered across two slots. A batch reads the slot last written by an earlier
    batch and overwrites the other, so a replay starts from the same totals and the table does not
    grow with the number of batches.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, partials: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch's partial aggregates and return the updated totals for its dates."""
        schema = f"{self.schema}, batch bigint, slot int"
        with cached(partials) as batch_df:
            stored_df = DailyTable(self.spark, self.path, schema).read(
                count_rows_by_date(batch_df)
            )
            previous_by_date = stored_df.filter(F.col("batch") < batch_id).groupBy(
                "event_date"
            )
            read_slots = dict(previous_by_date.agg(F.max_by("slot", "batch")).collect())
            partitions = [
                f"event_date={day}/slot={slot}" for day, slot in read_slots.items()
            ]
            previous_df = read_partitions(
                self.spark, schema, self.path, partitions
            ).select(batch_df.columns)
            merged_df = materialize(self.combine(previous_df.union(batch_df)))
        first_slot_in_use = F.col("event_date").isin(
            [day for day in read_slots if read_slots[day] == 0]
        )
        metadata_cols = {
            "batch": F.lit(batch_id).cast("long"),
            "slot": first_slot_in_use.cast("int"),
        }
        replace_partitions(
            merged_df.withColumns(metadata_cols), self.path, "event_date", "slot"
        )
        return merged_df
