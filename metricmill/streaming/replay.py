"""Backtest a streaming job by replaying stored logs in multiple micro-batches.

Spark's file source reads whole files in the order they appear. The columns the job needs are
therefore staged once, range-partitioned into spans by ``loaded_at``, and moved into a landing
directory one span at a time. The job sees bounded batches in arrival order regardless of the source
file layout. An interrupted replay resumes from the landing directory and the job's checkpoint.

State is evicted only between batches, so a batch holds the state entries for all its rows at once.
For jobs with expiring state, a longer log therefore produces more batches rather than larger ones.
"""

import math
import uuid

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.functions.times import HOUR, slot_number
from metricmill.operators.reshape import union_with_label
from metricmill.settings import STATE_PER_TASK, estimate_num_tasks
from metricmill.sources.schemas import LOG_TABLES
from metricmill.sources.tables import log_columns_ddl, read_table
from metricmill.storage import files
from metricmill.storage.tables import list_partition_values
from metricmill.streaming.job import BYTES_PER_BATCH, StreamingJob

# Ensures that the job carries state across batches even when the logs are small.
MIN_BATCHES = 3

# Marks a staged copy as fully written.
COMPLETION_MARKER = "_complete"


def replay(
    job: StreamingJob, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Start or resume a replay of the full logs and return the job's final result.

    A resumed replay reuses the rows and batch boundaries of the original run.
    """
    spark = job.spark
    landing_dir = f"{job.output}/landing"
    staging_dir = _find_staged_copy(job) or _stage_replay_batches(
        job, data_dir, bytes_per_batch
    )
    files.make_folder(spark, landing_dir)
    reader = spark.readStream.schema(f"{log_columns_ddl(job.columns)}, log string")
    events = reader.parquet(landing_dir, recursiveFileLookup=True)

    resume_span = max(map(int, files.list_names(spark, landing_dir)), default=0)
    for span in sorted(map(int, list_partition_values(spark, staging_dir, "span"))):
        if span >= resume_span:
            src_dir = f"{staging_dir}/span={span}"
            dst_dir = f"{landing_dir}/{span}"
            files.make_folder(spark, dst_dir)
            for name in files.list_data_files(spark, src_dir) - files.list_data_files(
                spark, dst_dir
            ):
                files.move(spark, f"{src_dir}/{name}", f"{dst_dir}/{name}")
            job.consume(events).awaitTermination()
    job.finish()
    return job.result()


def _find_staged_copy(job: StreamingJob) -> str | None:
    for name in files.list_names(job.spark, f"{job.output}/copies"):
        if COMPLETION_MARKER in files.list_names(
            job.spark, f"{job.output}/copies/{name}"
        ):
            return f"{job.output}/copies/{name}"
    if "checkpoint" in files.list_names(job.spark, job.output):
        raise ValueError(f"{job.output} belongs to a live stream that has already run")
    return None


def _stage_replay_batches(
    job: StreamingJob, data_dir: str, bytes_per_batch: int
) -> str:
    """Stage the logs as spans with similar row counts, one per ``bytes_per_batch`` of input.

    More spans are used if needed to bound the job's state. Each file is sized for a single task.
    """
    spark = job.spark
    tables = {log: LOG_TABLES[log] for log in job.logs}
    paths = [table.path(data_dir) for table in tables.values()]
    files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    total_bytes = files_df.agg(total("length")).first()[0]
    num_spans = max(MIN_BATCHES, math.ceil(total_bytes / bytes_per_batch))

    logs = {log: read_table(spark, data_dir, table) for log, table in tables.items()}
    arrival = (
        F.coalesce(F.unix_micros("loaded_at"), F.lit(0)).cast("double").alias("arrival")
    )
    # Co-locate each user's rows for an hour so the task that reads them can pre-aggregate them.
    user_hour_hash = F.hash("user_id", slot_number("loaded_at", HOUR)).alias("visit")
    events = union_with_label("log", logs).select(
        *job.columns, "log", arrival, user_hour_hash
    )
    num_rows = events.count()
    rows_per_task = math.ceil(STATE_PER_TASK.get(spark) / max(1, job.expiring_entries))
    if job.expiring_entries:
        num_spans = max(
            num_spans,
            math.ceil(num_rows / (rows_per_task * _get_state_parallelism(spark))),
        )
    quantiles = [i / num_spans for i in range(1, num_spans)]
    bounds = events.agg(
        F.percentile_approx("arrival", quantiles, 10 * num_spans)
    ).first()[0] or [0.0]
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="arrival", outputCol="span"
    ).transform(events)

    staging_dir = f"{job.output}/copies/{uuid.uuid4().hex}"
    spans_df = bucketed_df.withColumn("span", F.col("span").cast("int")).drop("arrival")
    tasks_per_span = math.ceil(estimate_num_tasks(spark, num_rows) / num_spans)
    partition_id = F.col("span") * tasks_per_span + F.pmod("visit", tasks_per_span)
    output_df = spans_df.repartitionById(num_spans * tasks_per_span, partition_id).drop(
        "visit"
    )
    output_df.write.option("maxRecordsPerFile", rows_per_task).parquet(
        staging_dir, partitionBy="span"
    )
    files.make_folder(spark, f"{staging_dir}/{COMPLETION_MARKER}")
    return staging_dir


def _get_state_parallelism(spark: SparkSession) -> int:
    """Return the state partition count, capped at the core count as extra ones add no memory."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    return min(int(partitions), cores) if partitions.isdigit() else cores
