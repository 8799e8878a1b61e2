"""Streaming results for all registered experiments."""

import time
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.actions import FEED_LOG
from metricmill.functions.numeric import sum_aggregates
from metricmill.operators.reshape import union_by_name
from metricmill.plans.experiments.registered import (
    UNIT_KEY,
    ExperimentSchedule,
    ctr_tests,
    experiment_units,
)
from metricmill.plans.experiments.units import CTR, with_ctr
from metricmill.storage.tables import UpsertTable
from metricmill.storage.workspace import cached, materialize
from metricmill.streaming.job import BYTES_PER_BATCH, RunningJob, StreamingJob

UNIT_SCHEMA = (
    "experiment_id bigint, arm string, user_id bigint, exp_group int, likes bigint, views bigint, "
    "ctr double"
)
TEST_SCHEMA = (
    "experiment_id bigint, n_control bigint, n_treatment bigint, mean_control double, "
    "mean_treatment double, t_stat double, p_value double"
)

# Refresh interval for the schedule, which is stored in the shared directory where files may expire.
SCHEDULE_SECONDS = 3600


class ExperimentStream(StreamingJob):
    """Maintains per-user counters and reruns Welch's t-test on CTR for each experiment in a batch.

    Experiments are loaded when the query starts. An experiment registered later only counts rows
    that arrive after the next restart.
    """

    logs = (FEED_LOG,)
    columns = ("user_id", "time", "action", "exp_group")

    def __init__(
        self, spark: SparkSession, output: str, experiments: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self.experiments = experiments
        self.units = UpsertTable(spark, f"{output}/units", UNIT_SCHEMA, UNIT_KEY)
        self.tests = UpsertTable(
            spark, f"{output}/tests", TEST_SCHEMA, ["experiment_id"]
        )
        self._schedule: ExperimentSchedule | None = None
        self._scheduled_at = 0.0

    def start(
        self,
        data_dir: str,
        every: str | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> RunningJob:
        self._schedule = None
        return super().start(data_dir, every, bytes_per_batch)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        schedule = self._current_schedule()
        # Only open-ended experiments need a second pass over the batch, to find its dates.
        with cached(batch) if schedule.is_open_ended else nullcontext():
            batch_units = materialize(experiment_units(batch, schedule))
        # The collect is bounded by the number of registered experiments and enables filter pushdown.
        experiment_ids = [
            row[0] for row in batch_units.select("experiment_id").distinct().collect()
        ]
        is_affected = F.col("experiment_id").isin(experiment_ids)
        previous_units = self.units.read(before_batch=batch_id).filter(is_affected)
        merged_units = materialize(
            union_by_name(
                previous_units, batch_units.withColumn("changed", F.lit(True))
            )
            .groupBy(*UNIT_KEY, "exp_group")
            .agg(*sum_aggregates(*CTR.counters), F.bool_or("changed").alias("changed"))
            .transform(with_ctr)
        )
        self.units.upsert(merged_units.filter("changed").drop("changed"), batch_id)
        # Every affected experiment has units, so no placeholder rows are needed from the registry.
        self.tests.upsert(ctr_tests(merged_units, self.experiments.limit(0)), batch_id)

    def result(self) -> DataFrame:
        tested_df = self.tests.read()
        untested_df = self.experiments.join(tested_df, "experiment_id", "left_anti")
        return union_by_name(
            tested_df, ctr_tests(self.units.read(before_batch=0), untested_df)
        )

    def _current_schedule(self) -> ExperimentSchedule:
        now = time.monotonic()
        if self._schedule is None or now - self._scheduled_at >= SCHEDULE_SECONDS:
            self._schedule, self._scheduled_at = (
                ExperimentSchedule.of(self.experiments),
                now,
            )
        return self._schedule
