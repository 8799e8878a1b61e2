"""Size thresholds that can be tuned per cluster through the Spark configuration.

They only select execution strategies and never cause rows to be dropped.
"""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that can be broadcast.
BROADCAST_BYTES = IntSetting("spark.metricmill.broadcastBytes", 64 * 1024 * 1024)

# Row count above which a skewed key is split across multiple tasks.
ROWS_PER_TASK = IntSetting("spark.metricmill.rowsPerTask", 1_000_000)

# Target maximum number of expiring state entries per task in one replay batch.
STATE_PER_TASK = IntSetting("spark.metricmill.statePerTask", 1_000_000)

# Below this many rows per task, launch overhead exceeds compute time in an iterative fit.
MIN_ROWS_PER_TASK = 20_000


def get_max_parallelism(spark: SparkSession) -> int:
    """Return a task count for the full cluster, even if dynamic allocation has scaled it down."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    num_partitions = int(shuffle_partitions) if shuffle_partitions.isdigit() else 0
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of tasks for an iterative computation over ``num_rows`` rows."""
    target_tasks = min(
        math.ceil(num_rows / MIN_ROWS_PER_TASK), get_max_parallelism(spark)
    )
    return max(1, target_tasks, math.ceil(num_rows / ROWS_PER_TASK.get(spark)))
