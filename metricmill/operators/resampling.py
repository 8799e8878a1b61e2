"""Seeded sampling, subsampling and bootstrapping of experiment units.

Random draws depend only on the seed and the data values, never on row order, so results are
deterministic across repartitioning and task retries. No operator cross joins units with replicates.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from metricmill.functions.numeric import sum_aggregates
from metricmill.operators.joins import FIELD_BYTES, ROW_BYTES
from metricmill.operators.ranking import with_row_number, top_k
from metricmill.settings import BROADCAST_BYTES, ROWS_PER_TASK, get_max_parallelism


def stratified_sample(
    units: DataFrame, strata: Sequence[str], unit_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` units per stratum, numbered from 1 in ``draw``.

    Strata with fewer units are returned in full.
    """
    random_order = [F.xxhash64(F.lit(seed), *strata, unit_col), unit_col]
    return top_k(units, strata, random_order, sample_size).withColumnRenamed(
        "place", "draw"
    )


def draw_repeated_samples(
    units: DataFrame,
    stratum_col: str,
    unit_col: str,
    stratum_sizes: Mapping[object, int],
    sample_size: int,
    num_replicates: int,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` units per stratum without replacement for each ``replicate``.

    Replicates are numbered from 1, and a unit never appears twice in one. ``stratum_sizes`` maps
    each stratum to its unit count. Units are assigned row numbers once; each replicate then samples
    row numbers and joins back to them, so the cost scales with the number of units plus draws.
    """
    counts = [stratum_sizes[name] for name in sorted(stratum_sizes)]
    if sample_size > min(counts):
        raise ValueError(
            f"cannot draw {sample_size} units from a stratum of {min(counts)}"
        )
    stratum_offsets = np.cumsum([1, *counts[:-1]])

    def sample_row_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = []
            for replicate in batch["replicate"].to_pylist():
                rng = np.random.default_rng([seed % 2**64, replicate])
                indices = np.array(
                    [rng.choice(n, sample_size, replace=False) for n in counts]
                )
                draws.append(np.unique(indices + stratum_offsets[:, None]))
            yield batch.append_column("places", pa.array(draws, pa.list_(pa.int64())))

    spark = units.sparkSession
    required_tasks = (
        num_replicates * sample_size * len(counts) // (4 * ROWS_PER_TASK.get(spark))
    )
    num_partitions = max(
        1, min(num_replicates, max(get_max_parallelism(spark), required_tasks))
    )
    draws_df = (
        spark.range(1, num_replicates + 1, numPartitions=num_partitions)
        .select(F.col("id").cast("int").alias("replicate"))
        .mapInArrow(sample_row_numbers, "replicate int, places array<bigint>")
        .select("replicate", F.explode("places").alias("place"))
    )
    estimated_bytes = sum(counts) * (ROW_BYTES + FIELD_BYTES * (len(units.columns) + 1))
    join_hint = (
        "broadcast" if estimated_bytes <= BROADCAST_BYTES.get(spark) else "merge"
    )
    return draws_df.join(
        with_row_number(units, [], [stratum_col, unit_col]).hint(join_hint), "place"
    ).drop("place")


def poisson_bootstrap(
    units: DataFrame,
    by: Sequence[str],
    counters: Sequence[str],
    num_replicates: int,
    seed: int,
) -> DataFrame:
    """Sum integer ``counters`` per group and ``replicate`` using Poisson(1) unit weights.

    The sum of k Poisson(1) weights is Poisson(k), so units with identical counters are aggregated
    first. The number of draws then scales with the number of distinct counter values, which grows
    far more slowly than the number of units.

    Replicates are numbered from 1. Replicate 0 holds the observed sums, with all weights 1.
    """
    by, counters = list(by), list(counters)

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        replicate_ids = pa.array(np.arange(num_replicates + 1, dtype=np.int32))
        for batch in batches:
            group_totals = defaultdict(
                lambda: np.zeros((len(counters), len(replicate_ids)), dtype=np.int64)
            )
            for row in batch.to_pylist():
                rng = np.random.default_rng(row["_seed"] % 2**64)
                weights = np.append(
                    row["_units"], rng.poisson(row["_units"], num_replicates)
                )
                group_key = tuple(row[name] for name in by)
                group_totals[group_key] += np.outer(
                    [row[name] or 0 for name in counters], weights
                )
            for group_key, totals in group_totals.items():
                keys = [
                    pa.scalar(key, batch[name].type) for key, name in zip(group_key, by)
                ]
                columns = [
                    *(pa.repeat(key, len(replicate_ids)) for key in keys),
                    replicate_ids,
                    *totals,
                ]
                yield pa.record_batch(columns, names=[*by, "replicate", *counters])

    schema = StructType(
        [
            *(units.schema[name] for name in by),
            StructField("replicate", IntegerType()),
            *(StructField(name, LongType()) for name in counters),
        ]
    )
    return (
        units.groupBy(*by, *counters)
        .agg(F.count("*").alias("_units"))
        .withColumn("_seed", F.xxhash64(F.lit(seed), *by, *counters))
        # The rows are few but expensive, so stop AQE from coalescing them into one partition.
        .repartition(get_max_parallelism(units.sparkSession), "_seed")
        .sortWithinPartitions(*by, "_seed")
        .mapInArrow(compute_weighted_sums, schema)
        .groupBy(*by, "replicate")
        .agg(*sum_aggregates(*counters))
    )
