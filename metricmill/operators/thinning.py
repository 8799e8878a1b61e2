"""Simulated A/B splits of real units, with a known treatment effect from binomial thinning."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.significance import CONTROL, TREATMENT
from metricmill.settings import get_max_parallelism

# Approximate number of random draws per block of replicates.
DRAWS_PER_BLOCK = 1 << 20


def simulate_thinned_splits(
    units: DataFrame,
    count_col: str,
    passthrough_cols: Sequence[str],
    loss_pcts: Sequence[int],
    replicates: int,
    seed: int,
) -> DataFrame:
    """Count the ``units`` with each simulated outcome per ``loss_pct``, ``replicate`` and ``arm``.

    Each replicate assigns units to arms with equal probability. In the treatment arm, each event in
    the non-null ``count_col`` is then dropped with a probability of ``loss_pct`` percent;
    ``passthrough_cols`` are unchanged. Multiple output rows may have the same counts.

    Identical units are grouped and sampled together, so cost scales with the number of distinct
    counts rather than audience size. Draws depend only on the seed, ``loss_pct`` and those counts.
    """
    if replicates < 1 or not loss_pcts or not all(0 <= pct <= 100 for pct in loss_pcts):
        raise ValueError(
            "there must be a replicate and a loss, and losses lie from 0 to 100"
        )
    constant_cols = ["loss_pct", *passthrough_cols]
    sampled_cols = ["_treated", "replicate", count_col, "units"]

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, cell in enumerate(batch.to_pylist()):
                rng = np.random.default_rng(cell["_seed"] % 2**64)
                keep_prob = 1 - cell["loss_pct"] / 100
                for block in _simulate_cell_splits(
                    rng, cell["units"], cell[count_col], keep_prob, replicates
                ):
                    constants = (
                        pa.repeat(batch[name][index], block.shape[1])
                        for name in constant_cols
                    )
                    yield pa.record_batch(
                        [*constants, *block], names=[*constant_cols, *sampled_cols]
                    )

    cells = (
        units.groupBy(count_col, *passthrough_cols)
        .agg(F.count("*").alias("units"))
        .withColumn("loss_pct", F.explode(F.lit(sorted(set(loss_pcts)))))
        .withColumn("_seed", F.xxhash64(F.lit(seed), count_col, *constant_cols))
    )
    output_types = dict(cells.select(constant_cols).dtypes) | dict.fromkeys(
        sampled_cols, "bigint"
    )
    return (
        # The rows are few but expensive, so AQE must not coalesce them into a single partition.
        cells.repartition(get_max_parallelism(units.sparkSession), "_seed")
        .mapInArrow(
            simulate_partition,
            ", ".join(f"`{name}` {dtype}" for name, dtype in output_types.items()),
        )
        .select(
            *constant_cols,
            F.col("replicate").cast("int"),
            F.when(F.col("_treated") == 1, TREATMENT).otherwise(CONTROL).alias("arm"),
            count_col,
            "units",
        )
    )


def _simulate_cell_splits(
    rng: np.random.Generator,
    num_units: int,
    num_events: int,
    keep_prob: float,
    replicates: int,
) -> Iterator[np.ndarray]:
    """Yield 4-row arrays for identical units: treatment flag, replicate, thinned count, unit count.

    Thinned counts are binomial. They are sampled per unit, or with a single multinomial draw when
    there are fewer possible counts than units; both methods give the same distribution.
    """
    width = min(num_units, num_events + 1)
    sample_per_unit = num_units == width
    pmf = (
        None
        if sample_per_unit
        else reduce(np.convolve, [[1 - keep_prob, keep_prob]] * num_events, np.ones(1))
    )
    block_size = max(1, DRAWS_PER_BLOCK // width)
    for block_start in range(1, replicates + 1, block_size):
        replicate_ids = np.arange(
            block_start, min(block_start + block_size, replicates + 1)
        )
        num_treated = rng.binomial(num_units, 0.5, len(replicate_ids))
        if sample_per_unit:
            thinned_counts = rng.binomial(
                num_events, keep_prob, (len(replicate_ids), width)
            )
            unit_counts = np.arange(width) < num_treated[:, None]
        else:
            thinned_counts = np.arange(width)
            unit_counts = rng.multinomial(num_treated, pmf / pmf.sum())
        arms = [
            (0, replicate_ids, num_events, num_units - num_treated),
            (1, replicate_ids[:, None], thinned_counts, unit_counts),
        ]
        block = np.hstack(
            [np.reshape(np.broadcast_arrays(*arm), (4, -1)) for arm in arms]
        )
        yield block.compress(block[-1] > 0, axis=1)
