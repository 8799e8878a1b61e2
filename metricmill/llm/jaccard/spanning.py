"""Connected components of the similarity join, skipping pairs that are already connected.

A cluster of near-duplicates has a quadratic number of links, but a few per set are enough to
connect it. Each group therefore starts with *trials*, sampling rounds that compare sets within
random tiles. Trials continue while they are cheaper than an all-pairs comparison and keep halving
the number of sets outside the largest component. The remaining sets are then compared with the
whole group, so randomness affects only the cost, never the result.
"""

import itertools
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.llm.jaccard.verification import (
    block_count,
    plan_blocks,
    compare,
    all_tile_assignments,
    groups_with_sizes,
    join_sets_to_plans,
    tile_assignment,
)
from metricmill.operators.components import connected_components
from metricmill.settings import estimate_num_tasks
from metricmill.storage.workspace import materialize, materialize_to_storage

# One tile per set would only link sets within a tile; a second connects the tiles to each other.
TRIAL_TILES = 2


def linked_components(
    sets: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``set_id`` and ``component`` (the id of one member) for every set with a match."""
    members, sizes = groups_with_sizes(sets, groups)
    n_tasks = estimate_num_tasks(sets.sparkSession, members.count())
    clusters = members.limit(0).select("set_id", F.col("set_id").alias("cluster"))
    pending_groups = sizes.withColumn("last_blocks", F.lit(None).cast("long"))
    blocks = F.col("blocks")
    has_halved = F.coalesce(2 * blocks <= F.col("last_blocks"), F.lit(True))

    for trial in itertools.count():
        plans = plan_blocks(pending_groups, members, clusters).coalesce(n_tasks)
        plans = materialize(
            plans.withColumn("on_trial", has_halved & (blocks > TRIAL_TILES))
        )
        assignments = F.when(F.col("on_trial"), _assign_random_tiles(trial)).otherwise(
            all_tile_assignments()
        )
        # Link counts are not used here, so pairs do not need to be deduplicated across groups.
        planned_sets = join_sets_to_plans(sets, members, clusters, plans).withColumn(
            "groups", F.array("group")
        )
        clusters = _merge_clusters(
            clusters, compare(planned_sets, assignments, threshold), n_tasks
        )
        pending_groups = plans.filter("on_trial").select(
            *sizes.columns, blocks.alias("last_blocks")
        )
        if pending_groups.isEmpty():
            return clusters.withColumnRenamed("cluster", "component")


def _assign_random_tiles(trial: int) -> Column:
    """Assign a set to tiles for one trial by hashing its id, so task retries are deterministic."""
    n_tiles = block_count(F.col("size"), F.col("n_shingles"), F.sqrt("size"))
    hashes = (
        F.xxhash64("set_id", F.lit(trial), F.lit(salt)) for salt in range(TRIAL_TILES)
    )
    return F.array_distinct(
        F.array(
            *(
                tile_assignment(F.pmod(set_hash, n_tiles), F.lit(0))
                for set_hash in hashes
            )
        )
    )


def _merge_clusters(clusters: DataFrame, links: DataFrame, n_tasks: int) -> DataFrame:
    # ``distinct`` adds a shuffle, so ``coalesce`` does not reduce the comparisons' parallelism.
    edges = materialize(
        links.select("set_id", "root").toDF("a", "b").distinct().coalesce(n_tasks)
    )
    if edges.isEmpty():
        return clusters
    components = connected_components(edges.union(clusters))
    return materialize_to_storage(components.toDF("set_id", "cluster"), "clusters")
