"""Exact verification of candidate groups in bounded-size tiles, without emitting a row per pair."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import sum_aggregates
from metricmill.llm.common.arrays import sizes_to_offsets, parent_indices, find_runs
from metricmill.llm.common.batches import columns, flatten_list_array, rebatch_by_key
from metricmill.llm.jaccard.cliques import find_cliques
from metricmill.operators.joins import Lookup
from metricmill.settings import estimate_num_tasks
from metricmill.storage.workspace import materialize

# A group is hash-partitioned into blocks, and a tile compares two blocks. Block size grows with the
# square root of the group size, within these bounds: smaller blocks increase parallelism, and
# larger blocks reduce shuffle volume.
LEAST_BLOCK_SETS = 64
BLOCK_SETS = 768
BLOCK_TOKENS = 1 << 19

MATRIX_CELLS = 1 << 21


def verified_links(
    sets: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``set_id``, ``root`` and ``links`` for each set with a match in a tile or clique.

    ``links`` sums the ``copies`` of the set's matches in that tile or clique. A pair is counted
    only in its clique, or else in the lowest-id group containing both sets, so totals are exact.
    ``root`` is the lowest set id reachable through those links, so the (``set_id``, ``root``) edges
    have the same connected components as the full similarity graph.
    """
    members, sizes = groups_with_sizes(sets, groups)
    clique_links = find_cliques(sets, members, sizes.select("group", "size"), threshold)
    cliques = clique_links.select("set_id", F.col("root").alias("cluster"))
    planned_sets = join_sets_to_plans(
        sets, members, cliques, plan_blocks(sizes, members, cliques)
    )
    return compare(planned_sets, all_tile_assignments(), threshold).unionByName(
        clique_links
    )


def groups_with_sizes(
    sets: DataFrame, groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return group members, and the ``size`` and total ``n_shingles`` of non-singleton groups."""
    n_tasks = estimate_num_tasks(sets.sparkSession, sets.count())
    joined = groups.join(sets.select("set_id", "n_shingles"), "set_id")
    members = materialize(joined.coalesce(n_tasks))
    return members, materialize(
        _group_sizes(members, "group").filter("size > 1").coalesce(n_tasks)
    )


def _group_sizes(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.count("*").alias("size"), *sum_aggregates("n_shingles")
    )


def block_count(n_sets: Column, n_tokens: Column, target_size: Column) -> Column:
    """Return the block count for ``target_size`` sets per block, subject to the size bounds."""
    block_size = F.least(
        F.greatest(target_size, F.lit(LEAST_BLOCK_SETS)), F.lit(BLOCK_SETS)
    )
    return F.ceil(F.greatest(n_sets / block_size, n_tokens / BLOCK_TOKENS))


def plan_blocks(sizes: DataFrame, members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each group's ``core``, ``core_blocks`` and non-core ``blocks`` to ``sizes``.

    ``clusters`` assigns the same ``cluster`` to sets that need not be compared with each other. The
    core is the cluster with the most sets in the group.
    """
    size_cols = ("size", "n_shingles")
    largest_cluster = F.max(F.struct(*size_cols, "cluster")).alias("core")
    clustered = members.join(clusters.hint("shuffle_hash"), "set_id")
    cores = (
        _group_sizes(clustered, "group", "cluster")
        .groupBy("group")
        .agg(largest_cluster)
    )
    core_sizes = [F.coalesce(F.col("core")[name], F.lit(0)) for name in size_cols]
    non_core_sizes = [
        F.col(name) - core_size for name, core_size in zip(size_cols, core_sizes)
    ]
    target_size = F.sqrt(LEAST_BLOCK_SETS * non_core_sizes[0])
    return sizes.join(cores.hint("shuffle_hash"), "group", "left").select(
        *sizes.columns,
        F.col("core.cluster").alias("core"),
        block_count(*core_sizes, target_size).alias("core_blocks"),
        block_count(*non_core_sizes, target_size).alias("blocks"),
    )


def join_sets_to_plans(
    sets: DataFrame, members: DataFrame, clusters: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return a row per set and planned group, with the plan, ``cluster`` and the set's ``groups``.

    Groups contained entirely in one cluster need no comparisons and are dropped.
    """
    memberships = (
        Lookup(plans.filter("blocks > 0"), ["group"])
        .attach_to(members.select("set_id", "group"))
        .groupBy("set_id")
        .agg(F.collect_list(F.struct(*plans.columns)).alias("plans"))
    )
    return (
        sets.join(memberships.hint("shuffle_hash"), "set_id")
        .join(clusters.hint("shuffle_hash"), "set_id", "left")
        .select(
            "set_id",
            "copies",
            "tokens",
            F.coalesce("cluster", "set_id").alias("cluster"),
            F.col("plans.group").alias("groups"),
            F.inline("plans"),
        )
    )


def tile_assignment(tile: Column, side: Column) -> Column:
    """Build a (``tile``, ``side``) struct. Side -1 is compared with side 1, side 0 with itself."""
    return F.struct(tile.cast("long").alias("tile"), side.cast("int").alias("side"))


def all_tile_assignments() -> Column:
    """Return the assignments that compare a set with its whole group, skipping core-core pairs."""
    in_core = F.col("cluster") == F.col("core")
    set_hash = F.xxhash64("set_id")
    blocks = F.col("blocks")
    total_blocks = F.col("blocks") + F.col("core_blocks")
    own_block = F.when(in_core, blocks + F.pmod(set_hash, "core_blocks")).otherwise(
        F.pmod(set_hash, blocks)
    )
    blocks_to_compare = F.sequence(
        F.lit(0), F.when(in_core, blocks).otherwise(total_blocks) - 1
    )

    def assign_tile(other_block: Column) -> Column:
        tile = F.least(own_block, other_block) * total_blocks + F.greatest(
            own_block, other_block
        )
        return tile_assignment(tile, F.signum(own_block - other_block))

    return F.transform(blocks_to_compare, assign_tile)


def compare(
    planned_sets: DataFrame, assignments: Column, threshold: Fraction
) -> DataFrame:
    """Shuffle sets to their tiles and return each matched set's ``root`` and ``links`` per tile."""
    return (
        planned_sets.select(
            "group",
            F.inline(assignments),
            "set_id",
            "copies",
            "cluster",
            "groups",
            "tokens",
        )
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "set_id")
        .mapInArrow(
            lambda batches: _verify(batches, threshold),
            "set_id long, root long, links long",
        )
    )


def intersection_sizes(
    values: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the values each ``left`` row shares with each ``right`` row (both are boolean masks).

    ``values[i]`` belongs to row ``rows[i]``. The incidence matrix product includes only values that
    occur on both sides and in at least two rows, and is computed in chunks of bounded size.
    """
    order = np.argsort(values)
    rows = rows[order]
    starts, counts = find_runs(values[order])
    is_shared = counts > 1
    for side in (left, right):
        is_shared &= np.logical_or.reduceat(side[rows], starts)
    rows = rows[np.repeat(is_shared, counts)]
    counts = counts[is_shared]
    offsets = sizes_to_offsets(counts)
    chunk_size = max(1, MATRIX_CELLS // len(left))

    intersection = np.zeros((left.sum(), right.sum()), np.int64)
    for start in range(0, len(counts), chunk_size):
        chunk_counts = counts[start : start + chunk_size]
        incidence = np.zeros((len(left), len(chunk_counts)), np.float32)
        incidence[
            rows[offsets[start] : offsets[start + len(chunk_counts)]],
            parent_indices(chunk_counts),
        ] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection


def _verify(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "group", "tile"):
        set_ids, copies = columns(batch, "set_id", "copies")
        roots = np.arange(len(set_ids))
        links = np.zeros_like(copies)
        for start, size in zip(*find_runs(*columns(batch, "group", "tile"))):
            a, b = (
                start + idx
                for idx in _similar_pairs(batch[start : start + size], threshold)
            )
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            roots[start : start + size] = start + _component_roots(
                a - start, b - start, size
            )
        result = pa.record_batch(
            {"set_id": set_ids, "root": set_ids[roots], "links": links}
        )
        yield result.filter(links > 0)


def _similar_pairs(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    group, side, cluster = columns(tile, "group", "side", "cluster")
    left, right = side <= 0, side >= 0
    tokens, sizes = flatten_list_array(tile["tokens"])
    intersection = intersection_sizes(
        tokens.to_numpy(), parent_indices(sizes), left, right
    )
    union = sizes[left, None] + sizes[right] - intersection
    is_similar = threshold.denominator * intersection >= threshold.numerator * union
    is_similar &= cluster[left, None] != cluster[right]
    if not side.any():
        is_similar = np.triu(is_similar, 1)

    groups, counts = flatten_list_array(tile["groups"])
    is_earlier = groups.to_numpy() < group[0]
    if is_earlier.any() and is_similar.any():
        is_similar &= (
            intersection_sizes(
                groups.to_numpy()[is_earlier],
                parent_indices(counts)[is_earlier],
                left,
                right,
            )
            == 0
        )
    a, b = np.nonzero(is_similar)
    return np.flatnonzero(left)[a], np.flatnonzero(right)[b]


def _component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Label each of ``size`` rows with the lowest index in its component, given edges (a, b)."""
    root = np.arange(size)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
