"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.operators.joins import Lookup
from metricmill.operators.reshape import explode_variants
from metricmill.settings import estimate_num_tasks
from metricmill.storage.workspace import materialize_to_storage


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge ``(a, b)`` in both directions, as ``node`` and ``neighbour``."""
    return edges.select(
        explode_variants(
            {"node": "a", "neighbour": "b"}, {"node": "b", "neighbour": "a"}
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` of the undirected edges ``(a, b)``.

    The component ID is the ID of an arbitrary member node. Each iteration merges every node into
    the lowest-priority node in its neighbourhood, until no edges remain. With random priorities an
    iteration removes a constant fraction of the nodes, so even a long chain takes O(log n)
    iterations. The task count scales with the remaining edges, keeping the final iterations cheap.
    """
    spark, mappings = edges.sparkSession, []
    num_tasks = estimate_num_tasks(spark, edges.count())
    for iteration in itertools.count():
        merge_lookup = Lookup(
            _find_merge_targets(edges, iteration).coalesce(num_tasks), ["node"]
        )
        mappings.append(merge_lookup.table)
        edges = materialize_to_storage(
            _contract_edges(edges, merge_lookup).coalesce(num_tasks), "edges"
        )
        num_edges = edges.count()
        if not num_edges:
            break
        num_tasks = estimate_num_tasks(spark, num_edges)
        edges = edges.coalesce(num_tasks)

    components = mappings.pop().withColumnRenamed("target", "component")
    for mapping_df in reversed(mappings):
        component_lookup = Lookup(
            components.withColumnRenamed("node", "target"), ["target"]
        )
        components = component_lookup.attach_to(mapping_df, "left").select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return components


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return a hashed priority, or the ID in iteration 0 to collapse stars around the lowest ID."""
    return F.xxhash64(F.lit(iteration), node_col) if iteration else F.col(node_col)


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    priority = _node_priority("node", iteration)
    neighbour_priority = _node_priority("neighbour", iteration)
    target = F.when(
        F.min(neighbour_priority) < priority, F.min_by("neighbour", neighbour_priority)
    )
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.coalesce(target, "node").alias("target"))
    )


def _contract_edges(edges: DataFrame, merge_lookup: Lookup) -> DataFrame:
    for endpoint in ("a", "b"):
        joined_df = merge_lookup.attach_to(edges.withColumn("node", F.col(endpoint)))
        edges = joined_df.drop("node").withColumnRenamed("target", f"new_{endpoint}")
    endpoints = ("new_a", "new_b")
    non_loop_edges = edges.filter("new_a != new_b")
    return non_loop_edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()
