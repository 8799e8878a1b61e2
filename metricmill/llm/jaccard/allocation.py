"""Cost-based allocation: assign each set to the shortest posting lists that cover all its matches.

A key's *posting list* holds the sets that contain the key. Its cost is its length, and its
``leader`` is its minimum set id. Lists are ordered globally by cost, then leader, and an allocation
unit is ranked by the most expensive list it requires. Each set selects its cheapest units and is
assigned to every list up to the rank of the last one. Two similar sets are then both assigned to
their cheapest shared list: every cheaper unit is a mismatch, and each set selects more units than
can mismatch.

Every set indexes its subsets and their one-deletion neighbourhoods. The ranking alone determines
how many units it selects per segment: two from a rare segment and none from a frequent one.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.llm.common.batches import (
    flatten_list_array,
    to_list_array,
    slices_by_weight,
)
from metricmill.llm.jaccard.segments import Segments, layouts
from metricmill.operators.joins import Lookup, salted_join
from metricmill.settings import estimate_num_tasks
from metricmill.storage.workspace import materialize

CHUNK_TOKENS = 1 << 18

KEY_SCHEMA = "set_id long, level long, spare long, whole boolean, keys array<long>, segments array<long>"


def candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``set_id``, ``group``) rows such that any two similar sets share a group."""
    num_tasks = estimate_num_tasks(
        sets.sparkSession, sets.agg(total("n_shingles")).first()[0]
    )
    postings = materialize(
        _allocate(sets, threshold, num_tasks).distinct().coalesce(num_tasks)
    )
    return _merge_posting_lists(postings)


def _allocate(sets: DataFrame, threshold: Fraction, num_tasks: int) -> DataFrame:
    """Assign sets to posting lists, returning (``set_id``, ``leader``) rows."""
    keys = (
        sets.select("set_id", "tokens")
        .mapInArrow(lambda batches: _keys(batches, threshold), KEY_SCHEMA)
        .select(
            "set_id",
            "level",
            "spare",
            "whole",
            F.inline(F.arrays_zip("keys", "segments")).alias("key", "segment"),
        )
    )
    # Segments that match only on deletion keys differ by two tokens, so require a subset key.
    shared_keys = materialize(
        keys.groupBy("key")
        .agg(
            F.count("*").alias("cost"),
            F.min("set_id").alias("leader"),
            F.max("whole").alias("has_subset"),
        )
        .filter("cost > 1 AND has_subset")
        .drop("has_subset")
        .coalesce(num_tasks)
    )
    matches = salted_join(
        keys, shared_keys, ["key"], strategy="shuffle_hash", counted_in="cost"
    )

    cost_desc = [F.desc("cost"), F.desc("leader")]
    segment_window = Window.partitionBy("set_id", "level", "segment").orderBy(
        *cost_desc
    )
    units = F.col("whole").cast("int") + (
        F.row_number().over(segment_window) == 1
    ).cast("int")
    cumulative_window = Window.partitionBy("set_id", "level").orderBy(*cost_desc)
    return (
        matches.repartition("set_id")
        .withColumn("units", units)
        .groupBy("set_id", "level", "spare", "cost", "leader")
        .agg(F.sum("units").alias("units"))
        .withColumn("dear_units", F.sum("units").over(cumulative_window))
        .filter("dear_units > spare")
        .select("set_id", "leader")
    )


def _merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Merge overlapping posting lists so that each set is shuffled to fewer groups.

    A list's group is the minimum leader across all lists that its members belong to.
    """
    min_leader = F.min("leader").over(Window.partitionBy("set_id"))
    groups = (
        postings.withColumn("home", min_leader)
        .groupBy("leader")
        .agg(F.min("home").alias("group"))
    )
    groups = groups.coalesce(
        estimate_num_tasks(postings.sparkSession, postings.count())
    )
    return (
        Lookup(groups, ["leader"])
        .attach_to(postings)
        .select("set_id", "group")
        .distinct()
    )


def _keys(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield keys, segment ids and the number of skippable units (``spare``) per set and band."""
    for batch in batches:
        for chunk in slices_by_weight(
            flatten_list_array(batch["tokens"])[1], CHUNK_TOKENS
        ):
            set_ids = batch["set_id"][chunk].to_numpy()
            tokens, sizes = flatten_list_array(batch["tokens"][chunk])
            for level, layout in enumerate(layouts(sizes, threshold)):
                segments = Segments(tokens.to_numpy().view(np.uint64), sizes, layout)
                token_segment_ids = segments.number[segments.of_token]
                key_types = [
                    (True, segments.subset_keys(), segments.number, layout.n_segments),
                    (
                        False,
                        segments.deletion_keys(),
                        token_segment_ids,
                        sizes[layout.sets],
                    ),
                ]
                for is_subset_key, keys, segment_ids, counts in key_types:
                    yield pa.record_batch(
                        {
                            "set_id": set_ids[layout.sets],
                            "level": np.full(len(counts), level),
                            "spare": len(key_types) * layout.n_segments - layout.needed,
                            "whole": np.full(len(counts), is_subset_key),
                            "keys": to_list_array(keys.view(np.int64), counts),
                            "segments": to_list_array(segment_ids, counts),
                        }
                    )
