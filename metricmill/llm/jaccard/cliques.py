"""Link large groups of near duplicates in linear time, without pairwise comparisons.

A group's *centre* is the set of tokens found in a majority of its sets. If two sets together miss
``m`` of the centre's ``c`` tokens and add ``e`` others, their intersection is at least ``c - m``
and their union at most ``c + e``. They therefore meet the threshold ``t`` whenever
``m + t e <= (1 - t) c``. Sets that use at most half of this budget are all pairwise similar and
form the group's *clique*.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.joins import Lookup
from metricmill.storage.workspace import materialize

CLIQUE_COLUMNS = ("set_id", "root", "links")


def find_cliques(
    sets: DataFrame, members: DataFrame, large_groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one (``set_id``, ``root``, ``links``) row for each set in a clique.

    ``large_groups`` lists each ``group`` to search and its ``size``; a set is only tested against
    its largest group. ``root`` is the clique's minimum set id, and ``links`` is the sum of
    ``copies`` over the other sets in the clique.
    """
    largest = F.max_by("group", F.struct("size", "group")).alias("crowd")
    assignments = (
        Lookup(large_groups, ["group"])
        .attach_to(members)
        .groupBy("set_id")
        .agg(largest)
    )
    assigned_sets = materialize(sets.join(assignments.hint("shuffle_hash"), "set_id"))

    centre_size = F.size("centre").cast("long")
    overlap = F.size(F.array_intersect("tokens", "centre"))
    missing = centre_size - overlap
    extra = F.col("n_shingles").cast("long") - overlap
    numer, denom = threshold.as_integer_ratio()
    clique_sets = materialize(
        Lookup(_compute_centres(assigned_sets), ["crowd"])
        .attach_to(assigned_sets)
        .filter(2 * (denom * missing + numer * extra) <= (denom - numer) * centre_size)
        .select("set_id", "copies", "crowd")
    )
    cliques = clique_sets.groupBy("crowd").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("n")
    )
    linked = (
        Lookup(cliques, ["crowd"])
        .attach_to(clique_sets)
        .withColumn("links", F.expr("n - copies"))
    )
    return materialize(linked.filter("links > 0").select(*CLIQUE_COLUMNS))


def _compute_centres(assigned_sets: DataFrame) -> DataFrame:
    """Compute each group's ``centre``, which is smaller than twice the group's average set size."""
    sizes = Lookup(
        assigned_sets.groupBy("crowd").agg(F.count("*").alias("size")), ["crowd"]
    )
    tokens = assigned_sets.select("crowd", F.explode("tokens").alias("token"))
    majority = sizes.attach_to(tokens.groupBy("crowd", "token").count()).filter(
        "2 * count > size"
    )
    return majority.groupBy("crowd").agg(F.collect_list("token").alias("centre"))
