"""Find near-duplicate groups as the connected components of an exact Jaccard self-join.

Screening usually leaves a small fraction of the corpus, which then passes through many short
stages. Each materialized table is therefore coalesced according to its row or token count.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.llm.common.frames import (
    DOCUMENT_KEY,
    document_key,
    pack_rows,
    unpack_rows,
)
from metricmill.llm.jaccard.allocation import candidate_groups
from metricmill.llm.jaccard.screening import find_candidate_documents
from metricmill.llm.jaccard.shingles import set_summary, token_set
from metricmill.llm.jaccard.spanning import linked_components
from metricmill.llm.jaccard.verification import verified_links
from metricmill.operators.components import connected_components
from metricmill.operators.joins import Lookup, salted_join
from metricmill.operators.reshape import union_by_name
from metricmill.settings import estimate_num_tasks
from metricmill.storage.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Takes the sets and their candidate groups; returns the ``component`` of each matched ``set_id``.
Linker = Callable[[DataFrame, DataFrame, Fraction], DataFrame]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold`` (from 0.5 to 1), in exact arithmetic.
    No links are missed; shingles are compared by 64-bit hash. ``component_id`` is the minimum
    ``doc_id`` in the connected component, and ``n_links`` is the number of directly linked rows.

    Text shorter than a shingle counts as one shingle. Null or blank text is never linked. Duplicate
    rows are all returned and linked to each other. Sharing an id alone does not link rows, and null
    ids are ignored when choosing ``component_id``. Text is never truncated, and empty input yields
    empty output. Other columns are ignored.

    Counting links requires finding all of them. If only group membership is needed,
    ``near_duplicate_components`` is much cheaper on large clusters of near duplicates.
    """
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return _assign_duplicate_groups(
        docs, shingle_words, threshold, _components_with_link_counts
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(n_links, F.lit(0)).alias("n_links"),
    )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Like ``near_duplicate_groups``, but return ``group_size`` (row count) instead of ``n_links``.

    The components are identical, including in edge cases. Documents that are already connected are
    not compared, so the cost of a densely connected cluster is linear in its size.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, threshold, linked_components
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate by ``near_duplicate_groups``, keeping each group's lowest-id row unchanged."""
    is_first = F.struct(*DOCUMENT_KEY) == F.col("first")
    duplicates = Lookup(
        _assign_duplicate_groups(docs, shingle_words, threshold, linked_components)
        .filter("group_size > 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max(is_first).alias("one_stays"), F.count("*").alias("rows"))
        .filter("rows > 1 OR NOT one_stays")
        .drop("rows"),
        DOCUMENT_KEY,
    )
    flagged = duplicates.attach_to(pack_rows(docs, *document_key()), "left")
    deduplicated = flagged.filter("one_stays IS NULL")
    if not duplicates.table.filter("one_stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("one_stays").dropDuplicates(DOCUMENT_KEY)
        )
    return unpack_rows(deduplicated)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float, linker: Linker
) -> DataFrame:
    """Return each row's shingle summary and group statistics (null if screened out as unique)."""
    if shingle_words < 1 or not 0.5 <= threshold <= 1:
        raise ValueError(
            f"cannot join shingles of {shingle_words} words at a similarity of {threshold}"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select("doc_id", "text")
    summary = set_summary("text", shingle_words).alias("summary")
    summaries = materialize(
        docs.select("doc_id", *document_key(), summary).select(
            "doc_id", *DOCUMENT_KEY, "summary.*"
        )
    )
    candidates = find_candidate_documents(
        docs, summaries, shingle_words, exact_threshold
    )
    num_tasks = estimate_num_tasks(docs.sparkSession, summaries.count())
    classes = _build_equivalence_classes(
        summaries.join(candidates.hint("shuffle_hash"), "doc", "left_semi"), num_tasks
    )
    sets = _build_token_sets(docs, classes, shingle_words)
    stats = _add_component_stats(
        classes,
        linker(sets, candidate_groups(sets, exact_threshold), exact_threshold),
        num_tasks,
    )
    non_empty = summaries.filter("n_shingles > 0")
    return union_by_name(
        salted_join(
            non_empty, stats, ["digest"], "left", "shuffle_hash", counted_in="copies"
        ),
        summaries.filter("n_shingles = 0"),
    )


def _build_equivalence_classes(summaries: DataFrame, num_tasks: int) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its row count in ``copies``."""
    return materialize(
        summaries.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.min("n_shingles").alias("n_shingles"),
        )
        .coalesce(num_tasks)
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _build_token_sets(
    docs: DataFrame, classes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the ``tokens`` of each equivalence class from its first document."""
    representatives = Lookup(
        classes.select("first.*", "set_id", "copies"), DOCUMENT_KEY
    )
    n_tokens = classes.agg(total("n_shingles")).first()[0]
    return materialize(
        representatives.attach_to(docs.select(*document_key(), "text"))
        .dropDuplicates(["set_id"])
        .coalesce(estimate_num_tasks(docs.sparkSession, n_tokens))
        .select("set_id", "copies", token_set("text", shingle_words).alias("tokens"))
        .withColumn("n_shingles", F.size("tokens"))
    )


def _components_with_link_counts(
    sets: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """A ``Linker`` that also returns ``links``, the sum of ``copies`` over each set's matches."""
    links = materialize(verified_links(sets, groups, threshold))
    edges = links.select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    return (
        union_by_name(
            links, connected_components(edges).withColumnRenamed("node", "set_id")
        )
        .groupBy("set_id")
        .agg(total("links").alias("links"), F.max("component").alias("component"))
    )


def _add_component_stats(
    classes: DataFrame, components: DataFrame, num_tasks: int
) -> DataFrame:
    """Add ``component_id``, ``first``, ``group_size`` and any ``links`` to each class."""
    members = materialize(
        classes.join(components.hint("shuffle_hash"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .drop("set_id", "n_shingles")
        .coalesce(num_tasks)
    )
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.min("first").alias("first"),
        F.sum("copies").alias("group_size"),
    )
    enriched = Lookup(groups.coalesce(num_tasks), ["component"]).attach_to(
        members.drop("doc_id", "first")
    )
    return enriched.drop("component")
