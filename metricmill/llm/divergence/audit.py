"""Chi-square divergence between the sources of each language, and each source's distinctive terms.

Each language's source-term matrix is partitioned into tiles of bounded size: bands of sources by
strips of terms. A task loads two tiles of the same strip as k^2-trees and traverses them together.
Where both quadrants are all zero, every term contributes the same divergence for a given source
pair, so one multiplication covers them and zero counts are never stored or shuffled. All arithmetic
is exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.numeric import sum_aggregates
from metricmill.llm.divergence.counts import BLANK, GROUP_KEY, term_counts
from metricmill.llm.divergence.quadtree import QuadTree, compute_pairwise_costs
from metricmill.operators.joins import Lookup
from metricmill.operators.ranking import top_k
from metricmill.settings import get_max_parallelism
from metricmill.storage.workspace import materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200

# Fixed-point scale: relative frequencies are stored as integers with this denominator.
RESOLUTION = 1_000_000_000

BAND_SOURCES = 128
STRIP_TERMS = 4096

TILE_PAIR = ["lang", "strip", "low_band", "high_band"]
TILE_DIVERGENCE_SCHEMA = (
    "lang string, source string, other_source string, vocabulary long, blank_price long, "
    "walked_price long, walked_terms long"
)


@dataclass(frozen=True)
class SourceAudit:
    """Audit results, ranked from 1 by descending ``divergence`` per ``lang`` and ``source``.

    ``pairs`` has one row per ``other_source`` in the same language. ``terms`` has the top terms
    overrepresented in the source relative to its language, with their ``count`` and both smoothed
    frequencies (``share`` and ``lang_share``).
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    band_sources: int = BAND_SOURCES,
    strip_terms: int = STRIP_TERMS,
) -> SourceAudit:
    """Compare the term distributions of ``text`` across the sources of each ``lang``.

    A term is a run of lowercased letters A-Z and non-ASCII characters. A language's vocabulary is
    the V terms that occur in at least ``min_documents`` of its documents. Given N in-vocabulary
    occurrences, a term's smoothed frequency is ``1 + floor(RESOLUTION * (count + 1) / (N + V))``.
    The divergence of a source's frequency p from a reference frequency q is
    ``floor((p - q)^2 / q)``; for a pair of sources it is summed over the vocabulary.

    A null text, language or source is treated as an empty string. A source with no terms has a
    uniform distribution, and all divergences are 0 if the vocabulary is empty. Texts and terms are
    never truncated. Duplicate rows count as separate documents. Ties are broken by name in
    ascending byte order. Other columns are ignored, and empty input gives empty results. Tile sizes
    do not affect the results.
    """
    return audit_counts(
        term_counts(docs), min_documents, top_terms, band_sources, strip_terms
    )


def audit_counts(
    counts: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    band_sources: int = BAND_SOURCES,
    strip_terms: int = STRIP_TERMS,
) -> SourceAudit:
    """Run ``audit_sources`` from precomputed ``term_counts``, which can be stored and updated."""
    by_term = Window.partitionBy("lang", "term")
    is_term = F.col("term") != BLANK
    cells = materialize(
        counts.select(
            *GROUP_KEY,
            "term",
            "count",
            F.sum("count").over(by_term).alias("lang_count"),
            F.sum("documents").over(by_term).alias("documents"),
            (F.col("source") == F.min("source").over(by_term)).alias("is_first"),
        ).filter((F.col("documents") >= min_documents) | ~is_term)
    )
    by_lang = Window.partitionBy("lang")
    source_stats = (
        cells.groupBy(GROUP_KEY)
        .agg(
            F.sum("count").alias("size"),
            F.count_if(is_term & F.col("is_first")).alias("firsts"),
        )
        .select(
            *GROUP_KEY,
            "size",
            F.sum("size").over(by_lang).alias("lang_size"),
            F.sum("firsts").over(by_lang).alias("vocabulary"),
            F.count("*").over(by_lang).alias("sources"),
            (F.row_number().over(by_lang.orderBy(F.desc("size"), "source")) - 1).alias(
                "row"
            ),
        )
    )
    freqs = (
        Lookup(source_stats, GROUP_KEY)
        .attach_to(cells)
        .withColumn("share", _smoothed_frequency("count", "size"))
    )
    return SourceAudit(
        _compare_source_pairs(freqs, band_sources, strip_terms),
        _top_divergent_terms(freqs.filter(is_term), top_terms),
    )


def _smoothed_frequency(count_col: str, total_col: str) -> Column:
    scaled = f"CAST({count_col} + 1 AS DECIMAL(20)) * {RESOLUTION}"
    return F.expr(f"1 + {scaled} DIV greatest({total_col} + vocabulary, 1)")


def _top_divergent_terms(freqs: DataFrame, top_terms: int) -> DataFrame:
    overrepresented = (
        freqs.select(
            *GROUP_KEY,
            "term",
            "count",
            "share",
            _smoothed_frequency("lang_count", "lang_size"),
        )
        .toDF(*GROUP_KEY, "term", "count", "share", "lang_share")
        .filter("share > lang_share")
        .withColumn(
            "divergence",
            F.expr("(share - lang_share) * (share - lang_share) DIV lang_share"),
        )
    )
    ranked = top_k(
        overrepresented, GROUP_KEY, [F.desc("divergence"), "term"], top_terms
    )
    return ranked.withColumnRenamed("place", "rank")


def _compare_source_pairs(
    freqs: DataFrame, band_sources: int, strip_terms: int
) -> DataFrame:
    # A source's BLANK row holds its default frequency for absent terms, so every strip needs a copy.
    num_strips = F.greatest(F.ceil(F.col("vocabulary") / strip_terms), F.lit(1))
    target_strips = F.when(
        F.col("term") == BLANK, F.sequence(F.lit(0), num_strips - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("term"), num_strips)))
    all_bands = F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / band_sources))
    tiles = (
        freqs.withColumn("band", F.floor(F.col("row") / band_sources))
        .withColumn("strip", F.explode(target_strips))
        .withColumn("facing", F.explode(all_bands))
        .select(
            "lang",
            "strip",
            F.least("band", "facing").alias("low_band"),
            F.greatest("band", "facing").alias("high_band"),
            "band",
            (F.col("row") % band_sources).alias("row"),
            "term",
            "documents",
            "share",
            F.when(F.col("term") == BLANK, F.col("source")).alias("source"),
            "vocabulary",
        )
    )
    num_skipped = F.col("vocabulary") - F.col("walked_terms")
    rank_window = Window.partitionBy(GROUP_KEY).orderBy(
        F.desc("divergence"), "other_source"
    )
    return (
        tiles.repartition(get_max_parallelism(freqs.sparkSession), *TILE_PAIR)
        .groupBy(TILE_PAIR)
        .applyInArrow(_compute_tile_divergence, TILE_DIVERGENCE_SCHEMA)
        .filter("source != other_source")
        .groupBy(*GROUP_KEY, "other_source", "vocabulary", "blank_price")
        .agg(*sum_aggregates("walked_price", "walked_terms"))
        .withColumn(
            "divergence", F.col("walked_price") + num_skipped * F.col("blank_price")
        )
        .select(
            *GROUP_KEY, "other_source", "divergence", F.row_number().over(rank_window)
        )
        .toDF(*GROUP_KEY, "other_source", "divergence", "rank")
    )


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compute_tile_divergence(tiles: pa.Table) -> pa.Table:
    """Compute ``TILE_DIVERGENCE_SCHEMA`` rows for one strip, between two bands or within one."""
    is_blank = pc.field("term") == BLANK
    # Sorting large sources and common terms first clusters the zeros into large quadrants.
    cells = tiles.filter(~is_blank).sort_by(
        [("documents", "descending"), ("row", "ascending")]
    )
    terms = cells["term"].combine_chunks().dictionary_encode()
    side = max(len(terms.dictionary), pc.max(tiles["row"]).as_py() + 1)
    entries = (
        cells["row"].to_numpy(),
        terms.indices.to_numpy(),
        cells["share"].to_numpy(),
    )

    bands = []
    for band in pc.unique(tiles["band"]).to_pylist():
        sources = tiles.filter(is_blank & (pc.field("band") == band)).sort_by("row")
        in_band = cells["band"].to_numpy() == band
        tree = QuadTree.build(
            len(sources), side, *(values[in_band] for values in entries)
        )
        bands.append((sources, tree, sources["share"].to_numpy()))

    results = []
    for (sources, tree, defaults), (other_sources, other_tree, other_defaults) in zip(
        bands, bands[::-1]
    ):
        costs, visited = compute_pairwise_costs(
            tree, defaults, other_tree, other_defaults, _divergence
        )
        row, other_row = np.indices(costs.shape).reshape(2, -1)
        pairs = {name: sources[name].take(row) for name in GROUP_KEY} | {
            "other_source": other_sources["source"].take(other_row),
            "vocabulary": sources["vocabulary"].take(row),
            "blank_price": _divergence(defaults[row], other_defaults[other_row]),
            "walked_price": costs.ravel(),
            "walked_terms": visited.ravel(),
        }
        results.append(pa.table(pairs))
    return pa.concat_tables(results)
