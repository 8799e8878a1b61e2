"""Queries that run each corpus operator on a data directory's full tables and summarize the result."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.llm.common.frames import read_corpus_table
from metricmill.llm.decontamination import find_contamination
from metricmill.llm.divergence.audit import audit_sources
from metricmill.llm.extraction.main_text import (
    extract_main_text,
    label_by_markup,
    train_extractor,
    sample_training_pages,
)
from metricmill.llm.jaccard.join import near_duplicate_components
from metricmill.llm.language.labelling import identify_languages
from metricmill.llm.language.training import train_language_model
from metricmill.llm.licenses.scan import scan_licenses
from metricmill.llm.mixing import temperature_mix
from metricmill.llm.quality.rules import evaluate_quality
from metricmill.llm.search.inner_products import build_index, top_inner_products
from metricmill.llm.substrings.dedup import remove_repeats
from metricmill.llm.warc.archive import read_archive, write_archive
from metricmill.llm.whitening.transform import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    whiten,
)
from metricmill.operators.reshape import union_with_label
from metricmill.storage.workspace import materialize, new_scratch_dir


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    results = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document."""
    return scan_licenses(_read_texts(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to shared storage, read them back and return each record's metadata."""
    archive_dir = new_scratch_dir(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a hash of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    kept_sha256 = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return near_duplicate_components(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to rebalance the sources, using the corpus word count as the budget."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return temperature_mix(docs, carried=["doc_id", "source"])


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained partly on labels derived from page markup."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    weights = train_extractor(
        label_by_markup(sample_training_pages(pages.select("html")))
    )
    return extract_main_text(pages, weights).drop("html")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a hash of the matching item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert embeddings to offset fixed-point values and return their top eight whitened components.

    ``deviation`` is the squared distance from the mean times ``n**2``, or null on 64-bit overflow.
    Values whose fixed-point form cannot be represented exactly as a double are treated as non-finite.
    """

    def to_fixed_point(value: Column) -> Column:
        return F.when(
            F.abs(value) < 2.0**42, F.floor(value.cast("double") * 1024) + 100_000
        )

    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    model = fit_whitening(vectors, components=8)
    whitened = materialize(
        whiten(vectors, model)
        .filter("whitened IS NOT NULL")
        .select("vec_id", _deviation(model).alias("deviation"), "whitened")
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.size).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        F.lit(identity_error(whitened, model)).alias("identity_error"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner product matches for each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences and distinctive terms for each language and source."""
    audit = audit_sources(read_corpus_table(spark, data_dir, "documents"))
    parts = {
        "pair": audit.pairs.withColumnRenamed("other_source", "item"),
        "term": audit.terms.withColumnRenamed("term", "item"),
    }
    return union_with_label("part", parts).select(
        "lang", "source", "part", "item", F.col("divergence").alias("value"), "rank"
    )


def _deviation(model: WhiteningModel) -> Column:
    """Return the squared distance from the mean times ``n**2``, or null on overflow.

    Overflow is checked explicitly to avoid the cost of an exception on every row of a large table.
    """
    max_long = 2**63 - 1

    def square_difference(value: Column, total: Column) -> Column:
        diff = F.try_subtract(F.try_multiply(value, F.lit(model.size)), total)
        return F.when(
            diff.between(-math.isqrt(max_long), math.isqrt(max_long)), diff * diff
        )

    # Sums of doubles at or above 2**53 may have lost precision.
    totals = [int(total) if abs(total) < 2**53 else None for total in model.total]
    squares = F.zip_with(
        "embedding", F.lit(totals).cast("array<long>"), square_difference
    )
    return F.aggregate(
        squares,
        F.lit(0).cast("long"),
        lambda acc, x: F.when(acc <= max_long - x, acc + x),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
