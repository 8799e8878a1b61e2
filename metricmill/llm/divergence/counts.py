"""Term counts and document frequencies per language and source."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import sum_aggregates
from metricmill.llm.common.arrays import run_start_mask, parent_indices, find_runs
from metricmill.llm.common.batches import CHUNK_BYTES, columns, slices_by_weight
from metricmill.llm.common.words import ALPHABETIC, TokenizedTexts, encode_utf8
from metricmill.operators.reshape import union_by_name

GROUP_KEY = ["lang", "source"]

# Sentinel term (real terms are never empty). Every document includes it with a count of 0, so
# groups with no words still get a row.
BLANK = ""

COUNT_SCHEMA = "lang string, source string, term string, count long, documents long"


def term_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences (``count``) and ``documents`` per ``lang``, ``source`` and ``term``."""
    key_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in GROUP_KEY
    )
    texts = docs.select(*key_cols, F.col("text").cast("string").alias("text"))
    return _sum_partial_counts(texts.mapInArrow(_count_partition, COUNT_SCHEMA))


def update_term_counts(
    counts: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None
) -> DataFrame:
    """Incrementally update ``term_counts``, scanning only the added and removed documents.

    The counts include rare terms, so a term can cross the audit threshold in either direction.
    Groups with no remaining documents are dropped. The job fails if a count becomes negative.
    """
    partials = [counts] if added is None else [counts, term_counts(added)]
    if removed is not None:
        negated = {name: -F.col(name) for name in ("count", "documents")}
        partials.append(term_counts(removed).withColumns(negated))
    error = F.raise_error(F.lit("the documents to remove were not all in the corpus"))
    has_docs = F.when(F.least("count", "documents") < 0, error).otherwise(
        F.col("documents") > 0
    )
    return _sum_partial_counts(union_by_name(*partials)).filter(has_docs)


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy(*GROUP_KEY, "term").agg(
        *sum_aggregates("count", "documents")
    )


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one chunk at a time to bound memory, leaving aggregation to Spark, which can spill."""
    for batch in batches:
        # Sort by group: a chunk with fewer groups repeats more terms and pre-aggregates better.
        order = pc.sort_indices(
            batch, [(name, "ascending") for name in GROUP_KEY]
        ).to_numpy()
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in slices_by_weight(sizes[order], CHUNK_BYTES):
            yield _count_chunk(batch.take(order[chunk]))


def _count_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Count terms in a chunk of documents. Rows of the same group must be contiguous."""
    words = TokenizedTexts(encode_utf8(docs["text"]), ALPHABETIC, lower=True)
    encoded = words.to_arrow().dictionary_encode()
    group_starts, group_sizes = find_runs(*columns(docs, *GROUP_KEY))
    postings = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | parent_indices(words.counts)
    )
    term_idx = postings >> 32
    group_rows = np.repeat(group_starts, group_sizes)[postings & 0xFFFFFFFF]
    starts, counts = find_runs(term_idx, group_rows)
    doc_counts = np.bincount(
        parent_indices(counts)[run_start_mask(postings)], minlength=len(counts)
    )

    key_rows = np.append(group_rows[starts], group_starts)
    blank_counts = np.zeros_like(group_starts)
    terms = (
        encoded.dictionary.take(term_idx[starts]).cast(pa.binary()).view(pa.string())
    )
    return pa.record_batch(
        {name: docs[name].take(key_rows) for name in GROUP_KEY}
        | {
            "term": pa.concat_arrays([terms, pa.repeat(BLANK, len(blank_counts))]),
            "count": np.append(counts, blank_counts),
            "documents": np.append(doc_counts, group_sizes),
        }
    )
