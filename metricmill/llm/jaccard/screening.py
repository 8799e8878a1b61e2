"""Prefilter that drops documents whose segment allocation has zero cost.

Most documents have enough segments unique to them to rule out any match. This step scans every
segment in the corpus, so it avoids a row per segment: truncated keys and the resulting counts are
shuffled as packed arrays, one row per bucket. A key collision only causes a false positive, which
passes the document on to the full allocation.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.llm.common.arrays import mix64, find_runs
from metricmill.llm.common.batches import columns, to_list_array, text_slices
from metricmill.llm.common.frames import document_key
from metricmill.llm.jaccard.segments import Segments, layouts
from metricmill.llm.jaccard.shingles import shingle_sets
from metricmill.operators.reshape import union_by_name
from metricmill.settings import get_max_parallelism

# At this many tokens per bucket, about 1 in 2,000 of the 32-bit keys collides.
TOKENS_PER_BUCKET = 1 << 22

# Number of entries a task buffers before merging them.
MERGE_KEYS = 1 << 19

# Parallel arrays of value (a key or a count), document and level. The level is 0 for the document's
# own band, 1 for the band below, and SHARED for a key that occurs in multiple documents.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]
SHARED = -1

PACKED_SCHEMA = "bucket int, values array<int>, docs array<long>, levels array<tinyint>"

Batches = Iterator[pa.RecordBatch]


def find_candidate_documents(
    docs: DataFrame, sizes: DataFrame, length: int, threshold: Fraction
) -> DataFrame:
    """Return each ``doc`` that may match another document.

    ``sizes`` holds ``doc`` and ``n_shingles`` for every row. Rows with the same id are aggregated
    together, which can only add candidates.
    """
    n_tokens = sizes.agg(total("n_shingles")).first()[0]
    n_tasks = get_max_parallelism(docs.sparkSession)
    n_buckets = n_tasks * max(1, math.ceil(n_tokens / TOKENS_PER_BUCKET / n_tasks))

    def partition_by_bucket(packed: DataFrame) -> DataFrame:
        return packed.repartitionById(n_tasks, F.col("bucket")).sortWithinPartitions(
            "bucket"
        )

    unshared_counts = (
        docs.select(document_key()[0], F.col("text").cast("string"))
        .mapInArrow(
            lambda batches: _emit_keys(batches, length, threshold, n_buckets),
            PACKED_SCHEMA,
        )
        .transform(partition_by_bucket)
        .mapInArrow(
            lambda batches: _count_unshared_keys(batches, n_buckets), PACKED_SCHEMA
        )
        .transform(partition_by_bucket)
        .mapInArrow(_sum_unshared_counts, "unshared int, doc long, level tinyint")
    )
    required_counts = sizes.select("doc", "n_shingles").mapInArrow(
        lambda batches: _emit_required_key_counts(batches, threshold),
        "doc long, level tinyint, segments long, spare long",
    )
    return (
        union_by_name(unshared_counts, required_counts)
        .groupBy("doc", "level")
        .agg(
            (total("segments") - total("unshared") > F.min("spare")).alias("unsettled")
        )
        .filter("unsettled")
        .select("doc")
    )


def _emit_required_key_counts(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        doc_ids, sizes = columns(batch, "doc", "n_shingles")
        for level, layout in enumerate(layouts(sizes, threshold)):
            yield pa.record_batch(
                {
                    "doc": doc_ids[layout.sets],
                    "level": np.full(len(layout.sets), level, np.int8),
                    "segments": layout.n_segments,
                    "spare": layout.n_segments - layout.needed,
                }
            )


def _emit_keys(
    batches: Batches, length: int, threshold: Fraction, n_buckets: int
) -> Batches:
    def merge_and_pack(parts: list[Entries]) -> pa.RecordBatch:
        """Merge keys and bucket them by their upper 32 bits, storing only the lower 32."""
        keys, docs, levels = _merge_keys(parts)
        return _pack_buckets(keys >> 32, keys, docs, levels)

    buffer = []
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            doc_ids = batch["doc"][chunk].to_numpy()
            tokens, sizes = shingle_sets(batch["text"][chunk], length)
            for level, layout in enumerate(layouts(sizes, threshold)):
                segments = Segments(tokens, sizes, layout)
                keys = segments.subset_keys() % np.uint64(n_buckets << 32)
                levels = np.full(len(keys), level, np.int8)
                buffer.append((keys, doc_ids[layout.sets[segments.member]], levels))
            if _size(buffer) >= MERGE_KEYS:
                yield merge_and_pack(buffer)
                buffer = []
    if buffer:
        yield merge_and_pack(buffer)


def _count_unshared_keys(batches: Batches, n_buckets: int) -> Batches:
    for _, docs, levels in _iter_merged_buckets(batches, _merge_keys):
        is_unshared = levels != SHARED
        ones = np.ones(is_unshared.sum(), np.int32)
        counts, docs, levels = _merge_counts(
            [(ones, docs[is_unshared], levels[is_unshared])]
        )
        yield _pack_buckets(mix64(docs) % np.uint64(n_buckets), counts, docs, levels)


def _sum_unshared_counts(batches: Batches) -> Batches:
    for entries in _iter_merged_buckets(batches, _merge_counts):
        yield pa.record_batch(list(entries), ["unshared", "doc", "level"])


def _merge_keys(parts: list[Entries]) -> Entries:
    """Deduplicate entries by key, marking keys that occur more than once as ``SHARED``."""
    keys, docs, levels = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    starts, counts = find_runs(keys[order])
    first, is_unique = order[starts], counts == 1
    return (
        keys[first],
        docs[first] * is_unique,
        np.where(is_unique, levels[first], np.int8(SHARED)),
    )


def _merge_counts(parts: list[Entries]) -> Entries:
    """Sum the counts by document and level."""
    counts, docs, levels = map(np.concatenate, zip(*parts))
    table = pa.table({"count": counts, "doc": docs, "level": levels})
    summed = table.group_by(["doc", "level"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    counts, docs, levels = columns(summed, "count_sum", "doc", "level")
    return counts.astype(np.int32), docs, levels


def _pack_buckets(
    buckets: np.ndarray, values: np.ndarray, docs: np.ndarray, levels: np.ndarray
) -> pa.RecordBatch:
    """Pack one row per bucket, sorted by document so ``docs`` and ``levels`` compress well."""
    buckets = buckets.astype(np.int32)
    order = np.lexsort((levels, docs, buckets))
    starts, sizes = find_runs(buckets[order])
    arrays = {"values": values.astype(np.int32), "docs": docs, "levels": levels}
    return pa.record_batch(
        {"bucket": buckets[order[starts]]}
        | {name: to_list_array(array[order], sizes) for name, array in arrays.items()}
    )


def _iter_merged_buckets(
    batches: Batches, merge: Callable[[list[Entries]], Entries]
) -> Iterator[Entries]:
    """Yield each bucket's merged entries, merging incrementally to limit memory use on hot keys."""
    current_bucket = None
    buffer = []
    buffer_limit = 4 * MERGE_KEYS
    for batch in batches:
        (buckets,) = columns(batch, "bucket")
        for start, size in zip(*find_runs(buckets)):
            if buffer and buckets[start] != current_bucket:
                yield merge(buffer)
                buffer = []
            current_bucket, rows = buckets[start], batch[start : start + size]
            buffer.append(
                tuple(column.flatten().to_numpy() for column in rows.columns[1:])
            )
            if _size(buffer) > buffer_limit:
                buffer = [merge(buffer)]
                buffer_limit = max(buffer_limit, 2 * _size(buffer))
    if buffer:
        yield merge(buffer)


def _size(parts: Iterable[Entries]) -> int:
    return sum(len(values) for values, _, _ in parts)
