"""Find candidate duplicate passages and assign shards so that copies are co-located.

Each word window has an *anchor*: the shorter n-gram within it that has the minimum hash (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window whose anchor is
unique in the corpus has no duplicates. Adjacent windows usually share an anchor, so one fingerprint
covers a *run* of roughly ``window / 3`` consecutive windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.llm.common.arrays import ngram_hashes, mix64, parent_indices, find_runs
from metricmill.llm.common.batches import (
    columns,
    flatten_list_array,
    to_list_array,
    map_texts,
    text_slices,
)
from metricmill.llm.common.frames import DOCUMENT_KEY
from metricmill.llm.common.words import TokenizedTexts, encode_utf8
from metricmill.storage.workspace import materialize

# A shard holds all occurrences of at most SHARD_ANCHORS anchors. An anchor that occurs more than
# SHARD_OCCURRENCES times is *common* (a hot key), and its runs are spread across shards instead.
SHARD_ANCHORS = 32
SHARD_OCCURRENCES = 256

# Maximum number of common anchors detected up front and salted to avoid skew when counting.
# Any remaining common anchors are detected by the full count.
FREQUENT_ANCHORS = 1 << 16

PASSAGE_SCHEMA = "shard long, common boolean, anchor long, doc long, variant long, start long, passage binary"

POSITION_BITS = np.uint64(0xFFFFFFFF)


class AnchorRuns:
    """Anchor runs for a batch of texts, each with its ``first`` window, ``size`` and ``anchor``.

    The runs of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, words: TokenizedTexts, window: int) -> None:
        anchor_length = max(1, 2 * window // 5)
        hashes = ngram_hashes(words.hashes(), anchor_length)
        sort_keys = hashes & ~POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        window_starts = words.window_starts(window)
        positions = (
            _sliding_minimum(sort_keys, window - anchor_length + 1)[window_starts]
            & POSITION_BITS
        )
        run_starts, self.size = find_runs(positions)
        self.first = window_starts[run_starts]
        self.anchor = hashes[positions[run_starts]].view(np.int64)
        self.bounds = np.searchsorted(self.first, words.bounds)


def find_repeated_anchor_runs(docs_df: DataFrame, window: int) -> DataFrame:
    """Collect each document's runs with repeated anchors as ``marks`` of (``run``, ``shard``).

    Documents without such runs are omitted. An anchor's shard is the minimum hash of the text
    segments containing it, so consecutive anchors of a duplicated passage share a shard and the
    passage is shuffled as one record. Common anchors have a null shard.
    """

    def compute_anchors(texts: pa.Array) -> pa.Array:
        runs = AnchorRuns(TokenizedTexts(encode_utf8(texts)), window)
        return to_list_array(runs.anchor, np.diff(runs.bounds))

    anchors = map_texts("text", compute_anchors, "array<long>")
    anchors_df = materialize(docs_df.select(*DOCUMENT_KEY, anchors.alias("anchors")))
    occurrences_df = anchors_df.select(
        *DOCUMENT_KEY, F.posexplode("anchors").alias("run", "anchor")
    )

    segment_hash = F.xxhash64("variant", F.floor(F.col("run") / SHARD_ANCHORS))
    is_frequent = F.col("salt").isNotNull()
    window_spec = Window.partitionBy("anchor", "salt")
    counts_df = (
        occurrences_df.join(
            F.broadcast(_frequent_anchors(anchors_df)), "anchor", "left"
        )
        .select(
            *occurrences_df.columns,
            F.when(F.isnotnull("frequency"), segment_hash).alias("salt")
        )
        # Repartition explicitly: the window's own shuffle would include every row's segment hash.
        .repartition("anchor", "salt")
        .withColumns(
            {
                "count": F.count("*").over(window_spec),
                "home": F.min(segment_hash).over(window_spec),
            }
        )
    )
    shard = F.when(~is_frequent & (F.col("count") <= SHARD_OCCURRENCES), F.col("home"))
    return (
        counts_df.filter(is_frequent | (F.col("count") > 1))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("run", shard.alias("shard"))).alias("marks"))
    )


def extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the passages covered by each document's ``marks``; ``start`` is a word offset."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield _build_passage_batch(batch[row_slice], window)


def _build_passage_batch(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts(encode_utf8(docs["text"]))
    runs = AnchorRuns(words, window)
    marks, marks_per_text = flatten_list_array(docs["marks"])
    text_idx, local_run_idx = (
        parent_indices(marks_per_text),
        marks.field("run").to_numpy(),
    )
    order = np.lexsort((local_run_idx, text_idx))
    local_run_idx = local_run_idx[order]
    shards = marks.field("shard").take(order)
    is_common = shards.is_null().to_numpy(zero_copy_only=False)
    shard = shards.fill_null(0).to_numpy()
    run_idx = runs.bounds[text_idx] + local_run_idx

    segment_idx = np.where(is_common, local_run_idx // SHARD_ANCHORS, -1)
    group_starts, sizes = find_runs(
        text_idx, run_idx - np.arange(len(run_idx)), shard, segment_idx
    )
    first_run, last_run, text_idx = (
        run_idx[group_starts],
        run_idx[group_starts + sizes - 1],
        text_idx[group_starts],
    )
    first_word = runs.first[first_run]
    last_word = runs.first[last_run] + runs.size[last_run] + window - 2
    spans = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())

    doc, variant = (column[text_idx] for column in columns(docs, *DOCUMENT_KEY))
    start = first_word - words.bounds[text_idx]
    salted_shard = mix64(variant + start).view(np.int64)
    return pa.record_batch(
        {
            "shard": np.where(
                is_common[group_starts], salted_shard, shard[group_starts]
            ),
            "common": is_common[group_starts],
            "anchor": np.where(is_common[group_starts], runs.anchor[first_run], 0),
            "doc": doc,
            "variant": variant,
            "start": start,
            "passage": pa.array([words.data[a:b] for a, b in spans], pa.binary()),
        }
    )


def _frequent_anchors(anchors_df: DataFrame) -> DataFrame:
    """Return the most frequent anchors, estimated from repeats within individual batches."""

    def count_batch_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = np.sort(batch["anchors"].flatten().to_numpy())
            starts, counts = find_runs(anchors)
            is_repeated = counts > 2
            yield pa.record_batch(
                {"anchor": anchors[starts[is_repeated]], "count": counts[is_repeated]}
            )

    return materialize(
        anchors_df.select("anchors")
        .mapInArrow(count_batch_repeats, "anchor long, count long")
        .groupBy("anchor")
        .agg(F.sum("count").alias("frequency"))
        .filter(F.col("frequency") > SHARD_OCCURRENCES)
        .orderBy(F.desc("frequency"), "anchor")
        .limit(FREQUENT_ANCHORS)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Replace each ``values[i]`` with the minimum of ``values[i:i + width]``, in place."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step] = np.minimum(values[:-step], values[step:])
        covered += step
    return values
