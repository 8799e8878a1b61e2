"""Deduplicate passages across the corpus, keeping the first occurrence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricmill.llm.common.arrays import (
    merge_intervals,
    parent_indices,
    concat_ranges,
    find_runs,
)
from metricmill.llm.common.batches import (
    flatten_list_array,
    to_list_array,
    to_struct_array,
    text_slices,
)
from metricmill.llm.common.frames import DOCUMENT_KEY, document_key, unpack_rows
from metricmill.llm.common.words import TokenizedTexts, encode_utf8
from metricmill.llm.substrings.anchors import (
    PASSAGE_SCHEMA,
    extract_passages,
    find_repeated_anchor_runs,
)
from metricmill.llm.substrings.automata import REPEAT_SCHEMA, locate_repeats

WINDOW_WORDS = 20

RESULT_COLUMNS = {
    "text": "string",
    "n_words": "long",
    "n_removed": "long",
    "removed": "array<struct<start: long, end: long>>",
}


def remove_repeats(docs_df: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words``, ``n_removed`` and ``removed``.

    A word is removed if it lies in a window of consecutive words that also occurs earlier in the
    same document or in one with a smaller ``doc_id``. Words are split on ASCII whitespace and
    compared exactly. Duplicates are detected on the input, before any removal. ``removed`` lists
    the deleted half-open spans as code point offsets into the original; the rest keeps its spacing.

    Null, empty and short texts are unchanged. A null ``doc_id`` sorts last, and different texts
    sharing an id are ordered by hash. Rows with the same id and text count as one document and get
    the same result. Long texts are not truncated, no rows are dropped, and empty input gives empty
    output. Other columns pass through unless a result column has the same name.
    """
    return unpack_rows(
        _deduplicate_texts(docs_df, window), {name: name for name in RESULT_COLUMNS}
    )


def drop_repeated_passages(docs_df: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate like ``remove_repeats``, but add no columns and drop rows that lose all words."""
    remaining_df = _deduplicate_texts(docs_df, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return unpack_rows(remaining_df, {"text": "text"})


def _deduplicate_texts(docs_df: DataFrame, window: int) -> DataFrame:
    """Find duplicate passages and remove them from each document.

    Both joins read the same columns of ``keyed_df``, so Spark shuffles the texts only once.
    """
    if window < 1:
        raise ValueError(f"a window holds at least one word, not {window}")
    keyed_df = docs_df.select(
        F.struct("*").withField("text", F.lit("")).alias("row"),
        F.col("text").cast("string"),
        *document_key(),
    )
    repeats_df = (
        keyed_df.join(
            find_repeated_anchor_runs(keyed_df, window).hint("merge"), DOCUMENT_KEY
        )
        .mapInArrow(lambda batches: extract_passages(batches, window), PASSAGE_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("common", "anchor", "shard")
        .mapInArrow(lambda batches: locate_repeats(batches, window), REPEAT_SCHEMA)
    )
    result_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in RESULT_COLUMNS.items())
    )
    return keyed_df.join(
        _build_edits(repeats_df).hint("merge"), DOCUMENT_KEY, "left"
    ).mapInArrow(
        lambda batches: _apply_edits(batches, window),
        StructType([keyed_df.schema["row"], *result_schema]),
    )


def _build_edits(repeats_df: DataFrame) -> DataFrame:
    """Collect repeated window ranges per document, flagging first occurrences as ``original``."""
    location = F.struct(*DOCUMENT_KEY, "start", "end")
    is_candidate = F.col("phrase").isNotNull()
    return (
        repeats_df.groupBy("phrase", F.when(~is_candidate, location))
        .agg(F.min(location).alias("earliest"))
        .select("earliest.*", is_candidate.alias("original"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "end", "original")).alias("edits"))
    )


def _apply_edits(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield _apply_batch_edits(batch[row_slice], window)


def _apply_batch_edits(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    texts = encode_utf8(docs["text"])
    words = TokenizedTexts(texts)
    edits, edits_per_text = flatten_list_array(docs["edits"])
    start, end, is_original = (
        field.to_numpy(zero_copy_only=False) for field in edits.flatten()
    )
    first_word = words.bounds[parent_indices(edits_per_text)] + start
    is_repeat = np.zeros(len(words.starts), bool)
    is_repeat[concat_ranges(end - start, first_word)] = True
    is_repeat[first_word[is_original]] = False
    repeat_starts = np.flatnonzero(is_repeat)
    span_starts, span_ends, text_idx = merge_intervals(
        repeat_starts, repeat_starts + window, words.text_of(repeat_starts)
    )

    byte_spans = (
        np.stack([words.starts[span_starts], words.ends[span_ends - 1]])
        - words.text_starts[text_idx]
    )
    for offset, size in zip(*find_runs(text_idx)):
        texts[text_idx[offset]] = _remove_spans(
            texts[text_idx[offset]], *byte_spans[:, offset : offset + size].tolist()
        )
    null_mask = docs["text"].is_null().to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "row": docs["row"],
            "text": pa.array(texts, pa.binary(), null_mask).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(
                text_idx, span_ends - span_starts, len(texts)
            ).astype(np.int64),
            "removed": to_list_array(
                to_struct_array(words.char_spans(span_starts, span_ends)),
                np.bincount(text_idx, minlength=len(texts)),
            ),
        }
    )


def _remove_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """Remove byte spans, keeping the whitespace from whichever side has more line breaks."""
    parts, gap_before = [], b""
    for start, end in zip([0, *ends], [*starts, len(text)]):
        segment = text[start:end]
        if content := segment.strip():
            gap_after = segment[: len(segment) - len(segment.lstrip())]
            if parts or start == 0:
                parts.append(
                    max(gap_after, gap_before, key=lambda gap: gap.count(b"\n"))
                )
            parts.append(content)
            gap_before = segment[len(segment.rstrip()) :]
    return b"".join([*parts, text[len(text.rstrip()) :]]) if parts else b""
