"""Detect benchmark questions and answers in a corpus with a single Aho-Corasick automaton.

Storing every window of every item in the automaton would take thirteen times the size of the
benchmark. Instead, each item is split into consecutive *seeds* of half a window, so every window
contains a complete seed. Candidate windows around a seed match are then looked up in the
deduplicated benchmark windows, at a cost independent of how many items share the seed. Each
normalized word is encoded as two characters, regardless of its length.
"""

import math
from collections.abc import Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.llm.common.arrays import (
    sizes_to_offsets,
    merge_intervals,
    concat_ranges,
)
from metricmill.llm.common.batches import (
    to_list_array,
    map_texts,
    slices_by_weight,
    to_struct_array,
)
from metricmill.llm.common.frames import pack_rows, unpack_rows
from metricmill.llm.common.words import ALPHANUMERIC, TokenizedTexts, encode_utf8

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# A compiled benchmark uses about 35 times its raw size in memory on each Python worker.
MAX_BENCHMARK_BYTES = 16 << 20

# A window can occur in every item, so (text, item) pairs are expanded in batches of this size.
PAIR_BATCH_SIZE = 1 << 18

SPAN_TYPE = "struct<first_word: long, end_word: long, start: long, end: long>"
SCAN_TYPE = f"n_words long, spans array<{SPAN_TYPE}>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` to every row.

    Texts are normalized by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. Each
    of an item's ``fields``, such as its question and answer, yields sliding windows of ``window``
    words; a shorter field is a single window. A document word is a hit if it falls inside a matched
    window, and a document is contaminated if at least ``min_percent`` percent of its words are
    hits. ``spans`` lists the matched half-open ranges, as word indices and as code point offsets in
    the original text. ``item_ids`` lists the distinct matched ``item_id`` values as sorted strings.

    The corpus is scanned once, without a shuffle. The benchmark size is checked before broadcast;
    exceeding ``max_benchmark_bytes`` raises ``ValueError``, because the automaton might not fit in
    worker memory.

    Null and empty texts have no words in either input. An item with a null id produces hits but is
    omitted from ``item_ids``. Texts are never truncated, and duplicate rows are each scanned. Empty
    input gives empty output, and an empty benchmark matches nothing. Other columns pass through
    unless a result column has the same name.
    """
    scanned = _scan_documents(
        docs, benchmark, fields, window, min_percent, max_benchmark_bytes
    )
    return unpack_rows(
        scanned, {name: name for name in scanned.columns if name != "row"}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    scanned = _scan_documents(
        docs, benchmark, fields, window, min_percent, max_benchmark_bytes
    )
    return unpack_rows(scanned.filter("NOT contaminated"))


class BenchmarkAutomaton:
    """An automaton over benchmark seeds, with an inverted index from distinct windows to items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.window = window
        self.stride = (window + 1) // 2
        words = TokenizedTexts(encode_utf8(items["text"]), ALPHANUMERIC, lower=True)
        encoded = words.to_arrow().dictionary_encode()
        codes = encoded.indices.to_numpy()
        lengths = words.counts
        offsets = words.bounds[:-1]
        self.code_of = {
            word: code for code, word in enumerate(encoded.dictionary.to_pylist())
        }

        self.automaton, chars = ahocorasick.Automaton(
            ahocorasick.STORE_INTS
        ), self._spell(codes)
        for offset, length in zip(offsets.tolist(), lengths.tolist()):
            seed_size = max(length, 1) if length < window else self.stride
            for start in range(offset, offset + length - seed_size + 1, seed_size):
                self.automaton.add_word(
                    chars[2 * start : 2 * (start + seed_size)], seed_size
                )
        self.automaton.make_automaton()

        starts = concat_ranges(np.maximum(lengths - window + 1, lengths > 0), offsets)
        item_idx = words.text_of(starts)
        keys = self._keys(codes, starts, np.minimum(lengths, window)[item_idx])
        self.windows, window_idx = np.unique(keys, return_inverse=True)
        window_idx, self.holders = np.divmod(
            np.unique(window_idx << 32 | item_idx), 1 << 32
        )
        self.holder_bounds = sizes_to_offsets(np.bincount(window_idx))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Scan for benchmark matches and return one ``SCAN_TYPE`` struct per text."""
        words = TokenizedTexts(encode_utf8(texts), ALPHANUMERIC, lower=True)
        starts, ends, window_idx = self._occurrences(words)
        item_text_idx, item_idx = self._items_of(words.text_of(starts), window_idx)
        starts, ends, text_idx = merge_intervals(starts, ends, words.text_of(starts))
        offsets = words.bounds[text_idx]
        word_spans = {"first_word": starts - offsets, "end_word": ends - offsets}
        spans = to_struct_array(word_spans | words.char_spans(starts, ends))
        item_ids = self.item_ids.take(item_idx)
        return to_struct_array(
            {
                "n_words": words.counts,
                "spans": to_list_array(
                    spans, np.bincount(text_idx, minlength=len(texts))
                ),
                "item_ids": to_list_array(
                    item_ids, np.bincount(item_text_idx, minlength=len(texts))
                ),
            }
        )

    def _spell(self, codes: np.ndarray) -> str:
        """Encode each word as two characters from disjoint ranges, so no match starts mid-word."""
        base = math.isqrt(len(self.code_of)) + 1
        high, low = np.divmod(codes, base)
        code_points = np.stack([high + base, low], axis=1).astype("<u4")
        return code_points.tobytes().decode("utf-32-le", "surrogatepass")

    def _keys(
        self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Encode word ranges of up to one window as fixed-width byte keys for exact comparison."""
        keys = np.full((len(starts), self.window), -1, np.int32)
        for position in range(self.window):
            keys[position < sizes, position] = codes[
                starts[position < sizes] + position
            ]
        return keys.view(f"S{keys.itemsize * self.window}").ravel()

    def _occurrences(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word, end word and window index of every benchmark window match."""
        encoded = words.to_arrow().dictionary_encode()
        unknown_code = len(self.code_of)
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        codes = np.array(
            [self.code_of.get(word, unknown_code) for word in vocabulary], np.int32
        )
        codes = codes[encoded.indices.to_numpy()]
        matches = self.automaton.iter(self._spell(codes)) if len(self.automaton) else ()
        last_char_idx, sizes = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )

        # A match is either an entire short item or a seed somewhere inside a full window.
        starts = last_char_idx // 2 + 1 - sizes
        shifts = np.arange(self.window - self.stride + 1)
        candidates = np.unique(
            np.maximum(starts[sizes == self.stride, None] - shifts, 0)
        )
        starts, ends = np.append(starts, candidates), np.append(
            starts + sizes, candidates + self.window
        )
        in_bounds = ends <= words.bounds[words.text_of(starts) + 1]
        starts, ends = starts[in_bounds], ends[in_bounds]
        keys = self._keys(codes, starts, ends - starts)
        window_idx = np.searchsorted(self.windows, keys)
        is_match = self.windows.take(window_idx, mode="clip") == keys
        return starts[is_match], ends[is_match], window_idx[is_match]

    def _items_of(
        self, texts: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) index pairs that share a matched window."""
        text_idx, window_idx = np.divmod(np.unique(texts << 32 | windows), 1 << 32)
        starts = self.holder_bounds[window_idx]
        pairs = np.zeros(0, np.int64)
        counts = self.holder_bounds[window_idx + 1] - starts
        for batch in slices_by_weight(counts, PAIR_BATCH_SIZE):
            item_idx = self.holders[concat_ranges(counts[batch], starts[batch])]
            pairs = np.union1d(
                pairs, np.repeat(text_idx[batch], counts[batch]) << 32 | item_idx
            )
        return np.divmod(pairs, 1 << 32)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
    min_percent: int,
    max_benchmark_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError(f"a window holds at least one word, not {window}")
    texts = F.array(*(F.col(field).cast("string") for field in fields))
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(texts).alias("text")
    )
    size = items.agg(
        total(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1)
    ).first()[0]
    if size > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark holds {size} bytes, more than max_benchmark_bytes allows; raise that "
            "only if each Python worker has some 35 times as much memory"
        )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"items": items.distinct().toArrow()}
    )

    def scan(texts: pa.Array) -> pa.Array:
        # Workers cache broadcast values across tasks, so each compiles the automaton only once.
        if "automaton" not in broadcast.value:
            broadcast.value["automaton"] = BenchmarkAutomaton(
                broadcast.value["items"], window
            )
        return broadcast.value["automaton"].scan(texts)

    scan_result = map_texts("text", scan, SCAN_TYPE).alias("found")
    scanned = pack_rows(docs, scan_result).select("row", "found.*")
    hit_count = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    n_hit = F.col("n_hit")
    return scanned.select(
        "row",
        "n_words",
        hit_count.alias("n_hit"),
        "spans",
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )
