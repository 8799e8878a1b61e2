"""Verify repeated phrases within a shard and locate every occurrence with Aho-Corasick."""

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from metricmill.llm.common.arrays import run_start_mask, ngram_hashes, mix64, find_runs
from metricmill.llm.common.batches import columns, slices_by_weight, rebatch_by_key
from metricmill.llm.common.words import TokenizedTexts, encode_utf8

# Small shards share an automaton up to this many bytes of text. The automaton scans a node's
# children linearly, so a larger vocabulary would slow it down.
AUTOMATON_BYTES = 1 << 17

REPEAT_SCHEMA = "doc long, variant long, start long, end long, phrase binary"


def locate_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find ranges ``[start, end)`` of duplicate windows in passages sorted by shard.

    Rows with a null ``phrase`` mark duplicates. For a window with a common anchor, a shard sees
    only some occurrences. It marks all of them as duplicates and emits the earliest again with a
    digest in ``phrase``. Across shards, the earliest such candidate per phrase is the original.
    """
    for batch in rebatch_by_key(batches, "shard"):
        starts, _ = find_runs(*columns(batch, "shard"))
        shard_bytes = np.add.reduceat(
            pc.binary_length(batch["passage"]).to_numpy(), starts
        )
        bounds = np.append(starts, batch.num_rows)
        for shard_slice in slices_by_weight(shard_bytes, AUTOMATON_BYTES):
            yield _find_batch_repeats(
                batch[bounds[shard_slice.start] : bounds[shard_slice.stop]], window
            )


def _find_batch_repeats(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    passages = passages.sort_by([("doc", "ascending"), ("variant", "ascending")])
    doc, variant, start, is_common = columns(
        passages, "doc", "variant", "start", "common"
    )
    words = TokenizedTexts(encode_utf8(passages["passage"]))
    window_starts = words.window_starts(window)
    passage_idx = words.text_of(window_starts)
    word_offsets = start[passage_idx] + window_starts - words.bounds[passage_idx]
    corpus_order = (
        np.cumsum(run_start_mask(doc, variant))[passage_idx] << 32 | word_offsets
    )

    match_idx, phrase_ids = _occurrences(words, window_starts, window)
    earliest = np.full(len(window_starts), np.iinfo(np.int64).max)
    np.minimum.at(earliest, phrase_ids, corpus_order[match_idx])
    is_repeat = np.zeros(len(window_starts), bool)
    is_repeat[match_idx] = corpus_order[match_idx] > earliest[phrase_ids]

    flagged_idx = np.flatnonzero(is_repeat | is_common[passage_idx])
    run_starts, sizes = find_runs(
        passage_idx[flagged_idx], flagged_idx - np.arange(len(flagged_idx))
    )
    candidate_idx = np.flatnonzero(is_common[passage_idx] & ~is_repeat)
    output_idx = np.concatenate([flagged_idx[run_starts], candidate_idx])
    digests = [None] * len(run_starts) + _window_digests(
        words, window_starts[candidate_idx], window
    )
    return pa.record_batch(
        {
            "doc": doc[passage_idx[output_idx]],
            "variant": variant[passage_idx[output_idx]],
            "start": word_offsets[output_idx],
            "end": word_offsets[output_idx]
            + np.concatenate([sizes, np.ones_like(candidate_idx)]),
            "phrase": pa.array(digests, pa.binary()),
        }
    )


def _occurrences(
    words: TokenizedTexts, window_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows that match a repeated phrase, and their phrase ids.

    Each distinct word is encoded as one character, so the automaton matches exact word sequences.
    """
    word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
    encoded_text = word_ids.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    fingerprints = ngram_hashes(mix64(word_ids), window)[window_starts]
    _, first_idx, counts = np.unique(
        fingerprints, return_index=True, return_counts=True
    )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, start in enumerate(
        window_starts[np.sort(first_idx[counts > 1])].tolist()
    ):
        automaton.add_word(encoded_text[start : start + window], phrase_id)
    automaton.make_automaton()
    matches = automaton.iter(encoded_text) if len(automaton) else ()
    last_word, phrase_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )

    word_to_window = np.full(len(word_ids), -1)
    word_to_window[window_starts] = np.arange(len(window_starts))
    match_idx = word_to_window[last_word - window + 1]
    within_one_passage = match_idx >= 0
    return match_idx[within_one_passage], phrase_ids[within_one_passage]


def _window_digests(
    words: TokenizedTexts, window_starts: np.ndarray, window: int
) -> list[bytes]:
    spans = zip(
        words.starts[window_starts].tolist(),
        words.ends[window_starts + window - 1].tolist(),
    )
    return [
        xxhash.xxh3_128_digest(b" ".join(words.data[a:b].split())) for a, b in spans
    ]
