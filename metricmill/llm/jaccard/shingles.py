"""Word shingle sets, represented as sorted 64-bit hashes called tokens."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from metricmill.functions import ColumnOrName
from metricmill.llm.common.arrays import (
    sizes_to_offsets,
    run_start_mask,
    ngram_hashes,
    parent_indices,
    concat_ranges,
)
from metricmill.llm.common.batches import to_list_array, map_texts, to_struct_array
from metricmill.llm.common.words import TokenizedTexts, encode_utf8


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in one flat array, and the token count per text.

    A text with fewer than ``length`` words yields a single shingle, or none if it has no words.
    """
    words = TokenizedTexts(encode_utf8(texts), lower=True)
    padded_offsets = sizes_to_offsets(np.maximum(words.counts, length))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(words.counts, padded_offsets[:-1])] = words.hashes()
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    tokens = ngram_hashes(padded_hashes, length)[
        concat_ranges(counts, padded_offsets[:-1])
    ]
    for start, end in pairwise(sizes_to_offsets(counts).tolist()):
        tokens[start:end].sort()
    text_indices = parent_indices(counts)
    distinct_mask = run_start_mask(tokens, text_indices)
    return tokens[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )


def token_set(text: ColumnOrName, length: int) -> Column:
    """Return an array column of each text's distinct tokens."""

    def compute_tokens(texts: pa.Array) -> pa.Array:
        tokens, sizes = shingle_sets(texts, length)
        return to_list_array(tokens.view(np.int64), sizes)

    return map_texts(text, compute_tokens, "array<long>")


def set_summary(text: ColumnOrName, length: int) -> Column:
    """Return a struct of ``n_shingles`` and a 128-bit ``digest`` of the text's shingle set."""

    def compute_summary(texts: pa.Array) -> pa.Array:
        tokens, sizes = shingle_sets(texts, length)
        spans = pairwise(sizes_to_offsets(sizes).tolist())
        digests = [
            xxhash.xxh3_128_digest(tokens[start:end].tobytes()) for start, end in spans
        ]
        return to_struct_array({"n_shingles": sizes, "digest": digests})

    return map_texts(text, compute_summary, "n_shingles long, digest binary")
