"""Text statistics and the feature vector derived from them for outlier detection."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName
from metricmill.llm.common.arrays import (
    ngram_hashes,
    merge_intervals,
    mix64,
    duplicate_mask,
)
from metricmill.llm.common.batches import map_texts, to_struct_array
from metricmill.llm.common.words import NON_SPACE, TokenizedTexts, encode_utf8

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Byte values included in each count. Bytes 128 to 191 are UTF-8 continuation bytes.
COUNTED_BYTES = {
    "word_chars": [
        byte for byte in range(256) if NON_SPACE[byte] and not 128 <= byte < 192
    ],
    "n_symbols": list(SYMBOLS.encode()),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_punctuation": [ord(char) for char in string.punctuation if char not in SYMBOLS],
}
COUNTS = (
    "n_words",
    *COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)

# A feature's resolution is its typical variation between good-quality texts. It is the fallback
# scale when the fitted variance is zero, e.g. for a feature that is 0 in most texts.
WORD_LENGTH_RESOLUTION = 0.08
SHARE_RESOLUTIONS = {
    ("n_symbols", "word_chars"): 0.035,
    ("n_capitals", "word_chars"): 0.06,
    ("n_digits", "word_chars"): 0.09,
    ("n_punctuation", "word_chars"): 0.05,
    ("n_dup_lines", "n_lines"): 0.16,
    ("n_repeat_words", "n_words"): 0.16,
    ("n_echoes", "n_words"): 0.09,
}
RESOLUTIONS = np.array([WORD_LENGTH_RESOLUTION, *SHARE_RESOLUTIONS.values()])


def text_counts(text: ColumnOrName) -> Column:
    """Return a struct of the ``COUNTS`` fields, all of which are 0 for null or empty text.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by any
    8-gram that occurs at least twice in the text, and ``n_echoes`` counts words that are identical
    to the preceding word.
    """
    return map_texts(text, _count_batch, ", ".join(f"{name} long" for name in COUNTS))


def feature_vector(counts: Column) -> Column:
    """Build a vector of the log mean word length followed by the arcsine-transformed ratios.

    The arcsine square root transform stabilizes each ratio's sampling variance. Adding one to the
    denominator shrinks the ratios of very short texts towards zero.
    """
    log_word_length = F.log((counts["word_chars"] + 1) / (counts["n_words"] + 1))
    ratios = (
        counts[numerator] / (counts[denominator] + 1)
        for numerator, denominator in SHARE_RESOLUTIONS
    )
    return F.array(log_word_length, *(F.asin(F.sqrt(ratio)) for ratio in ratios))


def _count_batch(column: pa.Array) -> pa.Array:
    texts = encode_utf8(column)
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    bigram_starts = words.window_starts(2)
    adjacent_repeats = bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return to_struct_array(
        {
            "n_words": words.counts,
            **{
                name: byte_counts[:, byte_values].sum(axis=1)
                for name, byte_values in COUNTED_BYTES.items()
            },
            "n_lines": [len(lines) for lines in lines_per_text],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
            "n_repeat_words": _count_repeated_window_words(words, hashes),
            "n_echoes": np.diff(np.searchsorted(adjacent_repeats, words.bounds)),
        }
    )


def _count_repeated_window_words(
    words: TokenizedTexts, hashes: np.ndarray
) -> np.ndarray:
    n_texts = len(words.counts)
    text_salts = np.repeat(mix64(np.arange(n_texts)), words.counts)
    window_hashes = ngram_hashes(hashes, REPEAT_WINDOW) ^ text_salts
    starts = words.window_starts(REPEAT_WINDOW)
    starts = starts[duplicate_mask(window_hashes[starts])]
    span_starts, span_ends, text_indices = merge_intervals(
        starts, starts + REPEAT_WINDOW, words.text_of(starts)
    )
    return np.bincount(text_indices, span_ends - span_starts, n_texts).astype(np.int64)
