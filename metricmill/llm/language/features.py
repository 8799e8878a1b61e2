"""Word extraction and feature hashing for language identification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricmill.llm.common.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)
from metricmill.llm.common.words import ALPHABETIC, TokenizedTexts, encode_utf8

# Lengths are in UTF-8 bytes, which works for both Latin scripts and scripts without spaces.
GRAM_BYTES = (1, 2, 3)
AFFIX_BYTES = (2, 3, 4)
SLOT_BITS = 18

# Flattened feature slots for a batch of words, and the slot count per word (at least 1).
Features = tuple[np.ndarray, np.ndarray]


class LetterWords:
    """The words in a batch of texts that contain at least one letter.

    ``places`` holds their indices in ``words``, ``counts`` the number per text, and ``codes`` their
    indices in ``vocabulary``, which holds each distinct spelling, lowercased.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenizedTexts(encode_utf8(texts), ALPHABETIC, lower=True)
        encoded = self.words.to_arrow().dictionary_encode()
        unique_words = encoded.dictionary.view(pa.large_string())
        codes = encoded.indices.to_numpy()
        has_letter = pc.match_substring_regex(unique_words, r"\pL").to_numpy(
            zero_copy_only=False
        )
        self.vocabulary = pc.utf8_lower(unique_words)
        self.places = np.flatnonzero(has_letter[codes])
        self.codes = codes[self.places]
        self.counts = np.diff(np.searchsorted(self.places, self.words.bounds))


def word_features(vocabulary: pa.Array, lexicon: np.ndarray) -> list[Features]:
    """Extract the n-gram, affix and lexicon features of each word.

    ``lexicon`` holds the sorted hashes of the known words. Each has a dedicated slot after the
    hashed slots, and all out-of-vocabulary words share the last slot.
    """
    words = tokenize_vocabulary(vocabulary)
    sizes = words.ends - words.starts
    ones = np.ones(len(vocabulary), np.int64)
    raw_features = []
    for length in GRAM_BYTES:
        counts = np.maximum(sizes - length + 1, 1)
        lengths = np.repeat(np.minimum(sizes, length), counts)
        raw_features.append(
            (words.load(concat_ranges(counts, words.starts), lengths), counts)
        )
    for length in AFFIX_BYTES:
        lengths = np.minimum(sizes, length)
        raw_features.append((words.load(words.starts, lengths), ones))
        raw_features.append((words.load(words.ends - lengths, lengths), ones))
    hashed_features = [
        (((values + salt) * GOLDEN_GAMMA >> 64 - SLOT_BITS).view(np.int64), counts)
        for (values, counts), salt in zip(
            raw_features, mix64(np.arange(len(raw_features)))
        )
    ]
    lexicon_indices = pc.index_in(
        pa.array(words.hashes()), pa.array(lexicon)
    ).fill_null(len(lexicon))
    return [
        *hashed_features,
        (lexicon_indices.to_numpy() + np.int64(1 << SLOT_BITS), ones),
    ]


def n_slots(lexicon: np.ndarray) -> int:
    """Return the total number of feature slots."""
    return (1 << SLOT_BITS) + len(lexicon) + 1


def tokenize_vocabulary(vocabulary: pa.Array) -> TokenizedTexts:
    """Tokenize a vocabulary as a single space-separated text."""
    list_array = pa.LargeListArray.from_arrays([0, len(vocabulary)], vocabulary)
    return TokenizedTexts(
        encode_utf8(pc.binary_join(list_array, pa.scalar(" ", vocabulary.type)))
    )


def word_scores(features: list[Features], weights: np.ndarray) -> np.ndarray:
    """Sum the feature weights for each word and language."""
    scores = 0
    for slots, counts in features:
        slot_weights = weights.take(slots, axis=0)
        scores += (
            slot_weights
            if len(slots) == len(counts)
            else np.add.reduceat(slot_weights, sizes_to_offsets(counts)[:-1])
        )
    return scores
