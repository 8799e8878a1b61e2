"""Vectorized word tokenization, with words represented as UTF-8 byte offsets."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from metricmill.llm.common.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

# Translation tables that map word bytes to 1. All non-ASCII bytes count as word bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))

LOAD_BYTES = 8
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(LOAD_BYTES + 1)], np.uint64
)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


class TokenizedTexts:
    """A batch of texts, concatenated and split into words that are indexed across the batch.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` has ``counts[i]`` words,
    starting at word index ``bounds[i]``. ``lower`` lowercases A-Z only.
    """

    def __init__(
        self, texts: Iterable[bytes], word_bytes: bytes = NON_SPACE, lower: bool = False
    ) -> None:
        texts = list(texts)
        joined = b" ".join([b"", *texts, b" " * LOAD_BYTES])
        self.data = joined.lower() if lower else joined
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(np.maximum(self.counts - length + 1, 0), self.bounds[:-1])

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._edges)),
            pa.py_buffer(self.data),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return gaps_and_words.take(np.arange(1, len(self._edges), 2))

    def load(self, offsets: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read ``sizes`` bytes (at most eight) at each offset as a little-endian uint64."""
        uint64_view = np.ndarray(
            len(self.data) - LOAD_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(sizes, LOAD_BYTES)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sizes = self.ends - self.starts
        hashes = mix64(self.load(self.starts, sizes))
        long_words = np.flatnonzero(sizes > LOAD_BYTES)
        extra_loads = (sizes[long_words] - 1) // LOAD_BYTES
        word_idx = long_words[parent_indices(extra_loads)]
        offsets = concat_ranges(extra_loads, 1) * LOAD_BYTES
        chunks = self.load(self.starts[word_idx] + offsets, sizes[word_idx] - offsets)
        np.add.at(hashes, word_idx, mix64(chunks ^ mix64(offsets)))
        return mix64(hashes + sizes.view(np.uint64))

    def char_offsets(self, offsets: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.int8) < -64)
        starts = self.text_starts[text_idx]
        extra_bytes = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, starts
        )
        return offsets - starts - extra_bytes

    def char_spans(
        self, start_words: np.ndarray, end_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert half-open word ranges to per-text ``start`` and ``end`` code point offsets."""
        offsets = np.stack([self.starts[start_words], self.ends[end_words - 1]])
        return dict(
            zip(("start", "end"), self.char_offsets(offsets, self.text_of(start_words)))
        )
