"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard tool can read a bundle as a plain stream.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Struct layouts and magic numbers from the format specification.
TABLE_HEADER = "<II"
TABLE_ENTRY = "<III"
TABLE_FOOTER = "<IBI"
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Writes frames to a stream. ``finish`` appends the seek table."""

    def __init__(self, sink: BinaryIO, level: int) -> None:
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = []
        self.size = 0

    def add_frame(self, content: bytes) -> int:
        """Write the content as an independently compressed frame and return its index."""
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self.size += len(frame)
        self._entries.append(
            struct.pack(TABLE_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> bytes:
        """Write the seek table and return it."""
        footer = struct.pack(
            TABLE_FOOTER, len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        table = b"".join([*self._entries, footer])
        self._sink.write(struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(table)) + table)
        return table


class SeekableReader:
    """Reads individual frames using the seek table. Raises ``OSError`` on a corrupt bundle."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(TABLE_FOOTER)
        footer_offset = source.seek(0, os.SEEK_END) - footer_size
        n_frames, flags, magic = struct.unpack(
            TABLE_FOOTER, self._read(footer_offset, footer_size)
        )
        if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
            raise OSError("the bundle does not end in a seek table with checksums")
        table_size = n_frames * struct.calcsize(TABLE_ENTRY)
        table = self._read(footer_offset - table_size, table_size)
        self._entries = list(struct.iter_unpack(TABLE_ENTRY, table))
        self._starts = [0, *accumulate(size for size, _, _ in self._entries)]

    def frame(self, frame_index: int) -> bytes:
        """Return the decompressed content of one frame after verifying its checksum."""
        compressed_size, _, checksum = self._entries[frame_index]
        frame = self._read(self._starts[frame_index], compressed_size)
        try:
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise OSError(f"frame {frame_index} of the bundle is damaged") from error
        if _checksum(content) != checksum:
            raise OSError(f"frame {frame_index} of the bundle is damaged")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise OSError("the bundle is too short for its seek table")
        self._source.seek(offset)
        return self._source.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
