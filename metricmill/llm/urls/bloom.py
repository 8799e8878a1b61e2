"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed inside the JVM.

A key sets one bit in each of the eight 64-bit words of a single block, so a probe is one lookup.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.operators.joins import FIELD_BYTES, ROW_BYTES
from metricmill.settings import BROADCAST_BYTES
from metricmill.storage.workspace import materialize

WORD_COLUMNS = [f"_word_{word_idx}" for word_idx in range(8)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)
BROADCAST_BYTES_PER_BLOCK = ROW_BYTES + FIELD_BYTES * (1 + len(WORD_COLUMNS))

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16


class BlockedBloomFilter:
    """A Bloom filter over a column's values, with no false negatives.

    Its size is capped by the broadcast limit. Beyond that, more keys raise the false positive rate.
    """

    def __init__(
        self, keys: DataFrame, column: str, bits_per_key: int = BITS_PER_KEY
    ) -> None:
        self.column = column
        max_blocks = BROADCAST_BYTES.get(keys.sparkSession) // BROADCAST_BYTES_PER_BLOCK
        target_blocks = math.ceil(keys.count() * bits_per_key / BLOCK_BITS)
        self.n_blocks = max(1, min(target_blocks, max_blocks))
        word_aggs = (F.bit_or(self._bit(word)).alias(word) for word in WORD_COLUMNS)
        self.blocks = materialize(keys.groupBy(self._block()).agg(*word_aggs))

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, true if the row's key may be in the filter. Null keys give false."""
        bits_set = (
            F.col(word).bitwiseAND(self._bit(word)) != 0 for word in WORD_COLUMNS
        )
        might_contain = reduce(operator.and_, bits_set, F.col(self.column).isNotNull())
        return (
            df.select("*", self._block())
            .join(F.broadcast(self.blocks), "_block", "left")
            .select(
                *df.columns, F.coalesce(might_contain, F.lit(False)).alias(output_col)
            )
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(self.column), self.n_blocks).alias("_block")

    def _bit(self, word: str) -> Column:
        """Return the key's bit mask. Each word uses a different six-bit slice of a second hash."""
        second_hash = F.xxhash64(F.lit(1), self.column)
        bit_idx = F.shiftright(second_hash, 6 * WORD_COLUMNS.index(word)).bitwiseAND(63)
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx.cast("int"))
