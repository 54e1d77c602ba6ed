"""Bloom filter for pre-filtering a large table by key without shuffling it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words to broadcast, regardless of the number of keys.
SIEVE_WORDS = 2**20
BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter over a DataFrame's keys. Key types must match on the build and probe sides.

    There are no false negatives, even for null keys. False positives do occur, more often beyond
    ten million keys, so follow the filter with an exact join or aggregation.
    """

    def __init__(self, build_df: DataFrame, keys: Sequence[str]):
        key_hash = F.xxhash64(*keys)
        word_index = F.shiftrightunsigned(key_hash, 32) % SIEVE_WORDS
        bits = [
            F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
            for n in range(BITS_PER_KEY)
        ]
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bits
        )
        word_mask = F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks)).alias("_bits")
        self._words = F.broadcast(
            build_df.groupBy(word_index.alias("_word")).agg(word_mask)
        )
        self._passes: list[Column] = [word_index == F.col("_word")]
        self._passes += [F.getbit("_bits", bit) == 1 for bit in bits]

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives."""
        return df.join(self._words, self._passes, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return df.join(self._words, self._passes, "anti")
