"""Filter wide rows by key with a broadcast Bloom filter, to avoid shuffling text and file contents for a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.storage.scratch import materialize

# Maximum (word index, bitmask) rows in a Bloom filter. False positives stay rare up to about five keys per word.
SCREEN_WORDS = 1 << 21

_HASH_BIT_OFFSETS = (34, 40, 46, 52, 58)


def _bloom_word_and_mask(key: tuple[Column | str, ...]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a key."""
    key_hash = F.xxhash64(*key)
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_BIT_OFFSETS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return key_hash.bitwiseAND(SCREEN_WORDS - 1), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )


class KeyBloomFilter:
    """A Bloom filter over the ``key`` of ``rows``, stored as a table small enough to broadcast for any input size.

    There are no false negatives, even for null keys. False positives are rare until there are millions of keys;
    follow with an exact join if they matter. Probe keys must have the same types as the keys used to build the filter.
    """

    def __init__(self, rows: DataFrame, *key: Column | str):
        word_index, mask = _bloom_word_and_mask(key)
        words = rows.groupBy(word_index.alias("_screen_word")).agg(
            F.bit_or(mask).alias("_screen_bits")
        )
        self._words = F.broadcast(materialize(words, "screen"))

    def _joined(
        self, rows: DataFrame, key: tuple[Column | str, ...], how: str
    ) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(key)
        might_contain = (self._words["_screen_word"] == word_index) & (
            self._words["_screen_bits"].bitwiseAND(mask) == mask
        )
        return rows.join(self._words, might_contain, how)

    def passing(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """Return the ``rows`` whose ``key`` may be in the filter."""
        return self._joined(rows, key, "left_semi")

    def stopped(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """Return the ``rows`` whose ``key`` is definitely not in the filter."""
        return self._joined(rows, key, "left_anti")
