"""A size-bounded Bloom filter for dropping unmatched rows before a join's shuffle."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB. Exceeding this capacity raises the false positive rate, but never causes false negatives.
MAX_WORDS = 1 << 22

_HASH_BIT_SHIFTS = (34, 40, 46, 52, 58)


class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes. The low bits of a hash select a word, and the high bits select bits in it."""

    def __init__(self, rows: DataFrame, hash_column: Column):
        hashes_df = rows.select(hash_column.alias("hash"))
        words = np.zeros(
            min(1 << (4 * hashes_df.count()).bit_length(), MAX_WORDS), np.uint64
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
            for shift in _HASH_BIT_SHIFTS
        )
        grouped_by_word = hashes_df.groupBy(F.expr(f"hash & {len(words) - 1} as word"))
        nonzero_words = grouped_by_word.agg(
            F.expr(f"bit_or({bitmask_sql}) as bits")
        ).toArrow()
        words[nonzero_words["word"].to_numpy()] = (
            nonzero_words["bits"].to_numpy().view(np.uint64)
        )
        self._words = rows.sparkSession.sparkContext.broadcast(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the filter."""
        hashes = hashes.view(np.uint64)
        words = self._words.value
        words = words[hashes.view(np.int64) & len(words) - 1]
        indices = np.flatnonzero(words >> (hashes >> _HASH_BIT_SHIFTS[0] & 63) & 1)
        for shift in _HASH_BIT_SHIFTS[1:]:
            if len(indices):
                indices = indices[
                    words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
                ]
        return indices
