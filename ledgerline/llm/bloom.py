"""Bloom filters built by Spark and tested in tasks.

Bit positions come from one Spark expression on both sides, so any column type
that Spark can hash works.  A filter has a fixed number of bits, whatever the
number of keys: it can be broadcast safely, and more keys only mean more false
positives, never a missing key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Bloom:
    """``words`` holds the bits, 64 to a word; ``seed`` sets filters apart from each other."""

    def __init__(self, bits: int, hashes: int, seed: int, words: np.ndarray | None = None):
        self.bits, self.hashes, self.seed = max(64, -(-bits // 64) * 64), hashes, seed
        self.words = np.zeros(self.bits // 64, np.int64) if words is None else words

    def positions(self, key: Column) -> Column:
        """Where the bits of ``key`` lie, as an array of longs."""
        return F.array(*[F.pmod(F.xxhash64(key, F.lit(self.seed * 64 + i)), F.lit(self.bits)) for i in range(self.hashes)])

    def filled(self, keys: DataFrame, key: str) -> Bloom:
        """This filter with the keys of a table set; at most one row per word of the filter leaves Spark."""
        at = keys.where(F.col(key).isNotNull()).select(F.explode(self.positions(F.col(key))).alias("at"))
        rows = (
            at.groupBy(F.floor(F.col("at") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("set"))
            .toPandas()
        )
        words = np.zeros(self.bits // 64, np.int64)
        words[rows["word"].to_numpy(np.int64)] = rows["set"].to_numpy(np.int64)
        return Bloom(self.bits, self.hashes, self.seed, words)

    def contains(self, positions: np.ndarray) -> np.ndarray:
        """For rows of positions (n x hashes), whether all their bits are set."""
        if not len(positions):
            return np.zeros(0, bool)
        bit = (self.words[positions >> 6] >> (positions & 63)) & 1
        return bit.astype(bool).all(axis=1)


def rows_of(column, width: int) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
