"""A bounded-size, single-hash Bloom filter for pruning non-matching rows before a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One 64-bit word per hash, clamped to these bounds. Exceeding the maximum only raises the false positive rate.
MIN_WORDS, MAX_WORDS = 1 << 19, 1 << 23


class BitFilter:
    """Bloom filter built from a single-column DataFrame of 64-bit hashes. The input is scanned twice."""

    def __init__(self, hashes: DataFrame):
        words = np.zeros(min(max(hashes.count(), MIN_WORDS), MAX_WORDS), np.int64)
        word_index = F.pmod(F.shiftright("hash", 6), F.lit(len(words)))
        bitmask = F.bit_or(F.expr("shiftleft(1L, int(hash & 63))"))
        indices, values = (
            hashes.toDF("hash").groupBy(word_index).agg(bitmask).toArrow().columns
        )
        words[indices.to_numpy()] = values.to_numpy()
        self._words = hashes.sparkSession.sparkContext.broadcast(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership inside a task. False positives are possible, false negatives are not."""
        words = self._words.value
        return (words[(hashes >> 6) % len(words)] >> (hashes & 63) & 1).astype(bool)

    def passing(self, hash_col: Column) -> Column:
        """Return a boolean column that applies ``passes`` to ``hash_col``."""

        @F.arrow_udf("boolean")
        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.passes(hashes.to_numpy()))

        return might_contain(hash_col)
