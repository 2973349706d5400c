"""A size-bounded, broadcast Bloom filter for approximate membership tests on hashes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY, MAX_BITS = 512, 1 << 27
# Each probe derives its bit index from a different part of the hash.
PROBE_SHIFTS = (0, 18, 36)


class BloomFilter:
    """A Bloom filter of at most 16 MiB over a column of 64-bit hashes.

    Only a join prefilter. Very large key sets give more false positives, but never false negatives.
    """

    def __init__(self, df: DataFrame, hash_col: str):
        num_bits = min(1 << (BITS_PER_KEY * (df.count() + 1)).bit_length(), MAX_BITS)
        probes = [
            F.pmod(F.shiftright(hash_col, shift), F.lit(num_bits))
            for shift in PROBE_SHIFTS
        ]
        nonzero_words = (
            df.select(F.explode(F.array(probes)).alias("bit"))
            .groupBy(F.expr("bit DIV 64 AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS value"))
            .toArrow()
        )
        bitset = np.zeros(num_bits // 64, "<i8")
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["value"].to_numpy()
        self._bytes = df.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask for ``hashes``, which may include false positives."""
        mask = self._is_set(hashes)
        for shift in PROBE_SHIFTS[1:]:
            candidates = np.flatnonzero(mask)
            mask[candidates] = self._is_set(hashes[candidates] >> shift)
        return mask

    def _is_set(self, bit_indices: np.ndarray) -> np.ndarray:
        bitset = self._bytes.value
        probed_bytes = bitset.take(bit_indices >> 3 & len(bitset) - 1)
        return (probed_bytes >> (bit_indices.astype(np.uint8) & 7) & 1).view(bool)
