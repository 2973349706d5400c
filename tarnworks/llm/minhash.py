"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search".
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from tarnworks.llm.arrays import (
    sizes_to_offsets,
    mix64,
    list_parent_indices,
    run_offsets,
    slice_by_weight,
)
from tarnworks.llm.tasks import text_slices
from tarnworks.llm.words import hash_ngrams, compute_rolling_hashes, tokenize

LOOKS, HASHES_PER_LOOK = 4, 32
NUM_HASHES = LOOKS * HASHES_PER_LOOK
SIGNATURE_DTYPE = np.dtype("<u2")
MULTIPLIERS = mix64(np.arange(1, NUM_HASHES + 1)).astype(np.uint32) | 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their ``words``-word shingle sets is at least
    ``threshold``. ``tolerance`` bounds both the probability that a pair at the threshold shares no
    LSH band, and the posterior link probability at which a pair is pruned.
    """

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self):
        if not (self.words >= 1 and 0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError(f"{self} is out of range")
        if (1 - self.threshold) ** NUM_HASHES > self.tolerance:
            raise ValueError(
                f"{NUM_HASHES} hashes can't keep this tolerance at so low a threshold"
            )

    @cached_property
    def band_size(self) -> int:
        """The largest LSH band size within the tolerance, which yields the fewest candidates."""
        return max(
            size
            for size in range(1, NUM_HASHES + 1)
            if (1 - self.threshold**size) ** (NUM_HASHES // size) <= self.tolerance
        )

    @cached_property
    def required_matches(self) -> dict[int, int]:
        """The minimum matches to survive each pruning round, keyed by number of hashes compared.

        Under a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its
        mass above t equals the probability of at most m successes in Binomial(n + 1, t).
        """
        t, min_matches = self.threshold, {}
        for n in range(HASHES_PER_LOOK, NUM_HASHES + 1, HASHES_PER_LOOK):
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(cdf < self.tolerance for cdf in accumulate(pmf))
        return min_matches

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that may still be linked. The first round prunes most others."""
        chunks = signatures.reshape(-1, HASHES_PER_LOOK)
        matches = np.zeros(len(left), np.int64)
        for num_compared, min_matches in self.required_matches.items():
            round_index = num_compared // HASHES_PER_LOOK - 1
            left_chunk, right_chunk = [
                chunks.take(rows * LOOKS + round_index, axis=0)
                for rows in (left, right)
            ]
            matches += _count_set_bits((left_chunk == right_chunk).view(np.uint64))
            keep_mask = matches >= min_matches
            left, right, matches = left[keep_mask], right[keep_mask], matches[keep_mask]
        return left, right

    def is_sure_link(self, shingles: np.ndarray, centre: np.ndarray) -> bool:
        """Check whether a shingle set is guaranteed to link to every other set passing this test.

        If two sets are missing m and n of the centre's c shingles and have x and y extra ones,
        their similarity is at least (c - m - n) / (c + x + y). This bound lies between the two
        ratios obtained by doubling each set's own missing and extra counts.
        """
        num_common = len(np.intersect1d(shingles, centre, assume_unique=True))
        num_missing = len(centre) - num_common
        num_extra = len(shingles) - num_common
        return (len(centre) - 2 * num_missing) / (
            len(centre) + 2 * num_extra
        ) >= self.threshold


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes, including duplicates, and the offsets for each text.

    A text with fewer than ``size`` words is a single shingle. So is a text with no words, which
    matches only its exact duplicates.
    """
    hashes, counts = zip(
        *[_hash_shingle_block(texts[rows], size) for rows in text_slices(texts)]
    )
    return np.concatenate(hashes), sizes_to_offsets(np.concatenate(counts))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text (see `hash_shingles`)."""
    hashes, bounds = hash_shingles(texts, size)
    return [np.unique(text_hashes) for text_hashes in np.split(hashes, bounds[1:-1])]


def _hash_shingle_block(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize(texts)
    hashes, _, bounds = hash_ngrams(words, size)
    short_indices = np.flatnonzero(np.diff(bounds) == 0)
    fallback_hashes = []
    for text_index in short_indices:
        word_hashes = words.hashes[
            words.bounds[text_index] : words.bounds[text_index + 1]
        ]
        fallback_hashes.append(
            compute_rolling_hashes(word_hashes, len(word_hashes))[0]
            if len(word_hashes)
            else xxhash.xxh64_intdigest(texts[text_index].as_py().encode()) >> 1
        )
    hashes = np.insert(
        hashes, bounds[short_indices], np.array(fallback_hashes, np.int64)
    )
    return hashes, np.maximum(np.diff(bounds), 1)


def compute_signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute one MinHash signature per text: the low 16 bits of each permutation's minimum."""
    values = hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((len(bounds) - 1, NUM_HASHES), SIGNATURE_DTYPE)
    for column, multiplier in enumerate(MULTIPLIERS):
        np.multiply(values, multiplier, out=permuted)
        signatures[:, column] = np.minimum.reduceat(permuted, bounds[:-1])
    return signatures


class ShingleBitsets:
    """Shingle sets stored as bitsets, with one bit per shingle shared by at least two texts."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        num_texts = len(bounds) - 1
        order = hashes.argsort(kind="stable")
        hashes = hashes[order]
        text_indices = list_parent_indices(bounds)[order]
        distinct = run_offsets(hashes, text_indices)[:-1]
        text_indices = text_indices[distinct]
        doc_freq = np.diff(run_offsets(hashes[distinct]))
        is_shared = doc_freq > 1
        bit = list_parent_indices(sizes_to_offsets(doc_freq[is_shared]))
        self._sizes = np.bincount(text_indices, minlength=num_texts)
        bitsets = np.zeros((num_texts, is_shared.sum() // 64 + 1), np.int64)
        np.bitwise_or.at(
            bitsets,
            (text_indices[np.repeat(is_shared, doc_freq)], bit // 64),
            1 << bit % 64,
        )
        self._bits = bitsets.view(np.uint64)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair of texts."""
        num_common = np.zeros(len(left), np.int64)
        for batch in slice_by_weight(np.full(len(left), self._bits.shape[1]), 1 << 18):
            left_bits, right_bits = [
                self._bits.take(rows[batch], axis=0) for rows in (left, right)
            ]
            num_common[batch] = _count_set_bits(left_bits & right_bits)
        return num_common / (self._sizes[left] + self._sizes[right] - num_common)


def _count_set_bits(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", np.bitwise_count(rows), dtype=np.int32)
