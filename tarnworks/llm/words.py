"""Vectorised word tokenization that represents each word as a 64-bit hash.

A word is a case-insensitive run of letters, digits and combining marks. Chinese and Japanese
don't separate words with spaces, so each of their characters is treated as a word.
"""

import sys
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from tarnworks.llm.arrays import sizes_to_offsets, mix64, ranges, slice_by_weight

# Base of the polynomial hashes. Any large odd number works.
HASH_BASE = 0x5851F42D4C957F2D
# Character classes: separator, word character and single-character word.
GAP, PART, WHOLE = 0, 1, 2
# Hash in chunks of 2 ** CHUNK_BITS characters to limit memory use on long texts.
CHUNK_BITS = 16


class TokenizedTexts(NamedTuple):
    """Word hashes and code point offsets into ``characters``, the newline-terminated texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    characters: np.ndarray
    text_starts: np.ndarray
    stems: np.ndarray


def tokenize(texts: pa.Array, stem_lengths: Sequence[int] = ()) -> TokenizedTexts:
    """Split non-null texts into hashed words. ``bounds`` holds each text's range of words.

    ``stems`` has a row for each of ``stem_lengths``: the hashes of words truncated to that length.
    """
    strings = texts.to_pylist()
    characters = _to_code_points("\n".join([*strings, ""]))
    text_starts = sizes_to_offsets([len(text) + 1 for text in strings])
    case_folded = _build_character_table().take(characters)
    char_classes = case_folded.astype(np.uint8)
    continues_word = np.zeros(len(char_classes) + 1, bool)
    continues_word[1:-1] = (char_classes[:-1] & char_classes[1:]) == PART
    starts = np.flatnonzero((char_classes != GAP) & ~continues_word[:-1])
    ends = np.flatnonzero((char_classes != GAP) & ~continues_word[1:]) + 1

    stops = [ends, *[np.minimum(starts + length, ends) for length in stem_lengths]]
    hashes = _hash_spans(case_folded, starts, stops)
    bounds = starts.searchsorted(text_starts)
    return TokenizedTexts(
        hashes[0], starts, ends, bounds, characters, text_starts, hashes[1:]
    )


def hash_ngrams(
    words: TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and first word index of each ``size``-word n-gram, plus per-text offsets."""
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    starts = ranges(words.bounds[:-1], counts)
    return (
        compute_rolling_hashes(words.hashes, size)[starts],
        starts,
        sizes_to_offsets(counts),
    )


def compute_rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one combined hash for each sliding window of ``size`` consecutive ``hashes``."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, size):
        combined *= HASH_BASE
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def _hash_spans(
    values: np.ndarray, starts: np.ndarray, stops: list[np.ndarray]
) -> np.ndarray:
    """Hash the spans from ``starts`` to each array in ``stops``, using prefix sums."""
    hashes = np.empty((len(stops), len(starts)), np.int64)
    ends = stops[0]
    for spans in slice_by_weight(np.diff(ends, prepend=0), 1 << CHUNK_BITS):
        origin = starts[spans.start]
        offsets = starts[spans] - starts[spans.start]
        chunk = values[origin : ends[spans.stop - 1]]
        powers, inv_powers = _compute_base_powers(
            max((len(chunk) - 1).bit_length(), CHUNK_BITS)
        )
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=sums[1:])
        for row, stop in zip(hashes, stops):
            row[spans] = mix64(
                (sums[stop[spans] - origin] - sums[offsets]) * inv_powers[offsets]
            )
    return hashes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_character_table() -> np.ndarray:
    """Build a lookup table from each code point to ``lowercase << 8 | character class``."""
    lowercase = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = lowercase.tobytes().decode("utf-32-le", "surrogatepass")
    for upper_match in regex.finditer(r"\p{Changes_When_Lowercased}", all_chars):
        lowercase[upper_match.start()] = ord(upper_match[0].lower()[0])
    char_classes = np.full(len(lowercase), GAP, np.uint32)
    patterns = {
        PART: r"[\p{L}\p{N}\p{M}]+",
        WHOLE: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
    }
    for char_class, pattern in patterns.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return lowercase << 8 | char_classes


@lru_cache(maxsize=1)
def _compute_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``2 ** bits`` powers of the base and of its inverse, modulo ``2 ** 64``."""
    bases = (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    return tuple(np.full(1 << bits, base, np.uint64).cumprod() for base in bases)
