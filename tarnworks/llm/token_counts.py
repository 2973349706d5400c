"""Exact token counts for every prefix of a text, for truncation and token budgets.

Truncating a text's tokens is not the same as tokenizing the truncated text: a partial word may need
more tokens than the whole word. A *prefix table* stores one signed byte per character: the change
in token count when that character is appended to the prefix. Store it alongside the text to apply
any budget later without a tokenizer. Nothing in this module triggers a shuffle.

A null text is treated as empty and has an empty table. Texts of any length are counted in full, and
rows are processed independently.
"""

import re
from abc import ABC, abstractmethod
from functools import lru_cache, partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    to_binary_array,
    to_list_array,
)
from tarnworks.llm.byte_pairs import map_chunks
from tarnworks.llm.tasks import map_column, sanitize_text
from tarnworks.llm.vocabularies import (
    SPACE,
    ByteLevel,
    Vocabulary,
    read_definition,
    vocabulary_of,
)

# The tokenizer keeps these contractions in one piece only when they are complete.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Unicode whitespace, excluding the four extra separators that Python treats as whitespace.
WHITESPACE_RUN_RE = re.compile(r"[^\S\x1c-\x1f]{2,}")
TOKEN_PAIR_CACHE_SIZE = 1 << 17


def build_prefix_table(text: Column | str, tokenizer_path: str) -> Column:
    """Build a text's prefix table with the BPE at ``tokenizer_path`` (see `vocabularies`)."""
    definition = read_definition(tokenizer_path)
    table = map_chunks(text, definition, prefix_counter)
    has_prefix_space = vocabulary_of(definition).opening
    return (
        map_column(_merge_prefix_space, [table], "binary")
        if has_prefix_space
        else table
    )


def tokens_in_prefix(table: Column, characters: Column) -> Column:
    """Count the tokens in the first ``characters``, or in the whole text if null or too large."""
    return map_column(_tokens_in_prefixes, [table, characters.cast("long")], "long")


def fit_budget(table: Column, budget: int) -> Column:
    """Find the longest prefix that fits within ``budget`` tokens.

    Returns a struct of the whole text's ``n_tokens`` and the prefix's ``kept_chars`` and
    ``kept_tokens``.
    """
    if budget < 0:
        raise ValueError("a token budget can't be negative")
    return_type = "struct<n_tokens: long, kept_chars: long, kept_tokens: long>"
    return map_column(partial(_fit_budget, budget=budget), [table], return_type)


def truncate(text: Column | str, table: Column, budget: int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``budget`` tokens."""
    return F.left(
        sanitize_text(text), fit_budget(table, budget)["kept_chars"].cast("int")
    )


class PrefixCounter(ABC):
    """Compute prefix tables for text chunks using dynamic programming.

    A token sequence is the encoding of its text if and only if each adjacent pair encodes to itself.
    So exactly one of the tokens that end a prefix can follow the last token of the shorter prefix
    before it, and the token count is that shorter prefix's count plus one.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._follows = lru_cache(TOKEN_PAIR_CACHE_SIZE)(self._encodes_to_itself)

    def __call__(self, chunks: list[str]) -> pa.ListArray:
        counts = [0]
        for chunk in chunks:
            self._count(chunk, counts)
        deltas = pa.array(np.diff(counts), pa.int8())
        return to_list_array(deltas, sizes_to_offsets([len(chunk) for chunk in chunks]))

    @abstractmethod
    def _count(self, text: str, counts: list[int]) -> None:
        """Extend the running ``counts`` by one entry for each character."""

    def _count_letters(self, piece: str, initial_count: int) -> list[int]:
        """Return the running token count at each prefix of a piece in the vocabulary's alphabet."""
        last_tokens = [""]
        counts = [initial_count]
        is_valid_pair = self._follows
        for start in range(len(piece)):
            end = start + 1
            while not is_valid_pair(last_tokens[start], token := piece[start:end]):
                start -= 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _encodes_to_itself(self, first: str, second: str) -> bool:
        if not self._vocabulary.has(second):
            return False
        return self._vocabulary.tokens(first + second) == (
            [first, second] if first else [second]
        )


def prefix_counter(vocabulary: Vocabulary) -> PrefixCounter:
    """Create the counter that matches the pre-tokenization of this vocabulary type."""
    return (_ByteCounter if isinstance(vocabulary, ByteLevel) else _CharacterCounter)(
        vocabulary
    )


class _CharacterCounter(PrefixCounter):
    """Character-level counter. Out-of-vocabulary characters fall back to one token per byte."""

    def _count(self, text: str, counts: list[int]) -> None:
        for in_vocabulary, run in groupby(
            text.replace(" ", SPACE), self._vocabulary.has
        ):
            if in_vocabulary:
                counts += self._count_letters("".join(run), counts.pop())
            else:
                counts += accumulate(
                    (len(c.encode()) for c in run), initial=counts.pop()
                )


class _ByteCounter(PrefixCounter):
    """Byte-level counter. The pre-tokenizer may split a prefix differently from the whole text."""

    def __init__(self, vocabulary: ByteLevel):
        super().__init__(vocabulary)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def _count(self, text: str, counts: list[int]) -> None:
        base_offset, last_end = len(counts) - 1, 0
        for special_match in self._special.finditer(text):
            # An incomplete special token is counted as ordinary text.
            self._count(text[last_end : special_match.end() - 1], counts)
            counts.append(counts[base_offset + special_match.start()] + 1)
            last_end = special_match.end()
        self._count_ordinary(text[last_end:], counts)

    def _count_ordinary(self, text: str, counts: list[int]) -> None:
        base_offset = len(counts) - 1
        pieces = self._vocabulary.split(text)
        for piece, (start, end) in pieces:
            counts_by_byte = self._count_letters(piece, counts[-1])
            if piece in LONG_CONTRACTIONS:
                counts_by_byte[2] = counts_by_byte[1] + 1
            if len(piece) == end - start:
                counts += counts_by_byte[1:]
            else:
                counts += [
                    counts_by_byte[n]
                    for n in accumulate(len(c.encode()) for c in text[start:end])
                ]
        if len(pieces) > 1:
            # A whitespace run's last character goes to the next piece, unless the prefix ends there.
            for run in WHITESPACE_RUN_RE.finditer(text):
                run_counts = [counts[base_offset + run.start()]]
                self._count_ordinary(run[0], run_counts)
                counts[base_offset + run.end()] = run_counts[-1]


def _merge_prefix_space(tables: pa.Array) -> pa.Array:
    """Merge the delta of the tokenizer's prefix space into that of the text's first character."""
    deltas, offsets = from_binary_array(tables, np.int8)
    space_idx = offsets[:-1][np.diff(offsets) > 0]
    merged = deltas.copy()
    merged[space_idx + 1] += deltas[space_idx]
    return to_binary_array(
        np.delete(merged, space_idx), offsets - space_idx.searchsorted(offsets)
    )


def _tokens_in_prefixes(tables: pa.Array, characters: pa.Array) -> pa.Array:
    deltas, offsets = from_binary_array(tables, np.int8)
    counts = sizes_to_offsets(deltas)
    starts = offsets[:-1]
    prefix_lengths = np.clip(
        characters.fill_null(len(deltas)).to_numpy(), 0, np.diff(offsets)
    )
    return pa.array(counts[starts + prefix_lengths] - counts[starts])


def _fit_budget(tables: pa.Array, budget: int) -> pa.Array:
    deltas, offsets = from_binary_array(tables, np.int8)
    counts = sizes_to_offsets(deltas)
    starts = offsets[:-1]
    ends = offsets[1:]
    within_budget = np.append(
        True, counts[1:] <= np.repeat(counts[starts] + budget, ends - starts)
    )
    valid_ends = np.flatnonzero(within_budget)
    prefix_ends = np.maximum(
        valid_ends[valid_ends.searchsorted(ends, "right") - 1], starts
    )
    columns = [
        counts[ends] - counts[starts],
        prefix_ends - starts,
        counts[prefix_ends] - counts[starts],
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "kept_chars", "kept_tokens"]
    )
