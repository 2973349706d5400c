"""BPE tokenization of a corpus, with a cache to avoid re-encoding repeated words.

Texts are split into *chunks* at boundaries that no token can span, regardless of what follows.
The tokens of a text, or of any prefix of it, are therefore the concatenated tokens of its chunks.
"""

import os
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.numbers import MIB
from tarnworks.llm.arrays import from_binary_array, from_list_array, to_binary_array
from tarnworks.llm.tasks import map_column, sanitize_text
from tarnworks.llm.vocabularies import Vocabulary, read_definition, vocabulary_of

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Limits per Python worker: cache size in chunks and in bytes, and bytes of text per batch.
KNOWN_CHUNKS, KNOWN_BYTES = 800_000, 48 * MIB
BLOCK_BYTES = 5 * MIB // 2

ChunkFunction = Callable[[list[str]], pa.ListArray]


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer, or set TOKENIZER_DIR to {DEFAULT_TOKENIZER}'s folder"
        )
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)


def token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """Encode text as packed little-endian uint32 token ids. Null text produces no tokens.

    No special tokens are added. ``tokenizer_path`` is read on the driver and broadcast, so
    executors don't need access to the file.
    """
    return map_chunks(text, read_definition(tokenizer_path), _get_encoder)


def map_chunks(
    text: Column | str,
    definition: bytes,
    prepare: Callable[[Vocabulary], ChunkFunction],
) -> Column:
    """Apply ``prepare(vocabulary)`` to each text's chunks and concatenate the results as binary."""
    definition_bc = SparkSession.active().sparkContext.broadcast(definition)
    full_text = sanitize_text(text)
    if prefix := vocabulary_of(definition).opening:
        full_text = F.concat(F.when(full_text != "", prefix).otherwise(""), full_text)

    def process_batch(texts: pa.Array) -> pa.Array:
        return _get_chunk_cache(definition_bc.value, prepare).apply(texts)

    return map_column(process_batch, [full_text], "binary", BLOCK_BYTES)


class ChunkCache:
    """A size-bounded cache of a chunk function's results, keyed by chunk."""

    def __init__(self, vocabulary: Vocabulary, chunk_fn: ChunkFunction):
        self._function = chunk_fn
        self._chunks = pa.array([], pa.large_binary())
        self._results = chunk_fn([])
        self._opens = _build_byte_mask(
            set(string.punctuation + " \t\r\n") - vocabulary.joining()
        )
        self._in_word = _build_byte_mask(set(string.ascii_letters + string.digits))

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated chunk results as one binary value per text."""
        data, text_offsets = from_binary_array(texts, np.uint8)
        chunk_offsets = self._cuts(data, text_offsets)
        values, result_offsets = from_list_array(
            self._look_up(to_binary_array(data, chunk_offsets))
        )
        return to_binary_array(
            values, result_offsets[chunk_offsets.searchsorted(text_offsets)]
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Split where whitespace begins and where punctuation follows an ASCII letter or digit."""
        positions = np.flatnonzero(self._opens.take(data))
        current, prev1, prev2, prev3 = [
            data.take(positions - lag, mode="clip") for lag in range(4)
        ]
        # In UTF-8, non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
        after_space = (
            (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = np.where(
            current <= 0x20, ~after_space, self._in_word.take(prev1)
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        encoded = chunks.dictionary_encode()
        num_cached = len(self._chunks)
        # Build the hash table on the batch, which is much smaller, and probe it with the cache.
        matches = pc.index_in(self._chunks, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = num_cached + np.arange(len(misses))

        texts = misses.cast(pa.large_string())
        new_results = [
            self._function(texts[i:][:4096].to_pylist())
            for i in range(0, len(misses), 4096)
        ]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._results = pa.concat_arrays([self._results, *new_results])
        results = self._results.take(cache_indices).take(encoded.indices)
        cache_bytes = self._chunks.nbytes + self._results.nbytes
        if len(self._chunks) > KNOWN_CHUNKS or cache_bytes > KNOWN_BYTES:
            # Frequent chunks tend to be cached early, so keep the older half and evict the rest.
            self._chunks, self._results = (
                self._chunks[: num_cached // 2],
                self._results[: num_cached // 2],
            )
        return results


@lru_cache(maxsize=1)
def _get_chunk_cache(
    definition: bytes, prepare: Callable[[Vocabulary], ChunkFunction]
) -> ChunkCache:
    vocabulary = vocabulary_of(definition)
    return ChunkCache(vocabulary, prepare(vocabulary))


def _get_encoder(vocabulary: Vocabulary) -> ChunkFunction:
    return vocabulary.encode


def _build_byte_mask(chars: set[str]) -> np.ndarray:
    return np.array([chr(byte) in chars for byte in range(256)])
