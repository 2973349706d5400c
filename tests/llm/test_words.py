import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnworks.llm.arrays import from_binary_array, slice_by_weight, to_binary_array
from tarnworks.llm.bit_filter import BloomFilter
from tarnworks.llm.words import hash_ngrams, tokenize

WORD_PATTERN = regex.compile(r"\p{Han}|[[\p{L}\p{N}\p{M}]--\p{Han}]+", regex.VERSION1)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbéÉ1漢́ .\n😀\x00", max_size=12), max_size=6))
def test_tokenize_matches_reference_regex(texts):
    tokens = tokenize(pa.array(texts, pa.string()))
    expected = [
        (i, match)
        for i, text in enumerate(texts)
        for match in WORD_PATTERN.finditer(text)
    ]
    assert np.diff(tokens.bounds).tolist() == [
        len(WORD_PATTERN.findall(text)) for text in texts
    ]
    assert list(zip(tokens.starts, tokens.ends)) == [
        tuple(tokens.text_starts[i] + match.span()) for i, match in expected
    ]
    pairs = set(zip(tokens.hashes, (match[0].lower() for _, match in expected)))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_ngrams_are_order_sensitive_and_respect_text_boundaries():
    hashes, start_indices, offsets = hash_ngrams(
        tokenize(pa.array(["a b a", "b", "", "A, B!"])), 2
    )
    assert (start_indices.tolist(), offsets.tolist()) == ([0, 1, 4], [0, 2, 2, 2, 3])
    assert hashes[0] == hashes[2] != hashes[1]


def test_slice_by_weight_isolates_oversized_element():
    slices = slice_by_weight(np.array([2, 2, 9, 0, 0, 4, 1]), 4)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_lists_round_trip_through_binary_array():
    binary_array = to_binary_array(np.arange(5, dtype=np.int32), np.array([0, 2, 2, 5]))
    values, offsets = from_binary_array(binary_array[1:], np.int32)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    might_contain = BloomFilter(hashes_df.filter("id < 500"), "hash").admits(
        hashes_df.toArrow()["hash"].to_numpy()
    )
    assert might_contain[:500].all() and might_contain[500:].mean() < 0.005
