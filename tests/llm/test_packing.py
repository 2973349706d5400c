import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnworks.llm import packing
from tarnworks.llm.byte_pairs import default_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_prose, table
from tests.plain import group_by
from tests.rows import collect_dicts


def pack_worst_fit_decreasing(lengths: list[int], max_length: int) -> list[int]:
    """Return the sorted pack lengths produced by worst-fit decreasing bin packing."""
    packs = []
    for length in sorted(lengths, reverse=True):
        if packs and min(packs) + length <= max_length:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    return sorted(packs)


def sequence_lengths(chunks: list[dict]) -> list[int]:
    """Return the sorted sequence lengths, asserting that IDs and offsets are contiguous."""
    sequences = group_by(
        sorted(chunks, key=lambda c: c["offset"]), lambda c: c["sequence_id"]
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        assert [c["offset"] for c in sequence] == [
            0,
            *np.cumsum([c["length"] for c in sequence])[:-1],
        ]
    return sorted(
        sum(chunk["length"] for chunk in sequence) for sequence in sequences.values()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_packing_matches_worst_fit_decreasing(lengths):
    patterns = packing.shortest_pack_first(Counter(lengths), 20)
    assert sorted(
        p.filled for p in patterns for _ in range(p.packs)
    ) == pack_worst_fit_decreasing(lengths, 20)
    packed_lengths = [
        length
        for p in patterns
        for length, repeats in p.runs
        for _ in range(repeats * p.packs)
    ]
    assert sorted(packed_lengths) == sorted(lengths)
    assert len(patterns) <= 3 * len(set(lengths))


def test_planning_scales_to_large_histogram_counts():
    histogram = {length: 10**12 + length for length in range(1, 1025)}
    patterns = packing.shortest_pack_first(histogram, 1024)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(p.filled * p.packs for p in patterns) == total_tokens
    assert total_tokens > 0.999 * 1024 * sum(p.packs for p in patterns)


@pytest.mark.usefixtures("many_tasks")
def test_skewed_length_is_ranked_across_multiple_tasks(spark):
    rng = random.Random(2)
    lengths = [17] * 1500 + [rng.randint(1, 64) for _ in range(500)]
    packed_df = packing.pack(table(spark, zip(lengths), "length int"), 64)
    chunks = collect_dicts(packed_df.withColumn("task", F.spark_partition_id()))
    assert sequence_lengths(chunks) == pack_worst_fit_decreasing(lengths, 64)
    assert max(Counter(chunk["task"] for chunk in chunks).values()) < 800


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 30,
        make_prose(5000, 1),
        *[make_prose(n, n) for n in range(1, 30)] * 2,
    ]
    packed_df = packing.pack(
        packing.chunk_documents(
            make_documents_df(spark, texts), default_tokenizer_path(), 32
        ),
        32,
    )
    chunks = sorted(collect_dicts(packed_df), key=lambda chunk: chunk["start"])
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(packing.assemble_sequences(packed_df, 32, padding=7))
    }
    token_ids = {
        sequence_id: np.frombuffer(row["ids"], "<u4").tolist()
        for sequence_id, row in sequences.items()
    }

    assert max(sequence_lengths(chunks)) == 32
    for sequence_id, row in sequences.items():
        assert token_ids[sequence_id][sum(row["lengths"]) :] == [7] * (
            32 - sum(row["lengths"])
        )
    chunks_by_doc = group_by(chunks, lambda chunk: chunk["doc_id"])
    for doc_id, text in enumerate(texts):
        doc_chunks = chunks_by_doc[doc_id]
        unpacked_ids = [
            n
            for c in doc_chunks
            for n in token_ids[c["sequence_id"]][c["offset"] :][: c["length"]]
        ]
        assert unpacked_ids == [*encode(text), 0]
        assert {chunk["doc_tokens"] for chunk in doc_chunks} == {len(unpacked_ids)}


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "a", "x", "y"), (1, "a", "x", "y"), (None, None, None, None)]
    docs_df = table(spark, rows, "doc_id long, text string, ids string, start string")
    chunks_df = packing.chunk_documents(docs_df, default_tokenizer_path(), 8)
    extra_columns = dict.fromkeys(
        ["offset", "sequence_id", "rank", "piece", "draw"], F.lit("kept")
    )
    packed_rows = collect_dicts(packing.pack(chunks_df.withColumns(extra_columns), 8))
    assert Counter(
        (row["doc_id"], row["length"], row["rank"]) for row in packed_rows
    ) == {
        (1, 2, "kept"): 2,
        (None, 1, "kept"): 1,
    }
    assert sequence_lengths(packed_rows) == [5]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(table(spark, [(3,), (length,)], "length int"), 8)
