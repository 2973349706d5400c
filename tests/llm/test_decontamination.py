import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnworks.llm import bit_filter, tasks
from tarnworks.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    drop_leaks,
    find_leaks,
    smith_waterman,
)
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_prose, table, words
from tests.rows import index_by_key

BENCHMARK_ITEMS = [words(count, 900 + count) for count in (40, 24, 16, 5)]


def make_benchmark_df(spark, *extra_rows: tuple):
    rows = [
        *[(i, " ".join(item)) for i, item in enumerate(BENCHMARK_ITEMS)],
        *extra_rows,
    ]
    return table(spark, rows, "item_id long, text string")


def best_alignment_score(item: list, passage: list) -> int:
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (MATCH if item_word == passage_word else MISMATCH)
            row.append(max(0, diagonal, prev_row[j + 1] + GAP, row[-1] + GAP))
        best_score = max(best_score, *row)
    return best_score


def paraphrase(item: list[str], edit_rate: float, rng: random.Random) -> list[str]:
    """Apply a substitution, deletion or insertion at each word with probability ``edit_rate``."""
    edits = [
        rng.choice([["other"], [], [w, "also"]]) if rng.random() < edit_rate else [w]
        for w in item
    ]
    return [word for edit in edits for word in edit]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=9), st.lists(st.integers(0, 3), max_size=14)
)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(
        np.array(item, np.int64), np.array(passage, np.int64)
    )
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "is_huge", [False, True], ids=["small benchmark", "beyond broadcast"]
)
def test_find_leaks_matches_brute_force_alignment(
    spark, monkeypatch, configure, is_huge
):
    if is_huge:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(tasks, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(bit_filter, "MAX_BITS", 64)
    rng, corpus = random.Random(1), []
    for i in range(120):
        paraphrased = paraphrase(
            BENCHMARK_ITEMS[i % 4], rng.choice([0, 0.1, 0.25]), rng
        )
        excerpt = paraphrased[: rng.choice([0, 6, 14, 99, 99])]
        corpus.append(words(rng.choice([0, 150]), i) + excerpt + words(20, -i))

    expected = {}
    for doc_id, text in enumerate(corpus):
        for item_id, item in enumerate(BENCHMARK_ITEMS):
            score = best_alignment_score(item, text)
            if score >= MATCH * min(max(len(item) / 2, 8), 13, len(item)):
                expected[doc_id, item_id] = (score, score / (MATCH * len(item)))
    leaks_df = find_leaks(
        make_documents_df(spark, map(" ".join, corpus)), make_benchmark_df(spark)
    )
    assert 40 < len(expected) < 90
    assert index_by_key(leaks_df.drop("start", "end"), "doc_id", "item_id") == expected


def test_reports_match_offsets_in_edge_case_and_long_texts(spark):
    leak = ", ".join(BENCHMARK_ITEMS[1]).upper()
    contaminated = [
        f"😀 é {leak}. {make_prose(300, 1)} {leak}",
        f"{make_prose(150_000, 2)}\n{leak}",
    ] + [leak] * 40
    edge_cases = [(7, None), (8, ""), (9, "one"), (1, " ".join(BENCHMARK_ITEMS[1]))]
    leaks_df = find_leaks(
        make_documents_df(spark, contaminated + EDGE_CASE_TEXTS),
        make_benchmark_df(spark, *edge_cases),
    )
    assert index_by_key(leaks_df, "doc_id") == {
        doc_id: (1, 48, 1.0, text.index(leak), text.index(leak) + len(leak))
        for doc_id, text in enumerate(contaminated)
    }


def test_finds_excerpts_at_any_offset_in_long_item(spark):
    item = words(30_000, 4)
    offsets = (0, 17_000, 29_970)
    excerpts = [
        item[start : start + 15] + item[start + 20 : start + 30] for start in offsets
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, [*map(" ".join, excerpts), make_prose(300, 5)]),
        make_benchmark_df(spark, (7, " ".join(item))),
    )
    assert index_by_key(
        leaks_df.select("doc_id", "item_id", "score"), "doc_id"
    ) == dict.fromkeys(range(3), (7, 25 * MATCH + 5 * GAP))


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    leak = " ".join(BENCHMARK_ITEMS[0])
    clean = make_prose(50, 3)
    rows = [(1, leak), (1, clean), (1, clean), (None, leak), (None, clean), (2, None)]
    docs = table(spark, rows, "doc_id long, text string")
    docs = docs.withColumns(dict.fromkeys(["key", "row", "item_id"], F.lit("kept")))
    clean_df = drop_leaks(docs, make_benchmark_df(spark).withColumn("seed", F.lit(0)))
    assert clean_df.columns == docs.columns
    assert sorted(map(tuple, clean_df.collect()), key=repr) == sorted(
        [(*row, "kept", "kept", "kept") for row in rows if row[1] != leak], key=repr
    )
