"""Tests for the corpus queries on sample tables, edge-case rows and empty tables."""

import hashlib
import html
import re
import zlib
from concurrent.futures import Future
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tarnworks.llm import queries
from tarnworks.reports import get_module_queries
from tests import sql_check
from tests.llm.test_near_duplicates import find_connected_components
from tests.llm.test_packing import sequence_lengths
from tests.plain import group_by

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
QUERIES = {"pipeline": corpus_pipeline.run} | get_module_queries(queries)


@pytest.fixture(scope="module")
def tables() -> dict[str, pa.Table]:
    return {
        name: pq.read_table(f"{sql_check.data_dir('sf0.01')}/{name}.parquet")
        for name in TABLES
    }


@pytest.fixture(scope="module")
def docs(tables) -> dict[int, dict]:
    return {row["doc_id"]: row for row in tables["documents"].to_pylist()}


@pytest.fixture(scope="module")
def results(spark):
    with sql_check.results_of(spark, QUERIES, sql_check.data_dir("sf0.01")) as futures:
        yield futures


def collect_rows(future: Future) -> list[dict]:
    return future.result().to_pylist()


def run_sql(name: str, tables: dict[str, pa.Table]) -> pa.Table:
    with duckdb.connect() as connection:
        for view_name, table in tables.items():
            connection.register(view_name, table)
        sql_path = Path(queries.__file__).parent / "sql" / f"{name}.sql"
        return connection.sql(sql_path.read_text()).to_arrow_table()


def test_token_counts_match_reference_tokenizer(results, docs, encode):
    rows = collect_rows(results["token_counts"])
    assert len(rows) == len(docs)
    for row in rows:
        text = docs[row["doc_id"]]["text"]
        token_count = len(encode(text))
        assert list(row.values())[1:4] == [
            len(text.encode()),
            token_count,
            token_count > 512,
        ]
        assert len(encode(text[: row["kept_chars"]])) == row["kept_tokens"] <= 512


def test_documents_containing_benchmark_items_are_reported_as_leaks(
    results, docs, tables
):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = {
        row["item_id"]: normalise(row["text"])
        for row in tables["benchmark"].to_pylist()
    }
    texts = {doc_id: normalise(doc["text"]) for doc_id, doc in docs.items()}
    expected = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    assert expected == {
        (row["doc_id"], row["item_id"])
        for row in collect_rows(results["benchmark_leaks"])
    }
    assert expected


def test_secret_counts_match_sql(results, tables):
    actual = results["secret_spans"].result()
    expected = run_sql("secret_counts", tables)
    sql_check.assert_same_table(actual.select(expected.column_names), expected)
    assert any(actual["spans"].to_pylist())
    for row in actual.to_pylist():
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()


def test_secret_digest_covers_full_matches_ordered_by_start_offset(spark, tmp_path):
    # All credentials in this test are fake.
    cases = {
        f"😀 token = {'ab' * 12}": ("assign:2:34,hex:10:34", ""),
        f"my_API_key': 'AKIA{'MADEUP00' * 2}'": ("assign:3:34,access:14:34", ""),
        f"{'0' * 23}apikey=abcdef": ("hex:0:24,assign:23:36", ""),
        'secret="abc123"\npwd="x9!kQ2#z"': ("assign:0:14", ",literal:21:29"),
        "password=abc12": ("", ""),
        None: ("", ""),
    }
    documents = pa.table({"doc_id": range(len(cases)), "text": list(cases)})
    pq.write_table(documents, tmp_path / "documents.parquet")
    spans_df = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id")
    assert spans_df.select("base_sha256", "spans").collect() == [
        (hashlib.sha256(base.encode()).hexdigest(), base + extra)
        for base, extra in cases.values()
    ]


def test_language_detection_accuracy_on_held_out_documents(results, docs):
    rows = collect_rows(results["document_languages"])
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs
    }
    is_correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98


def test_archived_pages_match_sql(results, tables):
    sql_check.assert_same_table(
        results["archived_pages"].result(), run_sql("archived_pages", tables)
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(results, tables):
    labels = {row["doc_id"]: row["toxic"] for row in tables["labels"].to_pylist()}
    rows = [
        r
        for r in collect_rows(results["toxicity_scores"])
        if r["held_out"] and r["doc_id"] in labels
    ]
    rows_by_label = group_by(rows, lambda row: labels[row["doc_id"]])
    assert np.mean([row["predicted"] for row in rows_by_label[1]]) >= 0.6
    assert np.mean([row["predicted"] for row in rows_by_label[0]]) <= 0.02


def test_packed_sequences_contain_each_token_once_with_little_padding(
    results, docs, encode
):
    chunks = collect_rows(results["packed_sequences"])
    lengths = sequence_lengths(chunks)
    assert 0.99 * 1024 < np.mean(lengths) and max(lengths) <= 1024
    chunks_by_doc = group_by(chunks, lambda chunk: chunk["doc_id"])
    for doc_id, doc in docs.items():
        token_ids = np.array([*encode(doc["text"]), 0], "<u4")
        assert sorted(
            (c["start"], c["ids_crc32"], c["doc_tokens"]) for c in chunks_by_doc[doc_id]
        ) == [
            (start, zlib.crc32(token_ids[start : start + 1024]), len(token_ids))
            for start in range(0, len(token_ids), 1024)
        ]


def test_page_texts_match_article_elements(results, tables):
    expected = {}
    for page in tables["pages"].to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = [page["page_id"], page["url"], text, len(text)]
    assert {
        row["page_id"]: list(row.values())
        for row in collect_rows(results["page_texts"])
    } == expected


def test_similar_documents_match_sql(results, tables, docs):
    edges = [
        tuple(row.values()) for row in run_sql("shingle_links", tables).to_pylist()
    ]
    roots = find_connected_components(max(docs) + 1, edges)
    edges_by_doc = group_by(edges, lambda edge: edge[0])
    assert sorted(
        tuple(row.values()) for row in collect_rows(results["similar_documents"])
    ) == [
        (doc_id, roots[doc_id], len(edges_by_doc.get(doc_id, [])))
        for doc_id in sorted(docs)
    ]


def test_nearest_neighbour_recall_against_exact_sql(results, tables):
    def index_scores(rows: list[dict]) -> dict:
        return {(row["query_id"], row["vec_id"]): row["score"] for row in rows}

    actual = index_scores(collect_rows(results["nearest_neighbours"]))
    exact = index_scores(run_sql("exact_neighbours", tables).to_pylist())
    common_pairs = actual.keys() & exact.keys()
    assert len(actual) == len(exact) and len(common_pairs) >= 0.9 * len(exact)
    assert all(
        actual[pair] == pytest.approx(exact[pair], rel=1e-12) for pair in common_pairs
    )


def roughened(rows: pa.Table) -> pa.Table:
    """Return a sample with duplicates, a null per column and extra columns named like outputs."""
    sample = rows[:120].to_pylist()
    rows_with_nulls = [
        sample[10 + i] | {name: None} for i, name in enumerate(rows.column_names)
    ]
    dirty_table = pa.Table.from_pylist(
        sample + sample[:5] + rows_with_nulls, rows.schema
    )
    for name in (
        "found",
        "score",
        "key",
        "row",
        "held_out",
        "start",
        "length",
        "count",
        "id",
    ):
        dirty_table = dirty_table.append_column(
            name, pa.array(["extra"] * len(dirty_table))
        )
    return dirty_table


@pytest.mark.parametrize(
    "change", [roughened, lambda rows: rows[:0]], ids=["odd", "empty"]
)
def test_query_schemas_are_stable_on_dirty_and_empty_tables(
    spark, tables, results, tmp_path, change
):
    inputs = {name: change(table) for name, table in tables.items()}
    for name, table in inputs.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    with sql_check.results_of(spark, QUERIES, str(tmp_path)) as futures:
        outputs = {name: future.result() for name, future in futures.items()}

    for name, table in outputs.items():
        assert table.schema.types == results[name].result().schema.types
        assert bool(len(table)) == bool(len(inputs["documents"]))
    per_doc_queries = (
        "token_counts secret_spans document_languages toxicity_scores similar_documents"
    )
    assert {len(outputs[name]) for name in per_doc_queries.split()} == {
        len(inputs["documents"])
    }
    assert (
        len(outputs["archived_pages"])
        == len(outputs["page_texts"])
        == len(inputs["pages"])
    )
