from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tarnworks.session import materialize
from tests.llm.test_toxicity import LABEL_SCHEMA, example
from tests.llm.texts import make_prose, table
from tests.rows import index_by_key

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, encode):
    texts, toxic_sentences = zip(*map(example, range(200)))
    original_text = make_prose(200, -1)
    benchmark_text = make_prose(30, -2)
    injected_docs = {
        # The first near-duplicate is toxic, so deduplication must keep the second.
        200: f"{original_text} You zlorp!",
        201: original_text,
        202: f"{original_text} Thanks.",
        203: f"{make_prose(50, -3)} {benchmark_text}",
        # A fake credential.
        204: 'Set a = "x9!kQ2#z" and then db_pass = a',
        205: None,
        206: "",
    }
    corpus = dict(enumerate(texts)) | injected_docs
    rows = [
        (doc_id, text, "xx", None, text and len(text) or None)
        for doc_id, text in corpus.items()
    ]
    labels = [
        (doc_id, int(bool(sentence))) for doc_id, sentence in enumerate(toxic_sentences)
    ]
    inputs = {
        "documents": table(spark, rows, DOCUMENT_SCHEMA),
        "labels": table(spark, labels, LABEL_SCHEMA),
        "benchmark": table(spark, [(1, benchmark_text)], "item_id long, text string"),
    }
    for name, input_df in inputs.items():
        input_df.write.parquet(f"{tmp_path}/{name}.parquet")

    docs_df, remaining_ids, removed_by_stage = inputs["documents"], set(corpus), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == inputs["documents"].dtypes
        docs_by_id = index_by_key(docs_df, "doc_id")
        remaining_ids, removed_by_stage[name] = set(docs_by_id), remaining_ids - set(
            docs_by_id
        )
    assert removed_by_stage == {
        "toxicity": set(range(0, 201, 5)),
        "near_duplicates": {202, 206},
        "decontamination": {203},
        "secrets": set(),
    }
    assert docs_by_id[204] == (
        'Set a = "[SECRET]" and then db_pass = a',
        "xx",
        None,
        39,
    )
    assert all(
        docs_by_id[doc_id][0] == corpus[doc_id] for doc_id in remaining_ids - {204}
    )

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert index_by_key(chunks_df.groupBy("doc_id").sum("length"), "doc_id") == {
        doc_id: (len(encode(text)) + 1,) for doc_id, (text, *_) in docs_by_id.items()
    }


def test_interrupted_run_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    intermediate_dfs = []

    def drop_min_id(spark, df, data_dir):
        intermediate_dfs.append(materialized_df := materialize(df))
        if len(intermediate_dfs) == 2:
            raise KeyboardInterrupt
        return materialized_df.orderBy("id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", drop_min_id), ("b", drop_min_id)]
    )
    spark.range(3).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    assert corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/stages"
    ).collect() == [(2,)]
    assert len(intermediate_dfs) == 3
    files = [
        Path(urlparse(file).path) for df in intermediate_dfs for file in df.inputFiles()
    ]
    assert files and not any(map(Path.exists, files))
