import base64
import random
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarnworks.llm import byte_pairs, token_counts
from tarnworks.llm.byte_pairs import ChunkCache, default_tokenizer_path, token_ids
from tarnworks.llm.vocabularies import read_definition, vocabulary_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_column,
    make_prose,
)

# Cases where a prefix splits differently from the full text: whitespace, contractions, special tokens.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    "\x85",
    "\x1c",
    " ",
    "　",
    "'",
    "'re",
]
TEXT_FRAGMENTS += [
    "'ll",
    "'s",
    "a",
    "the",
    "ing",
    "é",
    "漢字",
    "😀",
    "12",
    ".",
    ",",
    "----",
    "\x00",
]
TEXT_FRAGMENTS += ["<|", "<|endoftext|>", "<s>", "▁", ";\r", "\U000f0000"]
# GPT-2's pre-tokenization regex, applied before BPE merges.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)
    ]


def decode_counts(table: bytes) -> list[int]:
    return np.frombuffer(table, np.int8).cumsum().tolist()


@pytest.fixture
def prefix_table(spark):
    return token_counts.build_prefix_table("text", default_tokenizer_path())


@pytest.fixture(
    params=["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"]
)
def library(request, encode) -> tuple[str, Callable[[str], list[int]]]:
    """Return the path and reference encode function for each tokenizer format."""
    path = Path(default_tokenizer_path()).with_name(request.param)
    if path.suffix == ".model":
        encode = SentencePieceProcessor(model_file=str(path)).encode
    elif path.suffix == ".tiktoken":
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "own",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        encode = encoding.encode_ordinary
    return str(path), encode


def test_prefix_counts_match_reference_tokenizer(spark, library):
    path, encode = library
    texts = [
        *EDGE_CASE_TEXTS,
        *make_edge_case_texts(800),
        make_prose(40, 1),
        "internationalisation " * 2,
        "=" * 200,
    ]
    tables = evaluate_column(
        spark, texts, token_counts.build_prefix_table("text", path)
    )
    for text, table in zip(texts, tables, strict=True):
        assert decode_counts(table) == [
            len(encode(text[: n + 1])) for n in range(len(text or ""))
        ]


def test_token_ids_match_reference_tokenizer(spark, library):
    path, encode = library
    texts = [*EDGE_CASE_TEXTS, *make_edge_case_texts(800), make_prose(2000, 2)]
    for text, ids in zip(
        texts, evaluate_column(spark, texts, token_ids("text", path)), strict=True
    ):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text or "")


def test_long_texts_are_counted_without_truncation(spark, prefix_table, encode):
    texts = [
        make_prose(2000, 3) * 40,
        make_prose(8000, 4).replace(" ", "").replace(".", ""),
        " " * 20_000,
    ]
    counts = evaluate_column(
        spark, texts, token_counts.fit_budget(prefix_table, 0)["n_tokens"]
    )
    assert counts == [len(encode(text)) for text in texts]


@pytest.mark.parametrize("budget", [0, 1, 5])
def test_truncation_keeps_longest_prefix_within_budget(
    spark, prefix_table, encode, budget
):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_edge_case_texts(60),
        " international trade",
        " international trade",
    ]
    expected = [
        max((t[:n] for n in range(len(t) + 1) if len(encode(t[:n])) <= budget), key=len)
        for t in (text or "" for text in texts)
    ]
    assert (
        evaluate_column(
            spark, texts, token_counts.truncate("text", prefix_table, budget)
        )
        == expected
    )


def test_persisted_prefix_table_is_queryable_without_source_text(
    spark, prefix_table, encode, tmp_path
):
    text = make_prose(30, 5)
    make_documents_df(spark, [text]).select(prefix_table.alias("table")).write.parquet(
        f"{tmp_path}/tables"
    )
    lookups_df = spark.read.parquet(f"{tmp_path}/tables").selectExpr(
        "*", "explode(array(-1, 0, 17, 9999, NULL)) AS characters"
    )
    counts_df = lookups_df.select(
        token_counts.tokens_in_prefix(F.col("table"), F.col("characters"))
    )
    total_tokens = len(encode(text))
    assert [row[0] for row in counts_df.collect()] == [
        0,
        0,
        len(encode(text[:17])),
        total_tokens,
        total_tokens,
    ]


def test_cache_eviction_preserves_token_counts(monkeypatch, encode):
    monkeypatch.setattr(byte_pairs, "KNOWN_CHUNKS", 50)
    vocabulary = vocabulary_of(read_definition(default_tokenizer_path()))
    cache = ChunkCache(vocabulary, token_counts.prefix_counter(vocabulary))
    for text in [make_prose(30, seed % 3) for seed in range(8)]:
        assert decode_counts(cache.apply(pa.array([text]))[0].as_py())[-1] == len(
            encode(text)
        )


def test_handles_empty_input_and_invalid_utf8(spark, prefix_table, encode):
    token_count_col = token_counts.fit_budget(prefix_table, 9)["n_tokens"]
    assert evaluate_column(spark, [], token_count_col) == []
    # Synthetic text ending in a truncated multi-byte character.
    invalid_df = spark.sql("SELECT string(X'6162C3') AS text")
    assert invalid_df.select(token_count_col).first()[0] == len(encode("ab�"))


def test_rejects_tokenizer_with_text_normalisation():
    uncased_path = Path(default_tokenizer_path()).with_name("word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level BPE"):
        token_counts.build_prefix_table("text", str(uncased_path))
