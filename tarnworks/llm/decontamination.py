"""Detect benchmark contamination in training documents, including edited or truncated copies.

1. A first pass counts the corpus frequency of each benchmark word. An item's *seeds* are its
   n-grams that are unlikely to occur by chance. Rarity is estimated from word frequencies, so a
   seed stays rare even when the item has leaked a million times.
2. A second pass extracts the *passages* around candidate seeds and joins them to the items on seed.
3. Word-level Smith-Waterman alignment scores each passage against each item that it shares a
   seed with.

The corpus is not shuffled, and the benchmark does not need to fit in memory. Case and punctuation
are ignored. Null or empty texts and items shorter than a seed never match. Rows with the same id,
including null, are deduplicated to their best match. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.numbers import total
from tarnworks.llm.arrays import (
    sizes_to_offsets,
    ranges,
    to_binary_array,
    to_list_array,
)
from tarnworks.llm.bit_filter import BloomFilter
from tarnworks.llm.tasks import (
    map_column,
    materialize_for_join,
    text_key,
    text_slices,
    sanitize_text,
)
from tarnworks.llm.words import hash_ngrams, tokenize
from tarnworks.operators.arrow import Batches, map_batches
from tarnworks.operators.joins import lookup_join
from tarnworks.session import materialize, materialize_with_metrics

MATCH, MISMATCH, GAP = 2, -1, -1
HASH_BYTES = 8


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a copy of a benchmark item.

    A matching word scores 2, and a substitution, insertion or deletion costs 1. A copy must reach
    the fraction ``share`` of the item's maximum score, capped at the score of ``sure_words``
    matches. It needs at least ``min_words`` matches, or a full match if the item is shorter.

    Seeds are n-grams of ``seed_words`` words. An n-gram is selected if its probability at any given
    position is below ``2 ** -seed_bits``, or if it is the rarest of ``seed_spacing`` consecutive
    n-grams. With the defaults, any copy with five consecutive unchanged words is always aligned.
    """

    share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    seed_words: int = 3
    seed_bits: float = 24
    seed_spacing: int = 3

    def required_score(self, item_length: Column) -> Column:
        """Return the minimum alignment score for a copy of an item with ``item_length`` words."""
        required_words = F.greatest(item_length * self.share, F.lit(self.min_words))
        return MATCH * F.least(required_words, F.lit(self.sure_words), item_length)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the best alignment for each document and each benchmark item (item_id, text) it leaks.

    Returns doc_id, item_id, score, similarity (the fraction of the item's maximum score), and the
    start and end of the match in code points. Ties go to the earliest match.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    items, max_item_length = _prepare_items(benchmark, rule)
    seeds = _select_seed_ngrams(items, texts, rule)
    passages = _find_candidate_passages(
        texts, BloomFilter(seeds, "seed"), rule, reach=2 * max_item_length
    )

    hits = passages.selectExpr(
        "passage", "inline(arrays_zip(seeds, seed_places)) AS (seed, place)"
    )
    candidates = (
        hits.join(seeds, "seed")
        .groupBy("passage", "item")
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.min("item_first").alias("item_first"),
            F.max("item_last").alias("item_last"),
        )
        .join(items.select("item", "item_id", "item_words", "item_hashes"), "item")
        .join(passages, "passage")
        .withColumn("item_hashes", _item_alignment_window())
    )
    alignment = map_column(
        _align,
        [F.col(name) for name in ("hashes", "offsets", "item_hashes", "first", "last")],
        "struct<score: long, start: long, end: long>",
    )
    return (
        candidates.select(
            "doc_id", "item_id", "item_words", alignment.alias("alignment")
        )
        .select("*", "alignment.*")
        .withColumn(
            "is_copy", F.col("score") >= rule.required_score(F.col("item_words"))
        )
        .groupBy("doc_id", "item_id")
        .agg(
            F.expr(
                "max(struct(is_copy, score, -start AS early, end, item_words)) AS best"
            )
        )
        .filter("best.is_copy")
        .selectExpr(
            "doc_id",
            "item_id",
            "best.score",
            f"best.score / ({MATCH} * best.item_words) AS similarity",
            "-best.early AS start",
            "best.end",
        )
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose text contains a copy of a benchmark item, leaving other rows unchanged."""
    join_key = text_key(text_col).alias("key")
    leaks = find_leaks(
        docs.select(join_key, F.col(text_col).alias("text")), benchmark, rule, "key"
    )
    contaminated_keys = materialize_for_join(
        leaks.selectExpr("doc_id AS key").distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key)
    return lookup_join(keyed_docs, contaminated_keys, ["key"], "left_anti").select(
        "row.*"
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end word indices in ``passage``.

    Each cell is packed as ``score * scale + start``, so taking a maximum also propagates the start
    position. With a linear gap penalty, the gaps within a row reduce to a cumulative maximum.
    """
    scale = len(passage) + 1
    zero_row = np.arange(scale)
    gap_scores = zero_row * GAP * scale
    row = zero_row
    best = zero_row
    for word in item:
        match_scores = np.where(passage == word, MATCH * scale, MISMATCH * scale)
        from_prev_row = np.append(
            0, np.maximum(row[:-1] + match_scores, row[1:] + GAP * scale)
        )
        row = (
            np.maximum.accumulate(np.maximum(from_prev_row, zero_row) - gap_scores)
            + gap_scores
        )
        best = np.maximum(best, row)
    end = int((best // scale).argmax())
    return *divmod(int(best[end]), scale), end


def _prepare_items(benchmark: DataFrame, rule: LeakRule) -> tuple[DataFrame, int]:
    """Return materialized items with surrogate keys, words and n-grams, and the max word count."""
    tokenized = map_column(
        partial(_tokenize_items, size=rule.seed_words),
        [sanitize_text("text")],
        "struct<words: array<long>, grams: array<long>, item_hashes: binary>",
    )
    items, (max_item_length,) = materialize_with_metrics(
        benchmark.select("item_id", tokenized.alias("parts")).selectExpr(
            "monotonically_increasing_id() AS item",
            "item_id",
            "parts.*",
            "size(parts.words) AS item_words",
        ),
        F.max("item_words"),
    )
    return items, max_item_length or 0


def _select_seed_ngrams(
    items: DataFrame, texts: DataFrame, rule: LeakRule
) -> DataFrame:
    """Select each item's rare n-grams, scaling their probability by their count in the benchmark."""
    words = items.selectExpr(
        "item", "posexplode(arrays_zip(words, grams)) AS (place, here)"
    )
    words = words.selectExpr(
        "item", "place", "here.words AS word", "here.grams AS seed"
    )
    count_words = partial(_count_words, wanted=BloomFilter(words, "word"))
    word_counts, (total_words,) = materialize_with_metrics(
        map_batches(texts.select("text"), count_words, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses")),
        total("uses"),
    )
    item_window = Window.partitionBy("item").orderBy("place")
    word_surprisal = F.expr(f"log2({total_words + 1} / (coalesce(uses, 0) + 1))")
    ngram_surprisal = F.sum(word_surprisal).over(
        item_window.rowsBetween(0, rule.seed_words - 1)
    )
    max_surprisal_ahead = F.max("bits").over(
        item_window.rowsBetween(0, rule.seed_spacing - 1)
    )
    local_threshold = F.min("rarest_ahead").over(
        item_window.rowsBetween(1 - rule.seed_spacing, 0)
    )
    ngrams = (
        lookup_join(words, word_counts, ["word"])
        .select("item", "seed", "place", ngram_surprisal.alias("bits"))
        .filter("seed IS NOT NULL")
    )
    return materialize_for_join(
        lookup_join(ngrams, words.groupBy("seed").count(), ["seed"])
        .withColumn("bits", F.expr("bits - log2(count)"))
        .withColumn("rarest_ahead", max_surprisal_ahead)
        .withColumn("local_bar", local_threshold)
        .filter(f"bits >= least({rule.seed_bits}, local_bar)")
        .groupBy("item", "seed")
        .agg(F.min("place").alias("item_first"), F.max("place").alias("item_last"))
    )


def _find_candidate_passages(
    texts: DataFrame, seed_filter: BloomFilter, rule: LeakRule, reach: int
) -> DataFrame:
    """Materialize the passages within ``reach`` words of a candidate seed, with surrogate keys."""
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, hashes binary, offsets binary,"
        " seeds array<long>, seed_places array<long>"
    )

    def extract_from_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield _extract_passages(
                    batch[row_slice], seed_filter, rule.seed_words, reach
                )

    passages = map_batches(texts, extract_from_batches, schema)
    return materialize(passages.withColumn("passage", F.monotonically_increasing_id()))


def _item_alignment_window() -> Column:
    """Trim an item's word hashes to the range that an alignment through the seeds can cover.

    Gap penalties cannot outweigh match scores, so a short passage never needs all of a long item.
    """
    margin = f"{1 + MATCH // -GAP}L * octet_length(hashes)"
    start = f"greatest({HASH_BYTES} * item_first - {margin}, 0)"
    end = f"least({HASH_BYTES} * item_last + {margin}, octet_length(item_hashes))"
    return F.expr(f"substring(item_hashes, {start} + 1, {end} - {start})")


def _tokenize_items(texts: pa.Array, size: int) -> pa.Array:
    words = tokenize(texts)
    ngrams, _, ngram_offsets = hash_ngrams(words, size)
    hash_lists = words.hashes, words.bounds
    fields = [
        to_list_array(*hash_lists),
        to_list_array(ngrams, ngram_offsets),
        to_binary_array(*hash_lists),
    ]
    return pa.StructArray.from_arrays(fields, ["words", "grams", "item_hashes"])


def _count_words(batches: Batches, wanted: BloomFilter) -> Iterator[tuple]:
    """Yield partial counts of the words in ``wanted``. All other words are counted under hash 0."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            hashes = tokenize(batch["text"][row_slice]).hashes
            yield np.unique(hashes * wanted.admits(hashes), return_counts=True)


def _extract_passages(
    batch: pa.RecordBatch, seed_filter: BloomFilter, size: int, reach: int
) -> tuple:
    words = tokenize(batch["text"])
    ngrams, positions, _ = hash_ngrams(words, size)
    is_hit = seed_filter.admits(ngrams)
    ngrams = ngrams[is_hit]
    positions = positions[is_hit]
    doc_indices = words.bounds.searchsorted(positions, "right") - 1
    starts = np.maximum(positions - reach, words.bounds[doc_indices])
    ends = np.minimum(positions + size + reach, words.bounds[doc_indices + 1])

    hit_offsets = np.append(
        np.flatnonzero(starts >= np.append(0, ends)[:-1]), len(positions)
    )
    first_hits = hit_offsets[:-1]
    last_hits = hit_offsets[1:] - 1
    doc_indices = doc_indices[first_hits]
    starts = starts[first_hits]
    lengths = ends[last_hits] - starts
    word_indices = ranges(starts, lengths)
    passage_offsets = sizes_to_offsets(lengths)
    spans = np.stack([words.starts[word_indices], words.ends[word_indices]], axis=1)
    spans -= np.repeat(words.text_starts[doc_indices], lengths)[:, None]
    return (
        batch["doc_id"].take(doc_indices),
        to_binary_array(words.hashes[word_indices], passage_offsets),
        to_binary_array(spans.astype(np.int32), 2 * passage_offsets),
        to_list_array(ngrams, hit_offsets),
        to_list_array(positions - np.repeat(starts, np.diff(hit_offsets)), hit_offsets),
    )


def _align(*columns: pa.Array) -> pa.Array:
    """Align each item with the window of its passage around their shared seeds."""
    alignments = []
    for hashes, offsets, item_hashes, first_hit, last_hit in zip(
        *[c.to_pylist() for c in columns]
    ):
        item = np.frombuffer(item_hashes, np.int64)
        passage = np.frombuffer(hashes, np.int64)
        window = slice(max(first_hit - 2 * len(item), 0), last_hit + 2 * len(item))
        score, start, end = smith_waterman(item, passage[window])
        spans = np.frombuffer(offsets, np.int32).reshape(-1, 2)[window]
        alignments.append((score, spans[start, 0], spans[end - 1, 1]))
    return pa.StructArray.from_arrays(np.array(alignments).T, ["score", "start", "end"])
