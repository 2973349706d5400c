"""Sentence-level toxicity classifier trained on document-level labels.

A sentence is toxic with probability sigmoid(bias + the sum of its word weights), and a document is
toxic unless all its sentences are clean: the noisy-or model from multiple-instance learning.
Training maximises the likelihood of the document labels under this model, which attributes toxicity
to individual sentences without sentence-level labels.

*Features* are words and their stems. A word takes the weight of its most predictive feature, so the
model generalises to unseen forms of an insult. A form that the labels link to toxicity also adds
its own weight.

Each text is scored in full and independently, with no shuffle. A text that is null, empty or has no
words has no sentences and scores 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.numbers import MIB
from tarnworks.llm.adam import Adam
from tarnworks.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    list_parent_indices,
    ranges,
    to_list_array,
)
from tarnworks.llm.tasks import map_column, text_slices, sanitize_text
from tarnworks.llm.words import TokenizedTexts, tokenize
from tarnworks.operators.arrow import Batches, map_batches
from tarnworks.session import materialize, materialize_with_metrics

SENTENCE_TERMINATORS = np.array([ord(char) for char in "\n.!?。！？"], np.uint32)
STEM_LENGTHS = np.arange(3, 9)
MAX_SENTENCE_WORDS = 64
RESULT_SCHEMA = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"

# A feature must exceed this log-likelihood ratio between toxic and clean documents to be selected.
MIN_EVIDENCE, MAX_FEATURES = 6.0, 20_000
# A text contributes one vote to a stem per distinct word form, up to this limit.
MAX_VOTES = 3
# Gaussian priors on the weights and the bias.
MAX_PRIOR_WEIGHT, WEIGHT_PRECISION = 12.0, 0.03
PRIOR_BIAS, BIAS_PRECISION = -9.0, 0.1


class Sentences(NamedTuple):
    """Tokenized texts, with the word offsets of each sentence and sentence offsets of each text."""

    words: TokenizedTexts
    bounds: np.ndarray
    text_bounds: np.ndarray

    def features(self) -> np.ndarray:
        """Return one column per word: its hash and stem hashes, with 0 where it is too short."""
        has_stem = self.words.ends - self.words.starts >= STEM_LENGTHS[:, None]
        return np.vstack([self.words.hashes, ~self.words.stems * has_stem])


class SentenceBags(NamedTuple):
    """Texts as bags of sentences: ``feature[i]`` occurs in ``sentence[i]``."""

    feature: np.ndarray
    sentence: np.ndarray
    sizes: np.ndarray


@dataclass
class ToxicityModel:
    """Noisy-or model: feature hashes (most predictive first), their weights and a sentence bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Return a struct of the text's ``score`` and flagged ``sentences`` (start, end, score).

        In a text that reaches ``threshold``, a sentence is flagged if it also reaches it or has at
        least half the top sentence score. Offsets are in code points, with an exclusive end.
        """
        return map_column(
            partial(self._score, threshold=threshold),
            [sanitize_text(text)],
            RESULT_SCHEMA,
        )

    def drop_toxic(
        self, docs_df: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs_df.filter(self.score(text_col, threshold)["score"] < threshold)

    def bags(self, sentences: Sentences) -> SentenceBags:
        """Encode each word, in order, as its top-ranked feature plus its own if that is a stem."""
        hashes = sentences.features()
        unknown_rank = len(self.features)
        feature_idx = pc.index_in(hashes.ravel(), value_set=pa.array(self.features))
        ranks = feature_idx.fill_null(unknown_rank).to_numpy().reshape(hashes.shape)
        word_ranks = ranks[0]
        best_ranks = ranks.min(axis=0)
        selected_ranks = np.column_stack(
            [best_ranks, np.where(word_ranks == best_ranks, unknown_rank, word_ranks)]
        )
        word_idx, column_idx = np.nonzero(selected_ranks != unknown_rank)
        sentence_idx = list_parent_indices(sentences.bounds)[word_idx]
        return SentenceBags(
            selected_ranks[word_idx, column_idx],
            sentence_idx,
            np.diff(sentences.text_bounds),
        )

    def hazards(self, bags: SentenceBags) -> tuple[np.ndarray, np.ndarray]:
        """Return -log P(clean) per sentence and per text (the sum of its sentences in noisy-or)."""
        text_idx = list_parent_indices(sizes_to_offsets(bags.sizes))
        logits = self.bias + np.bincount(
            bags.sentence, self.weights[bags.feature], len(text_idx)
        )
        sentence_hazards = np.logaddexp(0, logits)
        return sentence_hazards, np.bincount(
            text_idx, sentence_hazards, len(bags.sizes)
        )

    def gradients(
        self, bags: SentenceBags, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and bias gradients of the labels' negative log-likelihood."""
        sentence_hazards, text_hazards = self.hazards(bags)
        hazard_grad = 1 - labels - labels / np.expm1(np.clip(text_hazards, 1e-12, 50))
        logit_grad = -np.expm1(-sentence_hazards) * np.repeat(hazard_grad, bags.sizes)
        weight_grad = np.bincount(
            bags.feature, logit_grad[bags.sentence], len(self.weights)
        )
        return weight_grad, logit_grad.sum(keepdims=True)

    def _score(self, texts: pa.Array, threshold: float) -> pa.Array:
        words, sentence_offsets, text_offsets = sentences = split_sentences(texts)
        sentence_scores, text_scores = [
            0.0 - np.expm1(-hazard) for hazard in self.hazards(self.bags(sentences))
        ]
        text_idx = list_parent_indices(text_offsets)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx, sentence_scores)
        cutoffs = np.where(
            text_scores >= threshold, np.minimum(threshold, max_scores / 2), np.inf
        )
        flagged_idx = np.flatnonzero(sentence_scores >= cutoffs[text_idx])
        text_starts = words.text_starts[text_idx[flagged_idx]]
        starts = words.starts[sentence_offsets[flagged_idx]]
        ends = words.ends[sentence_offsets[flagged_idx + 1] - 1]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts, sentence_scores[flagged_idx]],
            ["start", "end", "score"],
        )
        spans_by_text = to_list_array(spans, flagged_idx.searchsorted(text_offsets))
        return pa.StructArray.from_arrays(
            [text_scores, spans_by_text], ["score", "sentences"]
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 20_000,
    max_bytes: int = 48 * MIB,
    steps: int = 100,
) -> ToxicityModel:
    """Train on a sample of whole labelled texts, limited by ``max_documents`` and ``max_bytes``.

    Labels are 0 or 1, and those with a null id or value are ignored. Labels for duplicate ids or
    identical texts are averaged into one example. Texts larger than ``max_bytes`` / 16 are not
    sampled. Without toxic examples, every text scores near 0.
    """
    texts_df = docs_df.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    doc_labels_df = labels_df.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    examples_df = _sample_examples(
        texts_df, doc_labels_df.dropna(), max_documents, max_bytes
    )
    features, prior_weights = _select_features(examples_df)
    model = ToxicityModel(features, prior_weights.copy(), np.array([PRIOR_BIAS]))
    bags, targets = _collect_bags(examples_df, model)
    if not targets.any():
        return replace(model, bias=np.array([3 * PRIOR_BIAS]))

    optimiser = Adam([model.weights, model.bias], floor=1e-3)
    for step in range(steps):
        weight_grad, bias_grad = model.gradients(bags, targets)
        weight_grad = weight_grad + WEIGHT_PRECISION * (model.weights - prior_weights)
        bias_grad = bias_grad + BIAS_PRECISION * (model.bias - PRIOR_BIAS)
        optimiser.step([weight_grad, bias_grad], rate=0.3 * (1 - step / steps))
        # Keep weights non-negative so that benign words cannot cancel out toxic ones.
        np.maximum(model.weights, 0, out=model.weights)
    return model


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at line breaks, full stops, and question and exclamation marks.

    Every sentence has at least one word. Long sentences are split further so that the weights of
    benign words do not add up to a toxic score.
    """
    words = tokenize(texts, STEM_LENGTHS)
    terminator_idx = np.flatnonzero(
        np.isin(words.characters, SENTENCE_TERMINATORS, kind="sort")
    )
    offsets = np.unique(np.append(0, words.starts.searchsorted(terminator_idx)))
    num_splits = (np.diff(offsets) - 1) // MAX_SENTENCE_WORDS
    split_offsets = np.repeat(offsets[:-1], num_splits) + MAX_SENTENCE_WORDS * ranges(
        np.ones_like(num_splits), num_splits
    )
    offsets = np.union1d(offsets, split_offsets)
    return Sentences(words, offsets, offsets.searchsorted(words.bounds))


def _sample_examples(
    texts_df: DataFrame, labels_df: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample distinct (text, label) examples in hash order, up to the document and byte limits."""
    labelled_df, (num_labelled,) = materialize_with_metrics(
        labels_df.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .withColumn("place", F.xxhash64("id") / 2.0**64 + 0.5),
        F.count("*"),
    )
    # Downsample first so the single task that applies the limit stays small for any label count.
    downsampled_df = labelled_df.filter(
        F.col("place") * num_labelled <= 2 * max_documents
    )
    sampled_labels_df = downsampled_df.orderBy("place", "id").limit(max_documents)
    examples_df = materialize(
        texts_df.join(F.broadcast(sampled_labels_df), "id")
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
        .selectExpr("*", "xxhash64(text) AS draw", "octet_length(text) AS bytes")
    ).filter(F.col("bytes").between(1, max_bytes // 16))
    sizes = (
        examples_df.select("draw", "bytes")
        .orderBy("draw")
        .limit(max_documents)
        .toArrow()
    )
    selected_hashes = sizes["draw"].to_numpy()[
        sizes["bytes"].to_numpy().cumsum() <= max_bytes
    ]
    within_limits = (
        F.col("draw") <= int(selected_hashes[-1])
        if len(selected_hashes)
        else F.lit(False)
    )
    return examples_df.filter(within_limits)


def _select_features(examples_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features associated with toxic documents, and their prior weights.

    Noisy-or needs only one feature to explain each toxic document. Without a prior, a few insults
    would explain all the labels and the remaining weights would not be learned.
    """
    counts_df, (toxic_rate,) = materialize_with_metrics(
        map_batches(
            examples_df, _count_votes, "feature long, votes double, toxic double"
        )
        .groupBy("feature")
        .agg(F.sum("votes").alias("votes"), F.round(F.sum("toxic"), 6).alias("toxic")),
        F.expr("round(coalesce(sum(toxic) / sum(votes), 0), 9)"),
    )

    def compute_llr_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / F.col("votes") / expected_rate)
        ).otherwise(0)

    log_likelihood_ratio = compute_llr_term(
        F.col("toxic"), toxic_rate
    ) + compute_llr_term(F.expr("votes - toxic"), 1 - toxic_rate)
    top_features = (
        counts_df.withColumns(
            {
                "surplus": log_likelihood_ratio - MIN_EVIDENCE,
                "purity": F.expr("toxic / votes"),
            }
        )
        .filter((F.col("purity") > toxic_rate) & (F.col("surplus") > 0))
        .orderBy(F.desc("surplus"), "feature")
        .limit(MAX_FEATURES)
        .selectExpr(
            "feature",
            f"least(surplus / 2, {MAX_PRIOR_WEIGHT}) * purity * purity AS prior",
        )
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["prior"].to_numpy()


def _labelled_sentences(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Sentences]]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice], split_sentences(batch["text"][row_slice])


def _count_votes(batches: Batches) -> Iterator[tuple]:
    """Yield the total and label-weighted vote counts for each feature."""
    for batch, sentences in _labelled_sentences(batches):
        text_idx = list_parent_indices(sentences.words.bounds)
        _, unique_word_idx = np.unique(
            sentences.words.hashes + text_idx, return_index=True
        )
        word_features = sentences.features()[:, unique_word_idx]
        hashes = word_features[word_features != 0]
        text_idx = text_idx[unique_word_idx[word_features.nonzero()[1]]]
        _, unique_pair_idx, form_counts = np.unique(
            hashes + text_idx, return_index=True, return_counts=True
        )
        features, feature_idx = np.unique(hashes[unique_pair_idx], return_inverse=True)
        votes = np.minimum(form_counts, MAX_VOTES)
        labels = batch["label"].to_numpy()[text_idx[unique_pair_idx]]
        yield features, np.bincount(feature_idx, votes), np.bincount(
            feature_idx, votes * labels
        )


def _collect_bags(
    examples_df: DataFrame, model: ToxicityModel
) -> tuple[SentenceBags, np.ndarray]:
    """Collect the examples' sentence bags and labels to the driver, without their texts."""

    def extract_features(batches: Batches) -> Iterator[tuple]:
        for batch, sentences in _labelled_sentences(batches):
            feature_idx, sentence_idx, sizes = model.bags(sentences)
            offsets = sentence_idx.searchsorted(sentences.text_bounds)
            local_sentence_idx = (
                sentence_idx - sentences.text_bounds[list_parent_indices(offsets)]
            )
            index_lists = [
                to_list_array(values, offsets)
                for values in (feature_idx, local_sentence_idx)
            ]
            yield batch["draw"], batch["label"], sizes, *index_lists

    schema = (
        "draw long, label double, size long, features array<int>, sentences array<long>"
    )
    bags_table = (
        map_batches(examples_df, extract_features, schema).toArrow().sort_by("draw")
    )
    (feature_idx, offsets), sizes = (
        from_list_array(bags_table["features"]),
        bags_table["size"].to_numpy(),
    )
    sentence_idx = (
        from_list_array(bags_table["sentences"])[0]
        + sizes_to_offsets(sizes)[list_parent_indices(offsets)]
    )
    return (
        SentenceBags(feature_idx, sentence_idx, sizes),
        bags_table["label"].to_numpy(),
    )
