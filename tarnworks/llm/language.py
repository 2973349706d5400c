"""Language identification with a small byte-level convolutional neural network.

The network embeds the bytes of a fixed-length window, applies convolution filters of several widths
and global max pooling, and predicts the language with a softmax layer. It is trained in NumPy on a
bounded sample of windows. Inference runs in batches over every window of every text and needs no
shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.llm.adam import Adam
from tarnworks.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    list_parent_indices,
    ranges,
)
from tarnworks.llm.tasks import map_column, materialize_for_join, sanitize_text
from tarnworks.operators.joins import lookup_join

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

WINDOW, EMBEDDING = 96, 8
FILTERS_BY_WIDTH = {1: 8, 2: 12, 3: 14, 4: 14}
WIDEST = max(FILTERS_BY_WIDTH)
FILTERS = sum(FILTERS_BY_WIDTH.values())
# Windows overlap so that every byte n-gram of the widest filter is fully contained in one window.
STRIDE = WINDOW - WIDEST + 1
# All filters share one matrix, with narrower filters zero-padded on the right.
KERNEL_MASK = np.arange(WIDEST * EMBEDDING)[:, None] < EMBEDDING * np.repeat(
    list(FILTERS_BY_WIDTH), list(FILTERS_BY_WIDTH.values())
)
TRAINING_BATCH, READING_BATCH = 64, 512


@dataclass
class LanguageModel:
    """Network weights and the language label for each output class."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` and its probability, ``score``.

        Window logits are averaged, weighted by length, and ties go to the language that sorts
        first. Null texts and texts without letters return ``und`` with score 0, as do all texts
        if the model had no training data.
        """
        return map_column(
            self._identify, [sanitize_text(text)], "struct<lang: string, score: double>"
        )

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute the output logits for a batch of windows."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        pooled = np.full((len(windows), FILTERS), -np.inf, embedded.dtype)
        for start in range(0, STRIDE * EMBEDDING, EMBEDDING):
            conv_output = embedded[:, start : start + WIDEST * EMBEDDING] @ self.filters
            np.maximum(pooled, conv_output, out=pooled)
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def weights(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in the same order as `weights`."""
        rows = np.arange(len(windows))
        ngrams = sliding_window_view(windows, WIDEST, axis=1)
        inputs = self.embedding.take(ngrams, axis=0).reshape(len(windows), STRIDE, -1)
        conv_output = inputs @ self.filters
        max_indices = rows[:, None], conv_output.argmax(axis=1)
        hidden = np.maximum(conv_output.max(axis=1) + self.filter_bias, 0)

        grad_logits = _softmax(hidden @ self.output + self.output_bias)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_filters = (
            np.einsum("wfi,wf->if", inputs[max_indices], grad_pooled) * KERNEL_MASK
        )
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING)
        byte_ids = ngrams[max_indices].ravel()
        grad_embedding = np.stack(
            [np.bincount(byte_ids, column, 256) for column in grad_inputs.T], axis=1
        )
        grad_output = hidden.T @ grad_logits
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_output,
            grad_logits.sum(axis=0),
        ]

    def _identify(self, texts: pa.Array) -> pa.Array:
        windows, byte_counts, offsets = split_windows(texts)
        batches = np.split(windows, range(READING_BATCH, len(windows), READING_BATCH))
        weighted_logits = (
            np.concatenate([self.logits(batch) for batch in batches])
            * byte_counts[:, None]
        )
        lengths = np.maximum(np.add.reduceat(byte_counts, offsets[:-1]), 1)
        probs = _softmax(
            np.add.reduceat(weighted_logits, offsets[:-1]) / lengths[:, None]
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        columns = [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(
                has_letter, probs.max(axis=1) * (self.languages != [UNDETERMINED]), 0.0
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_windows: int = 60_000,
    steps: int = 1_000,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on at most ``max_windows`` windows, balanced across languages.

    Rows with a null label or no letters are ignored. The sample, and therefore the model, depends
    only on the texts and labels, not on row order, partitioning or other columns.
    """
    sample = _sample_windows(docs, text_col, label_col, max_windows)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = init_model(languages.tolist() or [UNDETERMINED], rng)
    if len(languages) > 1:
        windows, _, offsets = split_windows(sample["window"].combine_chunks())
        windows = windows[offsets[:-1]]
        optimiser = Adam(model.weights())
        for step in range(steps):
            batch = rng.integers(len(windows), size=TRAINING_BATCH)
            # Randomly truncate some windows to mimic the partial window at the end of a text.
            length_mask = np.arange(WINDOW) < rng.integers(
                WIDEST, 3 * WINDOW, (TRAINING_BATCH, 1)
            )
            gradients = model.gradients(windows[batch] * length_mask, labels[batch])
            optimiser.step(gradients, rate=0.02 * (1 - step / steps))
    return model


def init_model(languages: list[str], rng: np.random.Generator) -> LanguageModel:
    """Create a model with randomly initialised weights."""

    def random_normal(scale: float, *shape: int) -> np.ndarray:
        return (scale * rng.standard_normal(shape)).astype(np.float32)

    return LanguageModel(
        languages,
        embedding=random_normal(0.3, 256, EMBEDDING),
        filters=random_normal(0.3, *KERNEL_MASK.shape) * KERNEL_MASK,
        filter_bias=random_normal(0, FILTERS),
        output=random_normal(0.1, FILTERS, len(languages)),
        output_bias=random_normal(0, len(languages)),
    )


def split_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into overlapping, zero-padded windows.

    Returns the windows, their byte counts excluding overlap, and the window offsets for each text.
    """
    data, text_offsets = from_binary_array(texts, np.uint8)
    counts = np.maximum(-(-np.diff(text_offsets) // STRIDE), 1)
    offsets = sizes_to_offsets(counts)
    text_indices = list_parent_indices(offsets)
    starts = text_offsets[text_indices] + STRIDE * ranges(np.zeros_like(counts), counts)
    remaining = text_offsets[text_indices + 1] - starts
    windows = sliding_window_view(np.pad(data, (0, WINDOW)), WINDOW)[starts]
    return (
        windows * (np.arange(WINDOW) < remaining[:, None]),
        np.minimum(remaining, STRIDE),
        offsets,
    )


def _sample_windows(
    docs: DataFrame, text_col: str, label_col: str, max_windows: int
) -> pa.Table:
    """Sample windows at hash-derived positions, stratified by language.

    Common languages contribute one window from a subset of texts; rare ones, several per text.
    """
    labelled = docs.select(
        F.col(label_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    ).filter("label IS NOT NULL")
    label_counts = materialize_for_join(labelled.groupBy("label").count())
    windows_per_language = max_windows / max(label_counts.count(), 1)
    return (
        lookup_join(labelled, label_counts, ["label"])
        .selectExpr("*", "xxhash64(text) AS hash", "octet_length(text) AS bytes")
        .selectExpr(
            "*",
            f"least(floor({windows_per_language} / count + pmod(hash, 1000000007) / 1000000007),"
            f" ceil(bytes / {WINDOW})) AS windows",
        )
        .filter((F.col("windows") > 0) & F.col("text").rlike(LETTER_PATTERN))
        .selectExpr(
            "*",
            "explode(transform(sequence(1, windows), n -> xxhash64(hash, n))) AS draw",
        )
        .selectExpr(
            "label",
            "draw",
            f"substring(binary(text), 1 + pmod(draw, greatest(bytes - {WINDOW - 1}, 1)), {WINDOW})"
            " AS window",
        )
        .distinct()
        .orderBy("draw", "label")
        .limit(max_windows)
        .toArrow()
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
