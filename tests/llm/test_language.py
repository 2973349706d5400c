from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tarnworks.llm import language
from tarnworks.llm.language import train_language_model
from tests.llm.texts import evaluate_column, make_prose, table

# Synthetic languages. The first two use the same letters, in different orders.
SYLLABLES = {
    "aa": "ba de fi go ku".split(),
    "bb": "bu da fe gi ko".split(),
    "cc": "ра се ти во".split(),
}
LABELLED_SCHEMA = "text string, lang string"


def make_labelled_examples(seeds: range) -> list[tuple[str, str]]:
    return [
        (make_prose(4 + n % 60, n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_examples(range(60)) + [
        (None, "aa"),
        ("12 34", "zz"),
        ("text", None),
    ]
    rows += [(make_prose(30, 1, SYLLABLES["aa"]), "aa")] * 200
    return train_language_model(table(spark, rows, LABELLED_SCHEMA), steps=200)


def test_identifies_language_of_held_out_texts(spark, model):
    texts, labels = zip(*make_labelled_examples(range(100, 200)))
    predictions = evaluate_column(spark, texts, model.identify("text"))
    assert model.languages == list(SYLLABLES)
    assert (
        np.mean([row["lang"] == lang for row, lang in zip(predictions, labels)]) >= 0.98
    )
    assert all(1 / 3 < row["score"] <= 1 for row in predictions)


def test_prediction_uses_entire_text(spark, model):
    text = f"{make_prose(3000, 1, SYLLABLES['cc'])} {make_prose(200_000, 2, SYLLABLES['bb'])}"
    assert evaluate_column(spark, [text], model.identify("text")["lang"]) == ["bb"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = evaluate_column(
        spark, [None, "", " 12 ?! 😀 Ⅳ ²", "x", "漢"], model.identify("text")
    )
    assert predictions[:3] == [{"lang": "und", "score": 0.0}] * 3
    assert {row["lang"] for row in predictions[3:]} <= set(SYLLABLES)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("ab", "xx")], ("xx", 1.0))]
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    trained = train_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert (
        tuple(evaluate_column(spark, ["text"], trained.identify("text"))[0].values())
        == expected
    )


def test_training_is_independent_of_partitioning(spark):
    rows = make_labelled_examples(range(40))
    first_model, second_model = (
        train_language_model(df, max_windows=50, steps=5)
        for df in (
            table(spark, rows, LABELLED_SCHEMA),
            table(spark, rows[::-1], LABELLED_SCHEMA).repartition(3),
        )
    )
    assert all(map(np.array_equal, first_model.weights(), second_model.weights()))


def test_windows_cover_every_byte_of_each_text():
    texts = ["", "a" * language.STRIDE, "é" * 200, "b"]
    windows, lengths, offsets = language.split_windows(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            b"".join(bytes(windows[n, : lengths[n]]) for n in range(start, end))
            == text.encode()
        )
        assert not windows[end - 1, lengths[end - 1] :].any()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = language.init_model(["a", "b", "c"], rng)
    names = ["embedding", "filters", "filter_bias", "output", "output_bias"]
    network = replace(
        network, **{name: getattr(network, name).astype(float) for name in names}
    )
    windows = rng.integers(256, size=(5, language.WINDOW))
    labels = rng.integers(3, size=5)

    def loss(**overrides) -> float:
        logits = replace(network, **overrides).logits(windows)
        return np.mean(
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(5), labels]
        )

    for name, gradient in zip(names, network.gradients(windows, labels)):
        weights = getattr(network, name)
        step = (
            1e-7
            * rng.standard_normal(weights.shape)
            * (name != "filters" or language.KERNEL_MASK)
        )
        loss_delta = loss(**{name: weights + step}) - loss(**{name: weights - step})
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)
