import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarnworks.llm.toxicity import ToxicityModel, split_sentences, train_toxicity_model
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_column,
    make_prose,
    table,
)

# Made-up words that stand in for insults.
INSULTS = ["grok", "zlorp", "snarfle", "quux"]
LABEL_SCHEMA = "doc_id long, toxic int"


def example(number: int) -> tuple[str, str | None]:
    """Return a text and its toxic sentence, which is None unless ``number`` is a multiple of 5."""
    rng = random.Random(number)
    sentences = [
        make_prose(rng.randint(3, 8), 100 * number + n)
        for n in range(rng.randint(1, 12))
    ]
    toxic_sentence = (
        None
        if number % 5
        else f"You {rng.choice(INSULTS)} {make_prose(3, number)[:-1].lower()}"
    )
    if toxic_sentence:
        sentences.insert(rng.randrange(len(sentences)), f"{toxic_sentence}!")
    return " ".join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def training(spark):
    texts, toxic_sentences = zip(*map(example, range(400)))
    labels = [
        (doc_id, int(bool(sentence))) for doc_id, sentence in enumerate(toxic_sentences)
    ]
    labels += [(0, 1), (None, 1), (1, None), (400, 1), (9999, 1)]
    return make_documents_df(spark, [*texts, None]), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    texts, toxic_sentences = zip(*map(example, range(1000, 1300)))
    for text, sentence, prediction in zip(
        texts, toxic_sentences, evaluate_column(spark, texts, model.score("text"))
    ):
        assert (prediction["score"] >= 0.5) == bool(sentence)
        flagged_sentences = [
            text[span["start"] : span["end"]] for span in prediction["sentences"]
        ]
        assert flagged_sentences == ([sentence] if sentence else [])


@pytest.mark.parametrize("stem", ["zlo", "badefigo"])
def test_detects_unseen_insult_variants_by_stem(spark, stem):
    def make_text(number: int) -> str:
        return make_prose(40, number) + ("" if number % 5 else f" {stem}{number}!")

    labels_df = table(
        spark, [(number, int(number % 5 == 0)) for number in range(200)], LABEL_SCHEMA
    )
    trained_model = train_toxicity_model(
        make_documents_df(spark, map(make_text, range(200))), labels_df
    )
    scores = evaluate_column(
        spark, map(make_text, range(900, 950)), trained_model.score("text")["score"]
    )
    assert [score >= 0.5 for score in scores] == [
        number % 5 == 0 for number in range(900, 950)
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["You bade", "Figo huka lemi", "Nopu"]
    doc_score, *sentence_scores = evaluate_column(
        spark, ["\n".join(sentences), *sentences], model.score("text")["score"]
    )
    assert doc_score == pytest.approx(
        1 - np.prod([1 - score for score in sentence_scores])
    )


def test_long_texts_are_scored_without_truncation(spark, model):
    clean_text = make_prose(200_000, 7).replace(".", "")
    scores = evaluate_column(
        spark, [clean_text, f"{clean_text}. 😀 You zlorp"], model.score("text")
    )
    assert scores[0]["score"] < 0.5 <= scores[1]["score"]
    assert scores[1]["sentences"][0]["start"] == len(clean_text) + 4


def test_keeps_edge_case_rows_and_drops_toxic_rows(spark, model):
    assert (
        evaluate_column(spark, [None, "", "?!"], model.score("text"))
        == [{"score": 0, "sentences": []}] * 3
    )
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, "You grok."]).withColumn(
        "score", F.lit(1)
    )
    filtered_df = model.drop_toxic(docs_df.union(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        2 * list(range(len(EDGE_CASE_TEXTS)))
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean"])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    trained_model = train_toxicity_model(
        make_documents_df(spark, ["You grok."]), table(spark, labels, LABEL_SCHEMA)
    )
    assert (
        evaluate_column(
            spark, ["You grok. " * 1000], trained_model.score("text")["score"]
        )[0]
        < 0.01
    )


def test_bounded_training_sample_is_independent_of_partitioning(training, model):
    docs_df, labels_df = training
    first_model, second_model = (
        train_toxicity_model(
            input_df, labels_df, max_documents=300, max_bytes=60_000, steps=5
        )
        for input_df in (docs_df, docs_df.repartition(3))
    )
    assert np.array_equal(first_model.features, second_model.features) and len(
        first_model.features
    )
    assert np.array_equal(first_model.weights, second_model.weights)


def test_gradients_match_finite_differences():
    sentences = split_sentences(pa.array(["a b. c", "", "b b\nwording"]))
    features = np.unique(sentences.features()[0])
    labels = np.array([1, 0, 0.25])
    theta = np.random.default_rng(1).standard_normal(len(features) + 1)
    bags = ToxicityModel(features, theta[:-1], theta[-1:]).bags(sentences)

    def compute_loss(params: np.ndarray) -> float:
        hazards = (
            ToxicityModel(features, params[:-1], params[-1:]).hazards(bags)[1] + 1e-30
        )
        return np.sum((1 - labels) * hazards - labels * np.log(-np.expm1(-hazards)))

    analytic_gradient = np.concatenate(
        ToxicityModel(features, theta[:-1], theta[-1:]).gradients(bags, labels)
    )
    numerical_gradient = [
        (compute_loss(theta + step) - compute_loss(theta - step)) / 2e-6
        for step in 1e-6 * np.eye(len(theta))
    ]
    assert analytic_gradient == pytest.approx(numerical_gradient, rel=1e-5)
