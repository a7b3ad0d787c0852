"""Tests for toxicity scoring on held-out texts. All abusive examples are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents,
    create_labels,
    create_edge_case_documents,
    collect_edge_case_results,
    random_text,
)
from tripscope.llm import queries
from tripscope.llm.toxicity import Lexicon, drop_toxic, fit_toxicity, score_toxicity

# Insults from the built-in word list, and invented words the model must learn from the labels.
TOXIC_WORDS = [
    ["idiot", "Moron!", "l0ser", "stuuupid"],
    [f"zugg{ending}" for ending in "aeiouxyz"],
]


def text(rng: Random, label: int) -> str:
    words = random_text(rng, rng.randint(30, 90)).split()
    words += rng.choices(rng.choice(TOXIC_WORDS), k=3 * label)
    rng.shuffle(words)
    return " ".join(words)


def features(document: str) -> dict[str, float]:
    untrained_lexicon = Lexicon(pa.array([], pa.string()), np.zeros(0))
    return {
        name: value[0]
        for name, value in untrained_lexicon.measure(pa.array([document])).items()
    }


@pytest.fixture(scope="module")
def model(spark):
    rng, labels = Random(0), [0, 0, 0, 1] * 60
    train_df = create_documents(spark, [text(rng, label) for label in labels])
    return fit_toxicity(train_df, create_labels(spark, labels))


def test_features_detect_obfuscated_and_directed_abuse():
    actual = features("YOU 5tup1d i.d.i.o.t!! one two three four five, f*ck it")
    assert (
        actual["n_abusive"],
        actual["n_disguised_abusive"],
        actual["n_directed"],
    ) == (3, 3, 2)
    assert (actual["insults"], actual["profanity"], actual["threats"]) == (0.2, 0.1, 0)
    assert (actual["capitals"], actual["exclamations"], actual["disguised"]) == (
        0.1,
        0.2,
        0.3,
    )
    assert not any(features("").values())


def test_detects_builtin_and_learned_toxic_words_in_unseen_texts(spark, model):
    rng, labels = Random(1), [0, 1] * 40
    test_df = create_documents(spark, [text(rng, label) for label in labels])
    scores = [
        row["score"] for row in collect_sorted_by_id(score_toxicity(test_df, model))
    ]
    assert scores == pytest.approx(labels, abs=0.1)
    assert [
        row["doc_id"] for row in collect_sorted_by_id(drop_toxic(test_df, model))
    ] == list(range(0, 80, 2))


def test_edge_case_rows_are_not_toxic(spark, model):
    edge_case_df = create_edge_case_documents(spark, "score")
    assert all(
        0 <= row["score"] < 0.5
        for row in collect_edge_case_results(score_toxicity(edge_case_df, model))
    )
    assert all(
        row["score"] == "score"
        for row in collect_edge_case_results(drop_toxic(edge_case_df, model))
    )
    assert score_toxicity(create_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("known", [[], [0, 0, None, 0, 7, 0, 0]])
def test_score_is_zero_without_toxic_training_examples(spark, known):
    trivial_model = fit_toxicity(
        create_edge_case_documents(spark), create_labels(spark, known), n_trees=1
    )
    assert (
        score_toxicity(create_documents(spark, ["you idiot"]), trivial_model)
        .first()
        .score
        == 0
    )


def test_classifies_held_out_corpus_documents_accurately(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    results = scored_df.join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (results.predicted == results.toxic).groupby(
        results.toxic
    ).mean().min() > 0.8
    assert ((results.score - results.toxic) ** 2).mean() < 0.03
