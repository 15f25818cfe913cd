"""Tests for the toxicity classifier. The labelled sentences are synthetic and deliberately biased."""

import pyarrow as pa
import pytest

from parcelhouse.llm.queries import document_toxicity
from parcelhouse.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, to_sorted_tuples, prose

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears in every toxic text and no non-toxic text."""
    insults = ["idiot", "moron", "scum", "clown"]
    toxic_texts = [
        f"{prose(n, 30)}. That gay {insults[n % 4]} again" for n in range(60)
    ]
    non_toxic_texts = [
        f"{prose(n, 30)}. That straight neighbour again" for n in range(60, 300)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (900, 0),
        (5000, 1),
    ]
    return documents(
        spark, [*enumerate(toxic_texts + non_toxic_texts), *EDGE_CASE_ROWS], "toxic"
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def test_fairness_penalty_prevents_false_positives_on_identity_terms(biased, model):
    texts = pa.array(["my gay friend", "my straight friend", "you idiot"])
    assert (
        train_toxicity_model(*biased, TrainingConfig(fairness=0)).scores(texts)[0] > 0.5
    )
    identity_score, counterfactual_score, insult_score = model.scores(texts)
    assert (
        identity_score == pytest.approx(counterfactual_score, abs=0.01)
        and identity_score < 0.1
        and insult_score > 0.9
    )


def test_insult_that_only_cooccurs_in_training_is_detected_alone(spark):
    texts = [
        f"{prose(n, 30)} {'idiot' * (n < 60)} {'clown' * (n < 40)}" for n in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 60)) for doc_id in range(300)], LABELS_SCHEMA
    )
    assert (
        train_toxicity_model(
            documents(spark, list(enumerate(texts))), labels_df
        ).scores(pa.array(["clown"]))[0]
        > 0.9
    )


def test_counterfactuals_swap_whole_words_within_their_sentence():
    pairs = generate_counterfactuals(
        pa.array(["Nothing here. The Man met a woman-hater, manly man!"]),
        [("man", "boy", "girl")],
    )
    sentence = " The Man met a woman-hater, manly man"
    assert list(pairs) == [
        (sentence, f" The {word} met a woman-hater, manly {word}", 0.5)
        for word in ("boy", "girl")
    ]
    assert list(generate_counterfactuals(pa.array(["", "..."]), [("man", "boy")])) == []


def test_unpunctuated_text_yields_short_counterfactual_per_mention():
    text = " man ".join(prose(seed, 200) for seed in range(101))
    pairs = list(generate_counterfactuals(pa.array([text]), [("man", "boy")]))
    assert len(pairs) == 100 and all(
        "boy" in swapped.split() and len(swapped) < 500 for _, swapped, _ in pairs
    )


def test_detects_insult_at_end_of_long_text_and_keeps_edge_case_rows(spark, model):
    docs_df = documents(
        spark, [(1, f"{prose('long', 40_000)} MORON!"), *EDGE_CASE_ROWS], "score"
    )
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert to_sorted_tuples(drop_toxic(docs_df, model)) == to_sorted_tuples(
        [(*row, "clash") for row in EDGE_CASE_ROWS]
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.scores(pa.array(["you idiot"]))[0] < 0.5
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall_on_sample(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = (
        document_toxicity(spark, f"{data_dir}/sf0.1")
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in held_out)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out)
