"""Tests for toxicity scoring. All sentences, including the insults, are synthetic."""

import random

import pytest

from tests.llm.corpora import (
    documents,
    collect_ids_and_texts,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
)
from tillstream.llm.linear import SampleLimit, sample_training_data
from tillstream.llm.toxicity import train_toxicity_model


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic text, often with a unique insult."""
    rng = random.Random(1)
    insults = [rng.choice(["idiot", "loser", f"x{i}x"]) for i in range(120)]
    toxic = [
        f"{generate_prose(i, 9)}. That {rng.choice(['gay', 'gay', 'new'])} guest is a {insults[i]}."
        for i in range(120)
    ]
    clean = [
        f"{generate_prose(-i, 9)}. That {rng.choice(['straight', 'new'])} guest is a teacher."
        for i in range(300)
    ]
    labels = [(doc_id, int(doc_id < 120)) for doc_id in range(420)] + [
        (None, 1),
        (9000, 0),
        (9003, None),
        (777, 1),
    ]
    docs = documents(spark, [*enumerate(toxic + clean), *make_edge_case_rows()])
    return docs, spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def scores(spark, model, texts):
    return [
        row.toxicity
        for row in model.score(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]


def test_pairing_prevents_false_positives_on_neutral_identity_mentions(
    spark, biased, model
):
    texts = [
        "My gay friend bakes bread.",
        "My straight friend bakes bread.",
        "What an idiot.",
        "That gay loser.",
    ]
    baseline = scores(spark, train_toxicity_model(*biased, pairing_weight=0), texts)
    paired = scores(spark, model, texts)
    assert baseline[0] > 0.9 and baseline[1] < 0.1
    assert paired[0] < 0.25 and paired[0] - paired[1] < 0.05
    assert min(paired[2:]) > 0.9


def test_drops_toxic_rows_of_any_length_and_keeps_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_prose('padding', 50_000)} IDIOT!"),
        (None, "loser"),
        (9003, "idiots"),
    ]
    assert collect_ids_and_texts(model.drop_toxic(documents(spark, rows))) == sort_rows(
        make_edge_case_rows()
    )


def test_scores_text_with_invalid_utf8(spark, model):
    assert (
        model.score(spark.sql("SELECT concat(string(x'FFC2'), ' idiot') AS text"))
        .first()
        .toxicity
        > 0.9
    )


def test_empty_tables(spark, biased):
    untrained = train_toxicity_model(documents(spark, []), biased[1].limit(0))
    assert scores(spark, untrained, ["idiot", None]) == pytest.approx(
        [0.1, 0.1], abs=1e-3
    )
    assert scores(spark, untrained, []) == []


def test_training_sample_respects_row_and_byte_limits(spark):
    texts_df = documents(
        spark, [(i, f"text {i % 40:03}") for i in range(200)] + [(0, "x" * 999)]
    ).select("text")
    assert (
        sample_training_data(texts_df, SampleLimit(rows=30, text_bytes=10_000)).count()
        == 30
    )
    assert (
        sample_training_data(texts_df, SampleLimit(rows=100, text_bytes=80)).count()
        == 10
    )
