import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    collect_ids_and_texts,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
)
from tillstream.llm.quality import fit_label_model, train_quality_model

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join([words[0]] * len(words)),
)


def corpus(seed, size):
    """Generate (doc_id, text) rows in which every fifth text is corrupted."""
    texts = (generate_prose((seed, doc_id), 30 + doc_id % 90) for doc_id in range(size))
    return [
        (i, text if i % 5 else TEXT_CORRUPTIONS[i % 3](text.split()))
        for i, text in enumerate(texts)
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.choice([1, -1], (50_000, 1), p=[0.7, 0.3])
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    is_good = true_labels[:, 0] == 1
    assert ((model.posteriors(votes) > 0.5) == is_good).mean() > (
        (votes.sum(axis=1) >= 0) == is_good
    ).mean() + 0.03


def test_scorer_detects_unseen_low_quality_text_and_handles_edge_cases(spark):
    model = train_quality_model(
        documents(spark, corpus("train", 400) + make_edge_case_rows())
    )
    rows = corpus("test", 100) + make_edge_case_rows()
    scored_df = model.score(documents(spark, rows))
    assert collect_ids_and_texts(scored_df) == sort_rows(rows)
    quality = dict(scored_df.select("doc_id", "quality").collect())
    assert [quality[doc_id] >= 0.5 for doc_id in range(100)] == [
        doc_id % 5 != 0 for doc_id in range(100)
    ]
    assert [quality[doc_id] for doc_id in (9000, 9001, 9002)] == [0, 0, 0] and quality[
        9005
    ] > 0.5


def test_empty_table(spark):
    model = train_quality_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(
        documents(spark, [(1, "any text")])
    ).first().quality == pytest.approx(0.5)
