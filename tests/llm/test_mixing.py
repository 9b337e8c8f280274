from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    collect_ids_and_texts,
    make_edge_case_rows,
    generate_prose,
)
from tillstream.llm.mixing import UNKNOWN_DOMAIN, fit_mixture, train_domain_classifier

SYLLABLES = {
    "code": "if do fn let var ret",
    "law": "lex jus pro con dum est",
    "web": "ka lo mi ne ru sa",
}
DOMAINS = ["web", "web", "web", "web", "code", "code", "law"]


def text(seed, domain, length):
    return generate_prose(seed, length, SYLLABLES[domain])


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (text(("label", i), DOMAINS[i % 7], 40), DOMAINS[i % 7]) for i in range(140)
    ] + [(None, "web"), ("x", None)]
    return train_domain_classifier(
        spark.createDataFrame(rows, "text string, source string"), "source"
    )


@pytest.fixture(scope="module")
def docs(spark):
    single_domain = [text(i, DOMAINS[i % 7], 200 + i) for i in range(420)]
    mixed_domain = [
        f"{text(i, 'law', 40 + i)} {text(i, 'code', 60 - i)}" for i in range(20)
    ]
    return documents(
        spark, [*enumerate(single_domain + mixed_domain), *make_edge_case_rows()]
    )


def totals(rows, weight_column):
    return sum(
        row[weight_column] * row.n_tokens * np.array(row.posterior) for row in rows
    )


def test_expected_tokens_match_targets_and_sample_follows_rates(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"code": 5, "law": 3, "web": 2, "absent": 9}
    )
    rows = mixture.rates().collect()
    target_tokens = np.array([0.5, 0.3, 0.2]) * sum(row.n_tokens for row in rows)
    assert totals(rows, "rate") == pytest.approx(target_tokens, rel=1e-3)
    assert totals(rows, "copies") == pytest.approx(
        target_tokens, abs=0.2 * target_tokens.sum()
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert all(
        row.domain == DOMAINS[row.doc_id % 7]
        for row in rows
        if row.doc_id in range(420)
    )
    assert any(
        max(row.posterior) < 0.8 for row in rows if row.doc_id in range(420, 440)
    )
    expected_copies = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert (
        Counter(doc_id for doc_id, _ in collect_ids_and_texts(mixture.sample(docs)))
        == expected_copies
    )


def test_rates_are_bounded_and_unspecified_domain_keeps_its_share(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"law": 1, "web": 0}, budget=0.5, max_rate=1, max_steps=8
    )
    rates = dict(mixture.rates().select("doc_id", "rate").collect())
    for doc_id in range(420):
        assert rates[doc_id] == pytest.approx(
            {"law": 1, "web": 0, "code": 0.5}[DOMAINS[doc_id % 7]], abs=0.03
        )


def test_budget_shrinks_to_fit_scarcest_domain_without_upsampling(docs, classifier):
    def fit_downsampled(weights, min_budget):
        return fit_mixture(
            docs, classifier, weights, max_rate=1, min_budget=min_budget, max_steps=8
        )

    rows = fit_downsampled({"code": 1, "law": 1, "web": 2}, 0.1).rates().collect()
    domain_tokens = totals(rows, "rate")
    corpus_tokens = sum(row.n_tokens for row in rows)
    assert domain_tokens / domain_tokens.sum() == pytest.approx(
        [0.25, 0.25, 0.5], rel=1e-3
    )
    assert all(
        row.rate > 0.95
        for row in rows
        if row.doc_id in range(420) and row.domain == "law"
    )
    assert fit_downsampled({"code": 1, "law": 99}, 0.8).targets.sum() == pytest.approx(
        0.8 * corpus_tokens
    )
    assert fit_downsampled({}, 0.1).sample(docs).count() == len(rows)


def test_empty_tables(spark):
    classifier = train_domain_classifier(
        documents(spark, []).withColumn("source", F.lit(None)), "source"
    )
    assert (
        fit_mixture(documents(spark, []), classifier, {"web": 1}).rates().collect()
        == []
    )
    row = (
        fit_mixture(documents(spark, [(1, "a b")]), classifier, {"web": 1})
        .rates()
        .first()
    )
    assert (row.domain, row.rate, row.copies) == (UNKNOWN_DOMAIN, 1, 1)
