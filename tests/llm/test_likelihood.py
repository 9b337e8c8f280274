import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_rows, generate_prose, tokenize
from tillstream.llm import likelihood
from tillstream.llm.lattice import Lattice, Vocabulary
from tillstream.llm.likelihood import END, score_likelihood

PIECES = [
    " ",
    " k",
    " ka",
    "ka",
    "a",
    "k",
    "lo",
    "kalo",
    "al",
    "o",
    "l",
    "té",
    "é",
    "xy",
    "yx",
    "aa",
    "aaa",
]
VOCABULARY = Vocabulary.of(
    {piece.encode(): 1 + index % 5 for index, piece in enumerate(PIECES)}
)


def enumerate_segmentations(encoded):
    """Return every segmentation of the bytes as a list of piece IDs."""
    if not encoded:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if encoded.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(encoded[len(piece) :])
    ]


def log10_marginal(text, log_probabilities):
    """Compute the log10 marginal likelihood with one forward pass over the whole document."""
    encoded = (
        "".join(f" {word}" for word in tokenize(text, lower=True)) + END
    ).encode()
    piece_log_probs = dict(zip(VOCABULARY.pieces, log_probabilities.tolist()))
    log_alphas = [0.0]
    for end in range(1, len(encoded) + 1):
        starts = (
            start
            for start in range(max(end - 4, 0), end)
            if encoded[start:end] in piece_log_probs
        )
        log_terms = [
            log_alphas[start] + piece_log_probs[encoded[start:end]] for start in starts
        ]
        log_alphas.append(
            log_terms[0]
            + math.log(sum(math.exp(term - log_terms[0]) for term in log_terms))
        )
    return log_alphas[-1] / math.log(10)


def test_lattice_sums_over_every_segmentation():
    tokens = [" kalo", " aaaaaa", " téka🙂", END]
    counts = np.array([3, 1, 2, 5])
    marginals = []
    expected_counts = np.zeros(len(VOCABULARY.pieces))
    for token, count in zip(tokens, counts):
        paths = enumerate_segmentations(token.encode())
        path_probs = np.exp(
            [VOCABULARY.log_probabilities[path].sum() for path in paths]
        )
        marginals.append(np.log(path_probs.sum()))
        for path, path_prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * path_prob / path_probs.sum())
    lattice = Lattice(pa.array(tokens), VOCABULARY)
    assert lattice.log_marginals(VOCABULARY.log_probabilities) == pytest.approx(
        marginals
    )
    assert lattice.expected_uses(VOCABULARY.log_probabilities, counts) == pytest.approx(
        expected_counts
    )


def test_long_text_without_spaces_matches_single_forward_pass():
    word = generate_prose("unspaced", 4_000, "ka lo al aa té xy 語").replace(" ", "")
    marginals = Lattice(pa.array([f" {word}", END]), VOCABULARY).log_marginals(
        VOCABULARY.log_probabilities
    )
    assert marginals.sum() / math.log(10) == pytest.approx(
        log10_marginal(word, VOCABULARY.log_probabilities)
    )


@pytest.mark.parametrize("max_common_words", [0, 200])
def test_matches_brute_force_and_adaptation_improves_held_out_scores(
    spark, max_common_words
):
    rows = [
        *((doc_id, generate_prose(doc_id, 80).title()) for doc_id in range(20)),
        *make_edge_case_rows(),
    ]
    tokenized_docs = [[*tokenize(text, lower=True), END] for _, text in rows]
    train_mask = [doc_id is not None and doc_id % 2 == 1 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, trained_on in zip(tokenized_docs, train_mask)
        if trained_on
        for token in tokens
    )
    total = counts.total()
    expected = []
    for (doc_id, text), tokens, trained_on in zip(rows, tokenized_docs, train_mask):
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        stats = (
            doc_id,
            trained_on,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        expected.append(
            (
                repr(stats),
                (base_score, log10_marginal(text, VOCABULARY.log_probabilities)),
            )
        )

    docs = documents(spark, rows)
    is_odd_id = F.col("doc_id") % 2 == 1
    scored = score_likelihood(
        docs, VOCABULARY, is_odd_id, 1, max_common_words=max_common_words
    ).collect()
    actual = sorted(
        (repr(row[:5]), (row.base_score, row.vocabulary_score)) for row in scored
    )
    assert actual == [
        (stats, pytest.approx(scores, rel=1e-9)) for stats, scores in sorted(expected)
    ]
    assert all(
        row.vocabulary_score < row.score < 0
        for row in scored
        if row.doc_id in range(0, 20, 2)
    )


def test_hot_tokens_bypass_join_even_if_long_or_unseen_in_training(spark):
    long_word = "kalo" * 20
    rows = [
        (doc_id, f"own{doc_id} {long_word if doc_id % 2 else 'unseen'}")
        for doc_id in range(60)
    ]
    counts = likelihood._count_tokens(
        documents(spark, rows).withColumn("trained_on", F.col("doc_id") % 2 == 1)
    )

    def get_common_tokens(limit):
        return {
            row.token
            for row in counts.where(
                likelihood._summarise_token_counts(counts, limit)[2]
            ).collect()
        }

    assert get_common_tokens(5) == {END, "unseen", long_word}
    assert get_common_tokens(4) == {END, "unseen"}


def test_falls_back_to_vocabulary_score_without_training_rows(spark):
    row = score_likelihood(
        documents(spark, [(1, "Kalo lo")]), VOCABULARY, F.lit(False), passes=1
    ).first()
    assert (row.train_tokens, row.base_score) == (0, 0)
    assert row.score == pytest.approx(
        log10_marginal("Kalo lo", VOCABULARY.log_probabilities)
    )


def test_empty_table(spark):
    assert score_likelihood(documents(spark, []), VOCABULARY, passes=1).collect() == []
