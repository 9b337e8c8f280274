"""Weakly supervised quality classifier, based on Ratner et al., "Data Programming" (2016).

Heuristic labelling functions vote or abstain on each document. Expectation-maximisation estimates their accuracies
from their agreement, and the resulting probabilistic labels train a linear scorer on hashed words and word shapes.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_list_array, mark_run_starts, make_text_udf
from tillstream.llm.documents import raw_text
from tillstream.llm.linear import (
    FEATURES_TYPE,
    SampleLimit,
    SoftmaxModel,
    SparseRows,
    fit_on_executor,
    fit_softmax,
    compute_hashed_frequencies,
    sigmoid,
    sample_training_data,
)
from tillstream.llm.words import RollingHash, Words, mix64, split_words

GOOD, ABSTAIN, BAD = 1, 0, -1
# Counts for up to 3 ** MAX_LABELLERS distinct vote patterns are collected to the driver.
MAX_LABELLERS = 12


@dataclass(frozen=True)
class LabellingFunction:
    """Heuristic that votes BAD if `signal` is outside `tolerable`, GOOD if it is within `good`, or else abstains."""

    signal: str
    tolerable: tuple[float, float]
    good: tuple[float, float] | None = None
    min_words: int = 10

    def votes(self, signals: dict[str, np.ndarray]) -> np.ndarray:
        def in_range(bounds: tuple[float, float]) -> np.ndarray:
            return (bounds[0] <= signals[self.signal]) & (
                signals[self.signal] <= bounds[1]
            )

        conditions = [
            signals["words"] < self.min_words,
            ~in_range(self.tolerable),
            in_range(self.good or (inf, inf)),
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("words", tolerable=(3, inf), min_words=0),
    LabellingFunction("mean_word_bytes", tolerable=(3, 12)),
    LabellingFunction("symbol_words", tolerable=(0, 0.2), min_words=3),
    LabellingFunction("capital_words", tolerable=(0, 0.3), min_words=3),
    LabellingFunction("number_words", tolerable=(0, 0.4)),
    LabellingFunction("commonest_word", tolerable=(0, 0.3), min_words=20),
    LabellingFunction("repeated_triples", tolerable=(0, 0.4)),
    LabellingFunction("plain_words", tolerable=(0.6, 1), good=(0.7, 1), min_words=3),
    LabellingFunction(
        "function_words", tolerable=(0.1, 0.7), good=(0.18, 0.5), min_words=20
    ),
    LabellingFunction(
        "sentence_ends", tolerable=(0.02, 0.5), good=(0.04, 0.35), min_words=20
    ),
)

_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(6)
# Lookup table from byte value to character class. Non-ASCII bytes are treated as lowercase letters.
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = _LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b".!?")] = _STOP
_BYTE_CLASSES[list(b",;:'\"()-")] = _PAUSE


@dataclass(frozen=True)
class LabelModel:
    """Model of conditionally independent labelling functions, each with its own accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of GOOD for each row of `votes`."""
        return sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the distinct rows of `votes`, weighted by document `counts`.

    Each labelling function's accuracy is smoothed with a prior of 8 correct votes out of 10 and floored at 0.5.
    """
    model = LabelModel(0.5, np.full(votes.shape[1], 0.8))
    for _ in range(max_steps):
        expected_good = counts * model.posteriors(votes)
        expected_correct = expected_good @ (votes == GOOD) + (
            counts - expected_good
        ) @ (votes == BAD)
        accuracies = np.maximum(
            (expected_correct + 8) / (counts @ (votes != ABSTAIN) + 10), 0.5
        )
        model, previous_model = (
            LabelModel((expected_good.sum() + 1) / (counts.sum() + 2), accuracies),
            model,
        )
        if np.abs(model.accuracies - previous_model.accuracies).max() < 1e-9:
            break
    return model


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    scorer: SoftmaxModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `quality` score in [0, 1] for the full text. Scores below 0.5 indicate low quality.

        Null or blank text scores 0. Only `text` is read, so identical texts get the same score and nulls in other
        columns pass through. An existing `quality` column is overwritten, and empty input returns no rows.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            return pa.array(
                self.scorer.probabilities(_extract_features(words))[:, 1]
                * (words.counts > 0)
            )

        return docs.withColumn(
            "quality", make_text_udf(score_batch, "double")(raw_text())
        )


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    limit: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Estimate labelling function accuracies on all of `docs`, then fit the scorer on a sample bounded by `limit`.

    Null text is treated as empty. Duplicate rows all count towards the accuracies but are deduplicated in the sample.
    A model trained on empty input scores every non-blank text 0.5.
    """
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"between 1 and {MAX_LABELLERS} labellers are needed")

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labellers))
        )

    texts_df = docs.select(raw_text().alias("text"))
    votes = apply_labelling_functions(labellers).alias("votes")
    vote_patterns = texts_df.select(votes).groupBy("votes").count().toArrow()
    label_model = fit_label_model(
        to_vote_matrix(vote_patterns), vote_patterns["count"].to_numpy()
    )

    def fit(sample: pa.Table) -> tuple:
        p_good = label_model.posteriors(to_vote_matrix(sample))
        return astuple(
            fit_softmax(
                SparseRows.from_arrow(sample["features"]),
                np.column_stack([1 - p_good, p_good]),
            )
        )

    features = make_text_udf(
        lambda texts: _extract_features(split_words(texts)).to_arrow(), FEATURES_TYPE
    )(F.col("text"))
    sample_df = sample_training_data(texts_df, limit).select(
        "draw", votes, features.alias("features")
    )
    return QualityModel(label_model, SoftmaxModel(*fit_on_executor(sample_df, fit)))


def apply_labelling_functions(
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> Column:
    """Return an array column with each labelling function's vote on `text`."""
    return make_text_udf(
        partial(_compute_votes, labellers=labellers), "array<tinyint>"
    )(raw_text())


def _compute_votes(texts: pa.Array, labellers: Sequence[LabellingFunction]) -> pa.Array:
    signals = _compute_signals(split_words(texts))
    votes = np.column_stack([labeller.votes(signals) for labeller in labellers]).astype(
        np.int8
    )
    return to_list_array(votes.ravel(), np.arange(len(texts) + 1) * len(labellers))


def _compute_signals(words: Words) -> dict[str, np.ndarray]:
    """Compute per-document signals for the labelling functions: word count, mean word length and word ratios."""
    counts = words.counts
    doc_indices = words.owners
    hashes = words.hashes()
    first, second, penultimate, last = _classify_boundary_bytes(words)

    def mean_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(counts)) / np.maximum(counts, 1)

    frequencies = SparseRows.counting(
        len(counts), doc_indices, (hashes >> 32).view(np.int64)
    )
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, frequencies.rows, frequencies.values)
    starts, _ = words.windows(3)
    trigrams = SparseRows.counting(
        len(counts),
        doc_indices[starts],
        (RollingHash(hashes).of(starts, 3) >> 32).view(np.int64),
    )
    ends_with_single_punct = (penultimate <= _UPPER) & (
        (last == _STOP) | (last == _PAUSE)
    )
    is_plain = (
        (first <= _UPPER)
        & (second != _UPPER)
        & ((last == _LOWER) | ends_with_single_punct)
        & mark_run_starts(hashes)
    )
    return {
        "words": counts,
        "mean_word_bytes": mean_per_word(doc_indices, words.lengths),
        "symbol_words": mean_per_word(
            doc_indices[(first == _SYMBOL) | (last == _SYMBOL)]
        ),
        "capital_words": mean_per_word(
            doc_indices[(first == _UPPER) & (second == _UPPER) & (words.lengths > 1)]
        ),
        "number_words": mean_per_word(doc_indices[first == _DIGIT]),
        "commonest_word": max_frequencies / np.maximum(counts, 1),
        "repeated_triples": mean_per_word(trigrams.rows, trigrams.values - 1),
        "plain_words": mean_per_word(doc_indices[is_plain]),
        "function_words": mean_per_word(doc_indices[is_plain & (words.lengths <= 3)]),
        "sentence_ends": mean_per_word(
            doc_indices[ends_with_single_punct & (last == _STOP)]
        ),
    }


def _classify_boundary_bytes(words: Words) -> list[np.ndarray]:
    """Return the classes of each word's first two and last two bytes. Single-byte words use that byte for all four."""
    inner_offsets = words.lengths > 1
    last_positions = words.starts + words.lengths - 1
    return [
        _BYTE_CLASSES[words.data[positions]]
        for positions in (
            words.starts,
            words.starts + inner_offsets,
            last_positions - inner_offsets,
            last_positions,
        )
    ]


def _extract_features(words: Words) -> SparseRows:
    """Extract hashed word and shape features. A shape encodes boundary byte classes and consecutive repetition."""
    doc_indices, hashes = words.owners, words.hashes()
    shapes = (mark_run_starts(hashes) | mark_run_starts(doc_indices)).astype(np.uint16)
    for byte_classes in _classify_boundary_bytes(words):
        shapes = shapes << 3 | byte_classes
    tokens = np.concatenate([hashes, mix64(shapes.astype(np.uint64))])
    return compute_hashed_frequencies(
        len(words.counts), np.tile(doc_indices, 2), tokens
    )


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
