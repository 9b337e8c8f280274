"""Toxicity classifier with counterfactual logit pairing, based on Garg et al. (2019).

Toxic text often mentions identity groups, so a standard classifier learns to flag the identity terms themselves. To
reduce this bias, each labelled sentence containing one is paired with counterfactuals that substitute other terms
from the same category, and training penalises any difference between their logits.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import factorize, split_batches, make_text_udf
from tillstream.llm.documents import valid_text
from tillstream.llm.linear import (
    FEATURES_TYPE,
    Evaluation,
    SampleLimit,
    SparseRows,
    fit_on_executor,
    minimise,
    sigmoid,
    sample_training_data,
)
from tillstream.llm.words import hash_ranges, split_terms
from tillstream.scratch import truncate_lineage

# Neutral, lowercase identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
)
SAMPLE_LIMIT = SampleLimit(rows=20_000, text_bytes=64 * 2**20)

_SWAPS_PER_SENTENCE = 3
# Word prefixes of these byte lengths serve as stem features, so the model generalises to other forms of a word.
_STEM_BYTES = (4, 6)
_MAX_FEATURES = 20_000
# Critical value of the one-sided G-test (p = 0.001) that a feature is more common in toxic texts.
_MIN_G_STATISTIC = 9.55
_SPARSITY, _RIDGE = 0.1, 0.02
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on word and stem features, identified by the sorted hashes in `keys`.

    Weights are non-negative, so padding toxic text with benign text cannot lower its score.
    """

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `toxicity` column with the probability that the full text would be labelled toxic.

        Null or empty text gets the model's lowest score. Only `text` is read, so identical texts get the same score
        and nulls in other columns pass through. An existing `toxicity` column is overwritten, and empty input returns
        no rows.
        """
        return docs.withColumn("toxicity", self._toxicity())

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose toxicity score is below `threshold`, unchanged."""
        return docs.where(self._toxicity() < threshold)

    def _toxicity(self) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _extract_features(texts, self.keys).times(self.weights) + self.bias
                )
            )

        return make_text_udf(score_batch, "double")(valid_text())


def train_toxicity_model(
    docs: DataFrame,
    labels_df: DataFrame,
    pairing_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    limit: SampleLimit = SAMPLE_LIMIT,
) -> ToxicityModel:
    """Train on a sample, bounded by `limit`, of `docs` joined on `doc_id` to the 0/1 `toxic` labels in `labels_df`.

    `pairing_weight` scales the squared logit difference between a sentence and its counterfactuals, relative to one
    example's log loss; 0 disables pairing. Labels with nulls or an unmatched ID are ignored, null text is treated as
    empty, and duplicate examples count once. A model trained on no examples scores every text 0.1.
    """
    labels_df = labels_df.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels_df = (
        labels_df.distinct().orderBy(F.xxhash64("doc_id", "toxic")).limit(limit.rows)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = truncate_lineage(
        sample_training_data(
            truncate_lineage(labelled_df.select(valid_text().alias("text"), "toxic")),
            limit,
        )
    )

    keys = _select_feature_keys(sample_df)
    features_udf = make_text_udf(
        lambda texts: _extract_features(texts, keys).to_arrow(), FEATURES_TYPE
    )
    examples_df = sample_df.select(
        "draw", "toxic", features_udf("text").alias("features")
    )
    generate_pairs = partial(
        _generate_counterfactuals, groups=identity_terms, keys=keys
    )
    pairs_df = (
        sample_df.select("text")
        .mapInArrow(generate_pairs, f"a {FEATURES_TYPE}, b {FEATURES_TYPE}")
        .where("a != b")
    )
    fit = partial(
        _fit,
        pairs=pairs_df.groupBy("a", "b").count().toArrow(),
        width=len(keys),
        pairing_weight=pairing_weight,
    )
    bias, weights = fit_on_executor(examples_df, fit)
    return ToxicityModel(keys[weights > 0], weights[weights > 0], bias)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every word and stem."""
    terms = split_terms(texts)
    doc_indices = [terms.owners]
    hashes = [terms.hashes()]
    for stem_length in _STEM_BYTES:
        term_indices = np.flatnonzero(terms.lengths >= stem_length)
        doc_indices.append(doc_indices[0][term_indices])
        hashes.append(
            ~hash_ranges(
                terms.data,
                terms.starts[term_indices],
                np.full(len(term_indices), stem_length),
            )
        )
    return np.concatenate(doc_indices), np.concatenate(hashes)


def _extract_features(texts: pa.Array, keys: np.ndarray) -> SparseRows:
    """Compute the log-scaled term frequency, `log2(1 + count)`, for each text and feature key."""
    doc_indices, hashes = _tokens(texts)
    prefix_filter = np.zeros(2**_FILTER_BITS, bool)
    prefix_filter[keys >> (64 - _FILTER_BITS)] = True
    match_indices = np.flatnonzero(
        prefix_filter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
    )
    match_indices = match_indices[np.isin(hashes[match_indices], keys)]
    counts = SparseRows.counting(
        len(texts), doc_indices[match_indices], keys.searchsorted(hashes[match_indices])
    )
    return replace(counts, values=np.log2(1 + counts.values))


def _select_feature_keys(sample_df: DataFrame) -> np.ndarray:
    """Return the sorted hashes of words and stems that a G-test finds significantly more common in toxic texts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2 * 2**20):
            doc_indices, hashes = _tokens(batch["text"])
            unique_indices, codes = factorize(hashes)
            term_counts = SparseRows.counting(len(batch), doc_indices, codes)
            toxic_counts = np.bincount(
                term_counts.columns, batch["toxic"].to_numpy()[term_counts.rows]
            ).astype(np.int64)
            yield pa.record_batch(
                [
                    hashes[unique_indices].view(np.int64),
                    np.bincount(term_counts.columns),
                    toxic_counts,
                ],
                ["key", "n", "k"],
            )

    def log_likelihood(n_toxic: Column, n_docs: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / n_docs)).otherwise(0.0)
            for count in (n_toxic, n_docs - n_toxic)
        )

    n_docs, n_toxic = map(
        F.lit, sample_df.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    )
    counts = sample_df.mapInArrow(
        count_doc_frequencies, "key long, n long, k long"
    ).groupBy("key")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    n = F.col("n")
    k = F.col("k")
    g_statistic = 2 * (
        log_likelihood(k, n)
        + log_likelihood(n_toxic - k, n_docs - n)
        - log_likelihood(n_toxic, n_docs)
    )
    significant_df = counts.where(
        (k * n_docs > n * n_toxic) & (g_statistic >= _MIN_G_STATISTIC)
    )
    keys = (
        significant_df.orderBy(g_statistic.desc(), "key")
        .limit(_MAX_FEATURES)
        .toArrow()["key"]
    )
    return np.sort(keys.to_numpy().view(np.uint64))


def _generate_counterfactuals(
    batches: Iterator[pa.RecordBatch], groups: Sequence[Sequence[str]], keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield feature pairs for sentences with identity terms: `a` for the original and `b` for a counterfactual."""
    substitutes = {
        term: [*group[:i], *group[i + 1 :]] or [term]
        for group in groups
        for i, term in enumerate(group)
    }
    if not substitutes:
        return
    identity_pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, substitutes))})\b")

    def swap_terms(sentence: str, variant: int) -> str:
        choice = zlib.crc32(sentence.encode()) + variant
        return identity_pattern.sub(
            lambda match: substitutes[match[0]][choice % len(substitutes[match[0]])],
            sentence,
        )

    for batch in split_batches(batches):
        texts = pc.utf8_lower(batch["text"])
        texts = texts.filter(
            pc.match_substring_regex(texts, "|".join(map(re.escape, substitutes)))
        )
        sentences = filter(
            identity_pattern.search,
            pc.split_pattern_regex(texts, r"[.!?\n]+").flatten().to_pylist(),
        )
        if pairs := [
            (text, swap_terms(text, variant))
            for text in sentences
            for variant in range(_SWAPS_PER_SENTENCE)
        ]:
            yield pa.record_batch(
                [
                    _extract_features(pa.array(side), keys).to_arrow()
                    for side in zip(*pairs)
                ],
                ["a", "b"],
            )


def _fit(
    examples: pa.Table, pairs: pa.Table, width: int, pairing_weight: float
) -> tuple[float, np.ndarray]:
    """Return the bias and weights that minimise log loss plus the logit pairing and elastic-net penalties."""
    features, labels = (
        SparseRows.from_arrow(examples["features"]),
        examples["toxic"].to_numpy(),
    )
    originals = SparseRows.from_arrow(pairs["a"])
    counterfactuals = SparseRows.from_arrow(pairs["b"])
    penalty_weights = pairing_weight * pairs["count"].to_numpy() / _SWAPS_PER_SENTENCE
    # Add an empty pseudo-example with a soft label of 0.1 to keep the bias finite when a class is missing.
    features, labels = replace(features, height=features.height + 1), np.append(
        labels, 0.1
    )

    def objective(params: np.ndarray) -> Evaluation:
        def gradient() -> np.ndarray:
            errors = sigmoid(logits) - labels
            pair_grads = 2 * penalty_weights * logit_diffs
            weight_grads = (
                features.transposed_times(errors, width) + _SPARSITY + _RIDGE * weights
            )
            weight_grads += counterfactuals.transposed_times(
                pair_grads, width
            ) - originals.transposed_times(pair_grads, width)
            return np.append(errors.sum(), weight_grads)

        weights = params[1:]
        logits = features.times(weights) + params[0]
        logit_diffs = counterfactuals.times(weights) - originals.times(weights)
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + (
            penalty_weights * logit_diffs**2
        ).sum()
        return loss + (weights * (_SPARSITY + _RIDGE / 2 * weights)).sum(), gradient

    curvature = np.bincount(
        features.columns, features.values**2, width
    ) + 8 * originals.transposed_times(penalty_weights, width)
    lower_bounds = np.append(-np.inf, np.zeros(width))
    params = minimise(
        objective,
        np.zeros(width + 1),
        np.append(len(labels), curvature) + 1,
        300,
        lower_bounds,
    )
    return float(params[0]), params[1:]
