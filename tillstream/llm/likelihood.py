"""Score documents by their marginal probability under a unigram subword model.

No piece spans two words, so a document's lattice is a chain of word lattices and its log probability is the sum over
its words. The forward algorithm therefore runs once per distinct word in the corpus. The most frequent words are then
looked up in a broadcast table. Only the rare words, none of which can be a hot key, go through a join.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    to_list_array,
    lookup_indices,
    split_batches,
    make_text_udf,
)
from tillstream.llm.documents import raw_text, materialize_with_row_ids
from tillstream.llm.lattice import Lattice, Vocabulary
from tillstream.scratch import truncate_lineage

# End-of-text marker, used as both a token and a piece. No word can contain it.
END = "\n"
# The broadcast table has `max_common_words` slots of this size, 36 MB in total by default.
_SLOT_BYTES = 32
_COUNT_BATCH_BYTES = 16 * 2**20
_LATTICE_BATCH_BYTES = 2**18
_MEASURES = ("known", "base_score", "score", "vocabulary_score")


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    training_filter: Column | None = None,
    passes: int = 3,
    prior_count: float = 10_000,
    max_common_words: int = 2**19,
) -> DataFrame:
    """Compute the log10 probability of each text, marginalised over all segmentations into vocabulary pieces.

    Each text is tokenised into ASCII-lowercased words plus one end token. The set of pieces is fixed. Their weights
    are initialised from the vocabulary's scores, which act as a prior of `prior_count` observations, and are fitted to
    the rows matching `training_filter` (all rows by default) in `passes` iterations of expectation-maximisation.

    Returns one row per input row: `doc_id`, `trained_on`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (corpus total), `base_score` (under a word unigram model with add-0.5 smoothing), `score`,
    and `vocabulary_score` (under the vocabulary's original weights). `max_common_words` does not affect the result.

    Null text is treated as empty, so only its end token is scored. Texts and words are never truncated. Duplicate
    rows are counted separately. `doc_id` is passed through and may be null; a null `training_filter` value is treated
    as false. Other columns are ignored, and empty input returns no rows.
    """
    if prior_count <= 0:
        raise ValueError(
            "the vocabulary's scores need a positive weight, or unused pieces would be impossible"
        )
    trained_on = (
        F.lit(True) if training_filter is None else training_filter.eqNullSafe(True)
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        trained_on.alias("trained_on"),
        raw_text().alias("text"),
    )
    counts = truncate_lineage(_count_tokens(texts))
    n_total, n_distinct, is_common = _summarise_token_counts(counts, max_common_words)

    adapted = vocabulary
    for _ in range(passes):
        piece_counts = _compute_expected_counts(counts, adapted) + prior_count * np.exp(
            vocabulary.log_probabilities
        )
        adapted = replace(
            vocabulary, log_probabilities=np.log(piece_counts / piece_counts.sum())
        )
    token_scores = truncate_lineage(
        _score_tokens(counts, vocabulary, adapted, n_total + 0.5 * (n_distinct + 1))
    )

    common = token_scores.where(is_common).select("token", *_MEASURES)
    common = docs.sparkSession.sparkContext.broadcast(common.toArrow().combine_chunks())
    schema = "doc_id long, trained_on boolean, n_tokens long, rare array<string>"
    schema += "".join(f", {name} double" for name in _MEASURES)
    partial_sums = materialize_with_row_ids(
        texts.mapInArrow(partial(_sum_common_tokens, common=common), schema)
    )
    rare = partial_sums.select("row", F.explode("rare").alias("token")).join(
        token_scores.where(~is_common), "token"
    )
    rare = rare.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _MEASURES)
    )
    doc_scores = partial_sums.join(rare, "row", "left")
    doc_scores = doc_scores.withColumns(
        {name: F.expr(f"{name} + coalesce(rare_{name}, 0)") for name in _MEASURES}
    )
    return doc_scores.selectExpr(
        "doc_id",
        "trained_on",
        "n_tokens",
        "bigint(known) AS n_known",
        f"{n_total}L AS train_tokens",
        *_MEASURES[1:],
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenise `texts` into (row indices, tokens). All words come first, followed by one end token per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    row_indices = np.concatenate(
        [pc.list_parent_indices(word_lists).filter(non_empty), np.arange(len(texts))]
    )
    return (
        row_indices,
        pa.concat_arrays(
            [words.filter(non_empty), pa.array([END] * len(texts), words.type)]
        ).dictionary_encode(),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each `token` across all texts (`occurrences`) and across training texts (`count`, which may be 0)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            row_indices, tokens = _tokens(batch["text"])
            occurrences = np.bincount(tokens.indices)
            counts = np.bincount(
                tokens.indices.filter(batch["trained_on"].take(row_indices)),
                minlength=len(occurrences),
            )
            yield pa.record_batch(
                {
                    "token": tokens.dictionary,
                    "occurrences": occurrences,
                    "count": counts,
                }
            )

    partial_counts = texts.select("trained_on", "text").mapInArrow(
        count_partition, "token string, occurrences long, count long"
    )
    return partial_counts.groupBy("token").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("count").alias("count")
    )


def _summarise_token_counts(
    counts: DataFrame, max_common_words: int
) -> tuple[int, int, Column]:
    """Return the total and distinct training token counts, and a predicate selecting the tokens to broadcast.

    The selected tokens fit in `max_common_words` slots. Tokens are ranked by corpus-wide occurrences per slot, so a
    frequent token stays out of the join even if it is long or was never seen in training.
    """
    slots = F.ceil(F.octet_length("token") / _SLOT_BYTES)
    occurrences_per_slot = F.floor(F.col("occurrences") / slots)
    buckets = counts.groupBy(F.length(F.bin(occurrences_per_slot)))
    buckets = buckets.agg(F.sum("count"), F.count_if(F.col("count") > 0), F.sum(slots))
    n_total = 0
    n_distinct = 0
    n_slots = 0
    threshold = 2**62
    for bit_length, bucket_total, bucket_distinct, bucket_slots in sorted(
        buckets.collect(), reverse=True
    ):
        n_total = n_total + bucket_total
        n_distinct = n_distinct + bucket_distinct
        n_slots = n_slots + bucket_slots
        if n_slots <= max_common_words:
            threshold = 2 ** (bit_length - 1)
    return n_total, n_distinct, occurrences_per_slot >= threshold


def _add_word_boundary() -> Column:
    return F.when(F.col("token") == END, END).otherwise(F.concat(F.lit(" "), "token"))


def _compute_expected_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute the expected count of each piece over all training tokens (the E-step)."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(vocabulary.pieces))
        for batch in split_batches(batches, _LATTICE_BATCH_BYTES):
            lattice = Lattice(batch["text"], vocabulary)
            piece_counts += lattice.expected_uses(
                vocabulary.log_probabilities, batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    train_tokens = counts.where("count > 0").select(
        _add_word_boundary().alias("text"), "count"
    )
    sums = (
        train_tokens.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(vocabulary.pieces))


def _score_tokens(
    counts: DataFrame,
    vocabulary: Vocabulary,
    adapted: Vocabulary,
    smoothed_total: float,
) -> DataFrame:
    """Return each token with its `occurrences` and its per-occurrence contribution to each of `_MEASURES`."""
    weights_by_column = {
        "score": adapted.log_probabilities,
        "vocabulary_score": vocabulary.log_probabilities,
    }

    def compute_log_marginals(tokens: pa.Array) -> pa.Array:
        lattice = Lattice(tokens, vocabulary)
        scores = [
            lattice.log_marginals(weights) / math.log(10)
            for weights in weights_by_column.values()
        ]
        return pa.StructArray.from_arrays(scores, list(weights_by_column))

    scores = make_text_udf(
        compute_log_marginals, "struct<score: double, vocabulary_score: double>"
    )(_add_word_boundary())
    return counts.withColumn("scores", scores).select(
        "token",
        "occurrences",
        (F.col("count") > 0).cast("double").alias("known"),
        F.log10((F.col("count") + 0.5) / smoothed_total).alias("base_score"),
        "scores.*",
    )


def _sum_common_tokens(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum `_MEASURES` over each document's common tokens, and list its remaining tokens in `rare`."""
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        row_indices, tokens = _tokens(batch["text"])
        positions = lookup_indices(
            tokens.dictionary, common.value["token"].combine_chunks()
        )[tokens.indices.to_numpy()]
        rare_indices = np.flatnonzero(positions < 0)
        rare_indices = rare_indices[row_indices[rare_indices].argsort(kind="stable")]
        offsets = row_indices[rare_indices].searchsorted(np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "trained_on": batch["trained_on"],
                "n_tokens": np.bincount(row_indices),
                "rare": to_list_array(
                    tokens.take(rare_indices).dictionary_decode(), offsets
                ),
                # Rare tokens have lookup position -1, which selects the appended zero.
                **{
                    name: np.bincount(
                        row_indices, np.append(common.value[name], 0.0)[positions]
                    )
                    for name in _MEASURES
                },
            }
        )
