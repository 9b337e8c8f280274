"""Resample a corpus to target domain weights using predicted domain probabilities.

A classifier assigns each document `i` a posterior `p[i]` over the domains. Sampling it at rate `r[i]` gives expected
token totals of `sum(r[i] * tokens[i] * p[i])`. Projected gradient descent fits the per-document rates to minimise the
squared error against the target totals. Each step needs one aggregation and produces a small vector shared by all
documents, so rates can be recomputed from the step history and never have to be stored or collected.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_list_array, lookup_indices, make_text_udf
from tillstream.llm.documents import text_key, get_unused_column_name, valid_text
from tillstream.llm.linear import (
    FEATURES_TYPE,
    SampleLimit,
    SoftmaxModel,
    SparseRows,
    fit_on_executor,
    fit_softmax,
    compute_hashed_frequencies,
    sample_training_data,
)
from tillstream.llm.words import Words, split_words
from tillstream.scratch import truncate_lineage

# Each domain adds 1 MB of weights to the model sent to the executors.
MAX_DOMAINS = 64
UNKNOWN_DOMAIN = "unknown"


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    model: SoftmaxModel

    def membership(self) -> Column:
        """Classify `text`, returning a struct of `n_tokens` (word count) and `posterior` (in `domains` order)."""

        def classify(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            posteriors = self.model.probabilities(_extract_features(words))
            posteriors = to_list_array(
                posteriors.ravel(), np.arange(len(texts) + 1) * len(self.domains)
            )
            return pa.StructArray.from_arrays(
                [words.counts, posteriors], ["n_tokens", "posterior"]
            )

        return make_text_udf(
            classify, "struct<n_tokens: long, posterior: array<double>>"
        )(valid_text())


def train_domain_classifier(
    labelled_df: DataFrame, label_col: str, limit: SampleLimit = SampleLimit()
) -> DomainClassifier:
    """Train a classifier to predict `label_col` from `text` on a sample bounded by `limit`.

    The domains are the distinct labels in the sample. Rows with a null label are ignored, and duplicate rows count
    once. Empty input produces a single unknown domain.
    """

    def fit(sample: pa.Table) -> tuple:
        domains = tuple(sorted(sample["domain"].unique().to_pylist())) or (
            UNKNOWN_DOMAIN,
        )
        if len(domains) > MAX_DOMAINS:
            raise ValueError(f"{label_col} has more than {MAX_DOMAINS} values")
        targets = np.eye(len(domains))[
            lookup_indices(sample["domain"].combine_chunks(), pa.array(domains))
        ]
        return domains, *astuple(
            fit_softmax(SparseRows.from_arrow(sample["features"]), targets, steps=20)
        )

    training_df = labelled_df.select(
        valid_text().alias("text"), F.col(label_col).cast("string").alias("domain")
    ).dropna()
    features = make_text_udf(
        lambda texts: _extract_features(split_words(texts)).to_arrow(), FEATURES_TYPE
    )(F.col("text"))
    sample_df = sample_training_data(training_df, limit).select(
        "draw", "domain", features.alias("features")
    )
    domains, weights, biases = fit_on_executor(sample_df, fit)
    return DomainClassifier(domains, SoftmaxModel(weights, biases))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. `targets` and `expected` hold the target and expected token counts per domain."""

    classifier: DomainClassifier
    members: DataFrame
    targets: np.ndarray
    expected: np.ndarray
    first_rate: float
    max_rate: float
    steps: tuple[list[float], ...] = ()

    def rate(self, posterior: Column) -> Column:
        """Compute a document's sampling rate by replaying the gradient steps, clipping to [0, `max_rate`] each time."""

        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = F.aggregate(
                F.zip_with(posterior, step, lambda p, s: p * s),
                rate,
                lambda acc, x: acc + x,
            )
            return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(self.max_rate))

        steps = F.from_json(F.lit(str(list(self.steps))), "array<array<double>>")
        return F.aggregate(steps, F.lit(self.first_rate), apply_step)

    def rates(self, seed: int = 0) -> DataFrame:
        """Return `doc_id`, `n_tokens`, predicted `domain`, `posterior`, `rate` and sampled `copies` per fitted row."""
        domains = F.lit(list(self.classifier.domains))
        posterior = F.col("posterior")
        rates_df = self.members.withColumn("rate", self.rate(posterior))
        return rates_df.select(
            "doc_id",
            "n_tokens",
            F.element_at(
                domains, F.array_position(posterior, F.array_max(posterior)).cast("int")
            ).alias("domain"),
            "posterior",
            "rate",
            _sample_copy_count(F.col("rate"), F.col("text_key"), seed).alias("copies"),
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Emit each row of `docs` unchanged, `copies` times as reported by `rates`. Requires no shuffle."""
        posterior_col = get_unused_column_name(docs, "posterior")
        copy_col = get_unused_column_name(docs, "copy")
        classified_df = docs.withColumn(
            posterior_col, self.classifier.membership()["posterior"]
        )
        copies = _sample_copy_count(self.rate(F.col(posterior_col)), text_key(), seed)
        return classified_df.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), copies))
        ).drop(posterior_col, copy_col)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    min_budget: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 50,
) -> Mixture:
    """Fit per-row sampling rates in [0, `max_rate`] so the mixture has `budget` times the corpus's token count.

    Domains missing from `weights` keep their share; the others split the remainder in proportion to their weights.
    Domains unknown to the classifier are ignored. Gradient descent starts from uniform rates and stops when no domain
    total changes by more than `tolerance` times the mixture size. Infeasible targets are approximated as closely as
    the rate bounds allow. If `min_budget` is set, the budget is first reduced, to no less than `min_budget`, until
    the scarcest domain can meet its target.

    Null text is treated as empty: it has no tokens, and its rate is based on the classifier's prior. Text is never
    truncated. Duplicate rows are each counted and get the same number of copies; `doc_id` only seeds the sampling and
    may be null. Other columns are ignored, and empty input produces an empty mixture.
    """
    min_budget = budget if min_budget is None else min_budget
    if (
        not 0 < min_budget <= budget
        or max_rate <= 0
        or any(weight < 0 for weight in weights.values())
    ):
        raise ValueError(
            "budgets and the largest rate must be positive, the budgets in order, and no weight negative"
        )
    members_df = docs.select(
        "doc_id", text_key().alias("text_key"), classifier.membership().alias("member")
    )
    members_df = truncate_lineage(members_df.select("doc_id", "text_key", "member.*"))
    gram = _compute_gram_matrix(members_df, len(classifier.domains))
    available_tokens = gram.sum(axis=1)
    unscaled_targets = _compute_target_tokens(
        classifier.domains, available_tokens, weights
    )
    budget = np.clip(
        max_rate / _compute_rate_upper_bound(gram, unscaled_targets), min_budget, budget
    )
    targets = budget * unscaled_targets
    initial_rate = float(min(budget, max_rate))
    mixture = Mixture(
        classifier,
        members_df,
        targets,
        initial_rate * available_tokens,
        initial_rate,
        float(max_rate),
    )

    # Weighting the squared errors by the inverse Gram matrix makes a step size of 1 stable and nearly exact.
    error_weights = np.linalg.inv(gram + np.diag(0.01 * available_tokens + 1e-9))
    for _ in range(max_steps):
        mixture = replace(
            mixture,
            steps=(
                *mixture.steps,
                (error_weights @ (targets - mixture.expected)).tolist(),
            ),
        )
        weighted_df = members_df.select(
            "posterior",
            (F.col("n_tokens") * mixture.rate(F.col("posterior"))).alias("tokens"),
        )
        previous_expected = mixture.expected
        mixture = replace(
            mixture,
            expected=np.array(
                weighted_df.agg(*_sum_domain_tokens(len(targets))).first()
            ),
        )
        if (
            np.abs(mixture.expected - previous_expected).max()
            <= tolerance * targets.sum()
        ):
            break
    return mixture


def _extract_features(words: Words) -> SparseRows:
    return compute_hashed_frequencies(len(words.counts), words.owners, words.hashes())


def _sum_domain_tokens(n_domains: int) -> list[Column]:
    return [
        F.expr(f"coalesce(sum(tokens * posterior[{domain}]), 0D)")
        for domain in range(n_domains)
    ]


def _compute_gram_matrix(members_df: DataFrame, n_domains: int) -> np.ndarray:
    """Compute `sum(tokens * outer(posterior, posterior))`, whose row sums are the available tokens per domain."""
    exploded_df = members_df.select(
        "*", F.posexplode("posterior").alias("domain", "share")
    )
    totals_df = (
        exploded_df.withColumn("tokens", F.expr("n_tokens * share"))
        .groupBy("domain")
        .agg(*_sum_domain_tokens(n_domains))
    )
    gram = np.zeros((n_domains, n_domains))
    for domain, *totals in totals_df.collect():
        gram[domain] = totals
    return gram


def _compute_target_tokens(
    domains: tuple[str, ...], available_tokens: np.ndarray, weights: Mapping[str, float]
) -> np.ndarray:
    has_weight = np.isin(domains, list(weights))
    domain_weights = np.array([weights.get(domain, 0.0) for domain in domains])
    return np.where(
        has_weight,
        domain_weights
        / (domain_weights.sum() or 1)
        * available_tokens[has_weight].sum(),
        available_tokens,
    )


def _compute_rate_upper_bound(gram: np.ndarray, target_tokens: np.ndarray) -> float:
    """Return an upper bound on the per-document sampling rate needed to reach `target_tokens`.

    If each document's rate is the posterior-weighted mean of per-domain rates, the token totals are `gram @ rates`.
    """
    return 1 + np.linalg.lstsq(gram, target_tokens - gram.sum(axis=1), rcond=None)[
        0
    ].max(initial=0)


def _sample_copy_count(rate: Column, key: Column, seed: int) -> Column:
    """Stochastically round `rate` to a copy count, using a seeded hash so results are reproducible across runs."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), key, F.lit(seed)), 32) / 2**32
    )
    return F.floor(rate + uniform).cast("int")
