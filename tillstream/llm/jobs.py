"""Jobs that run each operator with its production settings on the tables at `<data_dir>/<name>.parquet`."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.decontamination import mark_contamination
from tillstream.llm.documents import in_fold, limit_arrow_batches
from tillstream.llm.exact_dedup import mark_exact_duplicates
from tillstream.llm.jaccard_join import jaccard_join
from tillstream.llm.lattice import Vocabulary
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.likelihood import score_likelihood
from tillstream.llm.mixing import fit_mixture, train_domain_classifier
from tillstream.llm.quality import train_quality_model
from tillstream.llm.sharding import assign_shards
from tillstream.llm.substring_dedup import remove_repeated_passages
from tillstream.llm.toxicity import train_toxicity_model

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
SHARDS = 64
# The domain classifier's label column, and each domain's target share of the mixture's tokens.
DOMAIN_LABEL = "lang"
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}
VOCABULARY_FILE = "piece_bpe_32k.model"
# The fold (one fifth of the documents) that each model holds out for evaluation.
TOXICITY_TEST_FOLD, LIKELIHOOD_TEST_FOLD = 0, 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` with its declared schema, and limit the session's Arrow batch size for long texts."""
    limit_arrow_batches(spark)
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark item that contaminates it, if any."""
    return mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), num_shards)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained only on heuristics, and flag the documents to keep."""
    docs = read_table(spark, data_dir, "documents")
    return (
        train_quality_model(docs)
        .score(docs)
        .selectExpr("doc_id", "quality AS score", "quality >= 0.5 AS keep")
    )


def likelihood_scores(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under the subword model and under a word-count baseline.

    The vocabulary is a SentencePiece file and defaults to `VOCABULARY_FILE` in the `TOKENIZER_DIR` directory.
    """
    if not vocabulary_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a vocabulary_path, or set TOKENIZER_DIR to the folder of {VOCABULARY_FILE}"
        )
    vocabulary = Vocabulary.from_sentencepiece(
        vocabulary_path or f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )
    scored = score_likelihood(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        ~in_fold(LIKELIHOOD_TEST_FOLD),
    )
    return scored.withColumn("trained_on", ~F.col("trained_on")).withColumnRenamed(
        "trained_on", "held_out"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that achieve `DOMAIN_WEIGHTS` without changing the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return fit_mixture(
        docs, train_domain_classifier(docs, DOMAIN_LABEL), DOMAIN_WEIGHTS
    ).rates()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(TOXICITY_TEST_FOLD)
    scored = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    ).score(docs)
    scored = scored.withColumn("held_out", is_held_out)
    return scored.selectExpr(
        "doc_id", "held_out", "toxicity AS score", "int(toxicity >= 0.5) AS predicted"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repeated passages removed from each document, with a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    # Collapse whitespace. The pattern skips single spaces, which need no replacement.
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the licenses it mentions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
