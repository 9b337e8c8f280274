"""Pipeline that turns raw documents into a sharded training corpus.

Each stage takes the previous stage's output and the input table directory, from which it reads labels or benchmark
items. Retained rows pass through unchanged, including any extra columns, and the final stage adds a `shard` column.
Null and empty texts are never flagged as toxic, duplicate or contaminated, and are sampled like any other document
during mixing. Identical rows are deduplicated if their text contains words. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.jobs import DOMAIN_LABEL, DOMAIN_WEIGHTS, SHARDS, read_table
from tillstream.llm.mixing import fit_mixture, train_domain_classifier
from tillstream.llm.sharding import assign_shards
from tillstream.llm.toxicity import train_toxicity_model
from tillstream.scratch import Steps, temporary_tables

# Domain weights are met by downsampling, since upsampling would reintroduce duplicates. The mixture's token budget
# is at least this fraction of the cleaned tokens, no matter how underrepresented a domain is.
MIN_MIXTURE_BUDGET = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents just enough for each predicted domain to reach its target token share."""
    classifier = train_domain_classifier(docs, DOMAIN_LABEL)
    return fit_mixture(
        docs, classifier, DOMAIN_WEIGHTS, max_rate=1, min_budget=MIN_MIXTURE_BUDGET
    ).sample(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a `shard` column with each document's shard assignment."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read.

    After each stage, its temporary tables and the previous result are deleted, so only the final corpus remains.
    """
    docs = read_table(spark, sf_dir, "documents")
    steps = Steps(spark)
    for _, stage in STAGES:
        with temporary_tables():
            docs = steps.advance(stage(spark, docs, sf_dir))
    return docs
