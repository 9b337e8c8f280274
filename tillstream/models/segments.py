"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, to_period_index
from tillstream.operators.enrich import filter_valid_transactions
from tillstream.scratch import cached, truncate_lineage

RFM_FEATURES = ["frequency", "spend", "recency"]
# k-means can converge to a poor local optimum, so retry with a new seed until no cluster is empty and at most
# this fraction of the variance is unexplained.
MAX_UNEXPLAINED_VARIANCE = 0.45
MAX_INIT_ATTEMPTS = 5


def build_rfm_features(payments: DataFrame) -> DataFrame:
    """Compute each paying customer's log-scaled payment count, mean amount and days since their last payment.

    Recency is measured from the latest valid payment across all customers.
    """
    customer_stats = truncate_lineage(
        filter_valid_transactions(payments, "customer_id", "transaction_time")
        .groupBy("customer_id")
        .agg(
            F.expr("ln(count(*)) AS frequency"),
            F.expr("log1p(double(sum(amount)) / count(*)) AS spend"),
            to_period_index(F.max("transaction_time"), DAY).alias("last_day"),
        )
    )
    latest_day = customer_stats.agg(F.max("last_day")).first()[0]
    return customer_stats.withColumn(
        "recency", F.log1p(F.lit(latest_day) - F.col("last_day"))
    ).drop("last_day")


def train_segments(features: DataFrame, num_segments: int, path: str) -> None:
    """Fit the scaler and k-means model and save both to the new directory `path`. Requires at least one customer."""
    assembler = VectorAssembler(inputCols=RFM_FEATURES, outputCol="traits")
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    preprocessor = Pipeline(stages=[assembler, scaler]).fit(features)
    with cached(preprocessor.transform(features).select("features")) as scaled:
        acceptable_cost = MAX_UNEXPLAINED_VARIANCE * len(RFM_FEATURES) * scaled.count()
        models = {}
        for seed in range(MAX_INIT_ATTEMPTS):
            model = KMeans(
                k=num_segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
            ).fit(scaled)
            num_empty_clusters = num_segments - sum(
                size > 0 for size in model.summary.clusterSizes
            )
            models[num_empty_clusters, model.summary.trainingCost] = model
            if min(models) <= (0, acceptable_cost):
                break
    PipelineModel([*preprocessor.stages, models[min(models)]]).save(path)


def assign_segments(features: DataFrame, path: str) -> DataFrame:
    """Add the `segment` with the nearest centroid, including for customers not seen in training."""
    return (
        PipelineModel.load(path)
        .transform(features)
        .select(*features.columns, "segment")
    )
