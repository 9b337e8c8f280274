"""Logistic regression on payment features and target-encoded entity ids, such as customer and merchant."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import WEEK, to_period_index
from tillstream.scratch import cached

FOLDS = 5
# Smoothing: an entity stays near the base rate until it has about this many observed or expected positives.
PRIOR_WEIGHT = 2
NUM_HASH_FEATURES = 4096

_ENTITY_LIFTS_SCHEMA = "party STRING, id BIGINT, lifts ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Classifier:
    """Binary classifier trained on rows with a `label` (0 or 1) and a `transaction_time`.

    `categories` are string columns; they are hashed, so unseen values need no handling. `numbers` must not be null.
    `parties` are entity id columns, each target-encoded as the log lift of its positive rate over the base rate.
    """

    categories: Sequence[str]
    numbers: Sequence[str]
    parties: Sequence[str]

    def train(self, train_df: DataFrame, path: str) -> None:
        """Fit on `train_df` and save the model and its target encodings to the new directory `path`."""
        # Assign folds by whole week so that neither a row's label nor those of its burst leak into its encoding.
        with cached(
            train_df.withColumn(
                "fold", F.pmod(to_period_index("transaction_time", WEEK), F.lit(FOLDS))
            )
        ) as df:
            base_rate = df.selectExpr(
                "(count_if(label = 1) + 1) / (count(*) + 2)"
            ).first()[0]
            self._records(df, base_rate).write.parquet(f"{path}/records")
            features = self._with_records(df, path).select(
                "label", *self.categories, *self._numeric_inputs()
            )
            # One neutral example per label keeps the fit well defined when real examples are few or all alike.
            neutral_examples = df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
                "id",
                *("string(NULL)" for _ in self.categories),
                *("0D" for _ in self._numeric_inputs()),
            )
            with cached(features.union(neutral_examples)) as examples:
                self._estimator().fit(examples).save(f"{path}/model")

    def score(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Add the probability of label 1 as `output_col`, using the model saved at `path`."""
        features = self._with_records(df.withColumn("fold", F.lit(FOLDS)), path)
        scored = PipelineModel.load(f"{path}/model").transform(features)
        return scored.select(
            *df.columns, vector_to_array(F.col("chances"))[1].alias(output_col)
        )

    def _numeric_inputs(self) -> list[str]:
        return [*self.numbers, *(f"{entity}_record" for entity in self.parties)]

    def _records(self, df: DataFrame, base_rate: float) -> DataFrame:
        """Compute each entity's smoothed log(observed / expected positives) per held-out fold, then on all folds."""
        stack_args = ", ".join(f"'{entity}', {entity}" for entity in self.parties)
        unpivoted = df.selectExpr(
            f"stack({len(self.parties)}, {stack_args}) AS (party, id)", "fold", "label"
        )
        lifts = (
            f"ln((count_if(fold != {fold} AND label = 1) + {PRIOR_WEIGHT})"
            f" / (count_if(fold != {fold}) * double({base_rate}) + {PRIOR_WEIGHT}))"
            for fold in range(FOLDS + 1)
        )
        return (
            unpivoted.where("id IS NOT NULL")
            .groupBy("party", "id")
            .agg(F.expr(f"array({', '.join(lifts)}) AS lifts"))
        )

    def _with_records(self, df: DataFrame, path: str) -> DataFrame:
        lifts = df.sparkSession.read.schema(_ENTITY_LIFTS_SCHEMA).parquet(
            f"{path}/records"
        )
        for entity in self.parties:
            joined = df.join(
                lifts.where(f"party = '{entity}'").selectExpr(
                    f"id AS {entity}", "lifts"
                ),
                entity,
                "left",
            )
            df = joined.selectExpr(
                *df.columns, f"coalesce(lifts[int(fold)], 0) AS {entity}_record"
            )
        return df

    def _estimator(self) -> Pipeline:
        input_cols = [*self.categories, *self._numeric_inputs()]
        hasher = FeatureHasher(
            inputCols=input_cols, outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        regression = LogisticRegression(
            probabilityCol="chances", regParam=0.01, maxIter=50, tol=1e-4
        )
        return Pipeline(stages=[hasher, regression])
