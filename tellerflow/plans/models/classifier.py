"""A fraud classifier trained on analyst verdicts, intended to replace the random flag."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.money import to_money
from tellerflow.functions.payments import (
    AUTHENTICATION_METHODS,
    PLATFORMS,
    TRANSACTION_TYPES,
)
from tellerflow.functions.times import timestamp_literal, utc_hour
from tellerflow.plans.reports.reviews import get_latest_verdicts
from tellerflow.session import cached
from tellerflow.sources.folders import Folder

UNKNOWN = -1
AMOUNT_STEPS_PER_DOUBLING = 4
TRAINING_PARTITIONS = 8

_VOCABULARIES = {
    "transaction_type": TRANSACTION_TYPES,
    "authentication_method": AUTHENTICATION_METHODS,
    "source_platform": PLATFORMS,
}


def _encode_features() -> list[Column]:
    """Encode each record's own raw fields as small integers, so streaming inference is stateless.

    Null, NaN and unseen values all have an encoding, so every record can be scored.
    """
    amount = to_money("amount").cast("double")
    features = [
        F.floor(F.log2(F.abs(amount) + 1) * AMOUNT_STEPS_PER_DOUBLING),
        amount < 0,
        utc_hour("timestamp"),
        F.col("is_international"),
        *(
            F.col(column).eqNullSafe(value)
            for column, values in _VOCABULARIES.items()
            for value in values
        ),
    ]
    return [
        F.coalesce(feature.cast("double"), F.lit(float(UNKNOWN)))
        for feature in features
    ]


@dataclass(frozen=True)
class FraudModel:
    """A random forest classifier using the features from ``_encode_features``."""

    forest: RandomForestClassificationModel

    @classmethod
    def train(
        cls, transactions: DataFrame, reviews: DataFrame, seed: int = 42
    ) -> FraudModel:
        """Train on reviewed transactions, using the latest verdict as the label.

        Identical examples are aggregated into one weighted row, which bounds the training set as history
        grows. Rows are ordered deterministically, so the model is independent of file layout and cluster size.
        """
        spark = transactions.sparkSession
        features = _encode_features()
        labelled_df = transactions.join(
            get_latest_verdicts(reviews), "event_id"
        ).select(
            F.array(*features).alias("codes"),
            F.col("is_fraud").cast("double").alias("label"),
        )
        # Add one placeholder example per class so training works before both classes have verdicts.
        unknown_features = F.lit([float(UNKNOWN)] * len(features))
        placeholder_df = spark.range(2, numPartitions=1).select(
            unknown_features, F.col("id").cast("double")
        )
        training_df = (
            labelled_df.union(placeholder_df)
            .groupBy("codes", "label")
            .count()
            .repartition(TRAINING_PARTITIONS, "codes")
            .sortWithinPartitions("codes", "label")
            .select(array_to_vector(F.col("codes")).alias("features"), "label", "count")
        )
        estimator = RandomForestClassifier(
            weightCol="count",
            numTrees=32,
            maxDepth=7,
            minInstancesPerNode=3,
            featureSubsetStrategy="0.4",
            seed=seed,
        )
        with cached(training_df):
            # Copying drops the training summary, which references the session and can't be serialized for tasks.
            return cls(estimator.fit(training_df).copy())

    @classmethod
    def train_before(
        cls, transactions: DataFrame, reviews: DataFrame, cutoff: str | datetime
    ) -> FraudModel:
        """Train only on transactions and reviews from before ``cutoff``."""
        cutoff_ts = timestamp_literal(cutoff)
        return cls.train(
            transactions.filter(F.col("timestamp") < cutoff_ts),
            reviews.filter(F.col("reviewed_at") < cutoff_ts),
        )

    @classmethod
    def load(cls, folder: Folder) -> FraudModel:
        return cls(RandomForestClassificationModel.load(folder.path))

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder. An existing model is never overwritten."""
        self.forest.save(folder.path)

    def score(self, records: DataFrame) -> DataFrame:
        """Add a ``fraud_score`` between 0 and 1 to a batch or streaming DataFrame."""
        predictions = self.forest.transform(
            records.withColumn(
                "features", array_to_vector(F.array(*_encode_features()))
            )
        )
        return predictions.select(
            *records.columns,
            vector_to_array(F.col("probability"))[1].alias("fraud_score"),
        )
