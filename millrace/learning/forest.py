"""Spark ML's random forest wrapped as a stage that handles missing feature values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import column, constant, to_double_array
from millrace.functions.numbers import is_finite
from millrace.learning.examples import cached_examples
from millrace.preparation.numeric import FillMissing
from millrace.preparation.stages import Stage
from millrace.sources.tables import create_local_df

BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _assemble_imputed_vector(means: Mapping[str, float]) -> Column:
    imputed = F.zip_with(
        to_double_array(means),
        constant(list(means.values()), "array<double>"),
        lambda value, mean: F.when(is_finite(value), value).otherwise(mean),
    )
    return array_to_vector(imputed).alias("features")


@dataclass(frozen=True, eq=False)
class RandomForest(Stage):
    """Adds the ``probability`` of label 1, imputing missing features with their training means."""

    means: Mapping[str, float]
    model: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        inputs: Sequence[str],
        label: str,
        num_trees: int,
        seed: int,
        max_depth: int,
    ) -> "RandomForest":
        """Fit on rows with a 0/1 label. With no training rows, the model always predicts 0.5."""
        means = FillMissing.with_means(train_df, inputs).values
        row_count = train_df.count()
        if not row_count:
            return cls(means, None)
        estimator = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, maxBins=64, seed=seed
        )
        target = column(label).cast("double").alias("label", metadata=BINARY_LABEL)
        with cached_examples(
            train_df.select(_assemble_imputed_vector(means), target), row_count
        ) as cached_df:
            return cls(means, estimator.fit(cached_df))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return normalized impurity-based feature importances, ranked from 1."""
        scores = (
            self.model.featureImportances.toArray()
            if self.model
            else [0.0] * len(self.means)
        )
        ranked = sorted(
            zip(self.means, map(float, scores)), key=lambda item: (-item[1], item[0])
        )
        rows = [
            (name, score, rank) for rank, (name, score) in enumerate(ranked, start=1)
        ]
        return create_local_df(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            return df.withColumn("probability", F.lit(0.5))
        scored_df = self.model.transform(
            df.select("*", _assemble_imputed_vector(self.means))
        )
        probability = vector_to_array(F.col("probability"))[1]
        return scored_df.select(
            *map(column, df.columns), probability.alias("probability")
        )
