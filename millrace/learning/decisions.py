"""Stages that convert classifier outputs to class probabilities and predicted classes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import constant
from millrace.learning.metrics import MIN_PROBABILITY, argmax_class
from millrace.preparation.stages import Stage


@dataclass(frozen=True, eq=False)
class BinaryProbabilities(Stage):
    """Expands the ``probability`` of class 1 into a ``probabilities`` array for both classes."""

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "probabilities", F.array(1 - F.col("probability"), "probability")
        )


@dataclass(frozen=True, eq=False)
class OneVsRestClassifier(Stage):
    """Adds ``probabilities`` by normalizing the ``probability`` from one binary model per class."""

    models: Sequence[Stage]

    def transform(self, df: DataFrame) -> DataFrame:
        score_cols = [
            f"_chance_{class_index}" for class_index in range(len(self.models))
        ]
        for name, model in zip(score_cols, self.models):
            df = model.transform(df).withColumnRenamed("probability", name)
        scores = [F.col(name) + MIN_PROBABILITY for name in score_cols]
        probabilities = F.array(*(score / sum(scores) for score in scores)).cast(
            "array<double>"
        )
        return df.withColumn("probabilities", probabilities).drop(*score_cols)


@dataclass(frozen=True, eq=False)
class ArgmaxClassifier(Stage):
    """Adds the ``predicted_class`` and its ``probability`` to rows with ``probabilities``."""

    classes: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        class_names = constant(list(self.classes), "array<string>")
        return df.withColumns(
            {
                "predicted_class": F.get(class_names, argmax_class("probabilities")),
                "probability": F.array_max("probabilities"),
            }
        )
