"""Spark ML tree ensembles wrapped as stages that handle missing feature values.

Every split is chosen from histograms that Spark aggregates over all training rows. Large datasets
use the same boosting algorithm in ``summed_trees``, which caches them far more compactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column
from millrace.functions.numbers import clip, finite_sql
from millrace.learning.boosting.binning import BINS
from millrace.learning.examples import cached_examples, get_task_count
from millrace.learning.summed_trees import (
    MAX_DEPTH,
    AdditiveTreeEnsemble,
    fit_additive_trees,
)
from millrace.plans.scopes import cached
from millrace.preparation.stages import Stage
from millrace.workspace import get_shared_root

# Sentinel for missing values. It sorts below other values, so a tree split can isolate it.
MISSING = -1e307
# Clip targets so that their squared sums do not overflow.
MAX_TARGET = 1e100
# Above this row count, scanning packed arrays saves enough time to offset Python worker overhead.
LONG_TABLE_ROWS = 1_000_000


@dataclass(frozen=True)
class EnsembleSettings:
    """Tree ensemble hyperparameters. Each feature is discretized into at most ``bins`` bins."""

    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    min_leaf_rows: int = 1
    bins: int = 64
    seed: int = 0


def assemble_tree_features(inputs: Sequence[str]) -> Column:
    """Assemble numeric columns into an array, with ``MISSING`` for null and non-finite values."""
    feature_exprs = (f"coalesce({finite_sql(name)}, {MISSING}d)" for name in inputs)
    return F.expr(f"array({', '.join(feature_exprs)})")


@dataclass(frozen=True, eq=False)
class GradientBoosting(Stage):
    """Adds the ``probability`` of label 1 (classification) or a ``prediction`` (regression)."""

    inputs: Sequence[str]
    classifies: bool
    model: GBTClassificationModel | GBTRegressionModel | AdditiveTreeEnsemble | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        inputs: Sequence[str],
        target: ColumnOrName,
        settings: EnsembleSettings = EnsembleSettings(),
        classifies: bool = False,
    ) -> "GradientBoosting":
        """Fit on all rows. Targets must be 0/1 for classification and finite for regression.

        With no training rows, a classifier predicts 0.5 and a regressor predicts 0.

        Duplicate examples are collapsed into one weighted row, then partitioned and sorted by
        value. This avoids skew from duplicates and makes the model independent of the input
        partitioning.
        """
        if not (row_count := train_df.count()):
            return cls(list(inputs), classifies, None)
        label = clip(column(target).cast("double"), -MAX_TARGET, MAX_TARGET).alias(
            "label"
        )
        fits_in_byte = 1 <= settings.max_depth <= MAX_DEPTH and settings.bins < BINS
        if row_count > LONG_TABLE_ROWS and fits_in_byte:
            assembled_df = train_df.select(
                assemble_tree_features(inputs).alias("inputs"), label
            )
            model = fit_additive_trees(
                assembled_df, row_count, inputs, settings, classifies
            )
            return cls(list(inputs), classifies, model)
        deduped_df = train_df.groupBy(
            assemble_tree_features(inputs).alias("inputs"), label
        ).count()
        examples_df = (
            deduped_df.repartition(get_task_count(row_count), "inputs", "label")
            .sortWithinPartitions("inputs", "label")
            .select(array_to_vector("inputs").alias("features"), "label", "count")
        )
        estimator = (GBTClassifier if classifies else GBTRegressor)(
            maxIter=settings.n_estimators,
            maxDepth=(
                settings.max_depth if row_count >= 2 * settings.min_leaf_rows else 0
            ),
            stepSize=settings.learning_rate,
            minWeightFractionPerNode=min(
                (settings.min_leaf_rows - 0.5) / row_count, 0.499999
            ),
            maxBins=settings.bins,
            weightCol="count",
            seed=settings.seed,
        )
        # The estimator checkpoints its margins to the shared root every few trees.
        get_shared_root(train_df.sparkSession)
        with cached(examples_df):
            return cls(list(inputs), classifies, estimator.fit(examples_df))

    def transform(self, rows: DataFrame) -> DataFrame:
        output_col = "probability" if self.classifies else "prediction"
        if self.model is None:
            return rows.withColumn(output_col, F.lit(0.5 if self.classifies else 0.0))
        if isinstance(self.model, AdditiveTreeEnsemble):
            return self.model.transform(rows)
        features = array_to_vector(assemble_tree_features(self.inputs)).alias(
            "features"
        )
        scored_df = self.model.transform(rows.select("*", features))
        score = (
            vector_to_array(F.col(output_col))[1]
            if self.classifies
            else F.col(output_col)
        )
        return scored_df.select(*map(column, rows.columns), score.alias(output_col))


@dataclass(frozen=True, eq=False)
class ClassForest(Stage):
    """A multiclass random forest that adds class ``probabilities``."""

    inputs: Sequence[str]
    class_count: int
    model: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        inputs: Sequence[str],
        class_index: Column,
        class_count: int,
        settings: EnsembleSettings,
    ) -> "ClassForest":
        """Fit on all rows. If there is only one class, its probability is always 1."""
        if class_count < 2:
            return cls(list(inputs), class_count, None)
        features = array_to_vector(assemble_tree_features(inputs)).alias("features")
        metadata = {"ml_attr": {"type": "nominal", "num_vals": class_count}}
        examples_df = train_df.select(
            features, class_index.cast("double").alias("label", metadata=metadata)
        )
        estimator = RandomForestClassifier(
            numTrees=settings.n_estimators,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.bins,
            seed=settings.seed,
        )
        with cached_examples(examples_df, train_df.count()) as cached_df:
            return cls(list(inputs), class_count, estimator.fit(cached_df))

    def transform(self, rows: DataFrame) -> DataFrame:
        if self.model is None:
            return rows.withColumn(
                "probabilities", F.array_repeat(F.lit(1.0), self.class_count)
            )
        features = array_to_vector(assemble_tree_features(self.inputs)).alias(
            "features"
        )
        probabilities = vector_to_array(F.col("probability")).alias("probabilities")
        scored_df = self.model.transform(rows.select("*", features))
        return scored_df.select(*map(column, rows.columns), probabilities)
