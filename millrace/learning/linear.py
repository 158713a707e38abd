"""Spark ML's least-squares regression wrapped as a stage that scores with a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column, to_double_array
from millrace.functions.numbers import clip
from millrace.learning.ensembles import MAX_TARGET
from millrace.preparation.stages import Stage

# Just enough L2 regularization to give a unique solution when features are collinear.
RIDGE = 1e-6


@dataclass(frozen=True, eq=False)
class LeastSquares(Stage):
    """Adds a ``prediction`` to rows whose features are all finite."""

    coefficients: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, inputs: Sequence[str], target: str
    ) -> "LeastSquares":
        """Solve the normal equations in one pass. With no training rows, the model predicts 0."""
        if train_df.isEmpty():
            return cls({}, 0.0)
        examples_df = train_df.select(
            array_to_vector(to_double_array(inputs)).alias("features"),
            clip(column(target), -MAX_TARGET, MAX_TARGET).alias("label"),
        )
        model = LinearRegression(solver="normal", regParam=RIDGE).fit(examples_df)
        return cls(
            dict(zip(inputs, model.coefficients.toArray().tolist())), model.intercept
        )

    def transform(self, df: DataFrame) -> DataFrame:
        terms = (column(name) * weight for name, weight in self.coefficients.items())
        return df.withColumn("prediction", sum(terms, F.lit(self.intercept)))
