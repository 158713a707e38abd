"""L1-regularized multinomial logistic regression over numeric and one-hot encoded features.

All coefficients are fitted jointly on all rows until convergence. Spark ML's solver collects the
full gradient on every pass, so high-cardinality columns are handled by ``wide_logistic``. The
coefficients are sent to every scoring task, so the model size is validated before fitting.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.learning.examples import cached_examples
from millrace.learning.layers import log_softmax
from millrace.learning.wide_logistic import fit_wide
from millrace.preparation.categories import encode_label, count_rows_by_class
from millrace.preparation.stages import Stage
from millrace.preparation.vectors import FeatureAssembler, read_entries, to_ml_vector
from millrace.sources.tables import create_local_df

# The solver keeps about 30 copies of the coefficients, or 240 bytes per coefficient.
MAX_COEFFICIENTS = 20_000_000
# Fitting stops when 20 iterations improve the objective by less than this fraction of its initial
# value in total.
TOLERANCE = 5e-5
# A column with more coefficients would add about 1 MB to each of roughly 100 collected gradients.
WIDE_COEFFICIENTS = 100_000


def _fit_low_dimensional(
    training: DataFrame,
    assemble: FeatureAssembler,
    sizes: Sequence[int],
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> np.ndarray:
    examples_df = training.withColumn(
        "features", to_ml_vector(F.col("features"), assemble.size)
    )
    estimator = LogisticRegression(
        family="multinomial",
        elasticNetParam=1.0,
        regParam=penalty,
        maxIter=max_iterations,
        tol=tolerance,
    )
    with cached_examples(examples_df, sum(sizes)) as cached_df:
        model = estimator.fit(cached_df)
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the regression did not converge in {max_iterations} iterations"
        )
    return np.column_stack(
        [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    )


@dataclass(frozen=True, eq=False)
class SparseLogistic(Stage):
    """Adds ``probabilities``, one for each of the ``classes``.

    ``weights`` has a row per class: the coefficients of the assembled vector, then the intercept.
    """

    classes: Sequence[str]
    assemble: FeatureAssembler
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        label: str,
        numbers: Sequence[str],
        one_hot_widths: Mapping[str, int],
        inverse_strength: float,
        tolerance: float = TOLERANCE,
        max_iterations: int = 2000,
        max_coefficients: int = MAX_COEFFICIENTS,
    ) -> "SparseLogistic":
        """Minimize ``inverse_strength`` times the summed cross-entropy plus the L1 norm.

        The penalty applies to the coefficients of standardized features; intercepts are not
        regularized. Raises an error rather than falling back to a different model if the fit
        exceeds ``max_coefficients`` or does not converge within ``max_iterations``.
        """
        class_counts = count_rows_by_class(training, label)
        assembler = FeatureAssembler(list(numbers), one_hot_widths)
        classes = list(class_counts)
        row_count = sum(class_counts.values())
        if (coef_count := len(classes) * (assembler.size + 1)) > max_coefficients:
            raise ValueError(
                f"the model needs {coef_count} coefficients; raise max_coefficients"
            )
        if len(classes) < 2:
            return cls(classes, assembler, np.zeros((len(classes), assembler.size + 1)))

        class_index = encode_label(label, classes).alias("label")
        examples_df = assembler.transform(training).select("features", class_index)
        is_wide = (
            len(classes) * max(one_hot_widths.values(), default=0) > WIDE_COEFFICIENTS
        )
        penalty = 1 / (inverse_strength * row_count)
        weights = (fit_wide if is_wide else _fit_low_dimensional)(
            examples_df,
            assembler,
            list(class_counts.values()),
            penalty,
            tolerance,
            max_iterations,
        )
        weights[:, -1] -= weights[:, -1].mean()
        return cls(classes, assembler, weights)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each class's numeric feature coefficients and its 'intercept' term."""
        rows = []
        if len(self.classes) > 1:
            for class_name, (*weights, intercept) in zip(
                self.classes, self.weights.tolist()
            ):
                rows.append((class_name, "intercept", intercept))
                rows += [
                    (class_name, *term) for term in zip(self.assemble.numbers, weights)
                ]
        return create_local_df(
            spark, rows, "class_name string, term string, coefficient double"
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        weights = self.weights

        @F.arrow_udf("array<double>")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            row_indices, feature_indices, values = read_entries(vectors)
            margins = np.tile(weights[:, -1], (len(vectors), 1))
            for class_index, coefs in enumerate(weights):
                margins[:, class_index] += np.bincount(
                    row_indices, coefs[feature_indices] * values, len(vectors)
                )
            probabilities = np.exp(log_softmax(margins)) if len(weights) else margins
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(weights)
            return pa.ListArray.from_arrays(offsets, probabilities.ravel())

        assembled_df = self.assemble.transform(rows)
        return assembled_df.withColumn("probabilities", predict_proba("features")).drop(
            "features"
        )
