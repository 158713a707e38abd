"""Shared helpers for classifier jobs: data splits, metrics and model explanations."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column, constant
from millrace.learning.metrics import CLASS_METRICS, class_metrics
from millrace.learning.shapley import explain_model
from millrace.operators.joins import BROADCAST_LIMIT_SETTING
from millrace.operators.sampling import TEST, TRAIN, VALIDATION, in_split, sample_rows
from millrace.operators.statistics import count_missing
from millrace.plans.scopes import session_options
from millrace.preparation.categories import encode_label
from millrace.preparation.numeric import FillMissing
from millrace.preparation.stages import Stage
from millrace.tracking.packaging import PackagedModel
from millrace.tracking.runs import Run
from millrace.tracking.signature import Signature
from millrace.workspace import materialize

METRIC_PREFIXES = {TRAIN: "training_", VALIDATION: "val_", TEST: "test_"}
OUTPUTS = {
    "probabilities": "array<double>",
    "predicted_class": "string",
    "probability": "double",
}
EXAMPLE_ROWS = 5


class TrainingResult(NamedTuple):
    """A trained classifier's run ID and its predictions for all rows."""

    run_id: str
    answers: DataFrame


@dataclass(frozen=True, eq=False)
class FittedClassifier:
    """A classifier and the dataset it was fitted on.

    ``encoder`` encodes each input column independently, and ``classifier`` predicts from the
    resulting features. ``rows`` holds the raw data and ``encoded`` holds the encoder output;
    both include the key, label and ``split`` columns.
    """

    key: str
    label: str
    inputs: Sequence[str]
    classes: Sequence[str]
    encoder: Stage
    classifier: Stage
    rows: DataFrame
    encoded: DataFrame

    def log(
        self, run: Run, raw_df: DataFrame, *preprocessing_stages: Stage
    ) -> DataFrame:
        """Log the model and its metrics to ``run``, and return all predictions with ``split_f1``.

        ``preprocessing_stages`` transform ``raw_df`` into the encoder's input.
        """
        run.log_model(
            PackagedModel(
                Signature.of(raw_df, self.inputs, **OUTPUTS),
                [*preprocessing_stages, self.encoder, self.classifier],
                input_example=raw_df.select(*map(column, self.inputs)).limit(
                    EXAMPLE_ROWS
                ),
            )
        )
        pred_df = self.classifier.transform(self.encoded)
        pred_df = materialize(
            pred_df.select(self.key, self.label, "split", *OUTPUTS), "answers"
        )
        actual = encode_label(self.label, self.classes)
        metric_rows = class_metrics(
            pred_df, actual, "probabilities", ["split"]
        ).collect()
        for row in metric_rows:
            prefix = METRIC_PREFIXES[row.split]
            run.log_metrics({prefix + name: row[name] for name in CLASS_METRICS})
        scores = constant(
            {row.split: row.weighted_f1 for row in metric_rows}, "map<string,double>"
        )
        return pred_df.withColumn("split_f1", F.try_element_at(scores, F.col("split")))

    def explain(self, sample_size: int, background_size: int, seed: int) -> DataFrame:
        """Compute Shapley values of the raw input columns for a sample of validation rows.

        Missing values in the sample are imputed with the training set modes. Rows are encoded
        before perturbation, so long texts are processed once rather than once per perturbation.
        """
        train_df, val_df = (
            self.rows.where(in_split(name)) for name in (TRAIN, VALIDATION)
        )
        explain_df = sample_rows(val_df, self.key, sample_size, seed)
        background_df = sample_rows(train_df, self.key, background_size, seed)
        df = explain_df.union(background_df).withColumn(
            "_place", F.monotonically_increasing_id()
        )
        sample_df = materialize(df, "sample")

        cols_to_impute = [
            row.column_name
            for row in count_missing(
                sample_df.select(*map(column, self.inputs))
            ).collect()
            if row.has_missing
        ]
        if cols_to_impute:
            sample_df = FillMissing.with_modes(train_df, cols_to_impute).transform(
                sample_df
            )
        # Disable broadcast joins to avoid collecting the encoder's full tables for a small sample.
        with session_options(sample_df.sparkSession, {BROADCAST_LIMIT_SETTING: "0"}):
            encoded_df = materialize(self.encoder.transform(sample_df), "sample")
        return explain_model(
            self.classifier.transform,
            encoded_df.where(in_split(VALIDATION)),
            encoded_df.where(in_split(TRAIN)).orderBy("_place"),
            self.key,
            self.inputs,
            self.classes,
            seed,
        )
