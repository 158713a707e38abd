"""Automated model selection across several classifier families on a single table."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column
from millrace.functions.numbers import parse_double
from millrace.jobs.classifiers import FittedClassifier
from millrace.learning.decisions import ArgmaxClassifier, OneVsRestClassifier
from millrace.learning.ensembles import ClassForest, EnsembleSettings, GradientBoosting
from millrace.learning.logistic import SparseLogistic
from millrace.operators.frames import select_supported
from millrace.operators.sampling import TRAIN, in_split, stratified_split_expr
from millrace.operators.statistics import numeric_columns
from millrace.plans.concurrency import map_concurrently
from millrace.preparation.categories import (
    CategoryIndexer,
    OneHot,
    encode_label,
    count_rows_by_class,
)
from millrace.preparation.numeric import NumberParser, Standardize
from millrace.preparation.stages import StagePipeline, Stage
from millrace.sources.tables import write_table
from millrace.tracking.registry import Registry
from millrace.tracking.runs import Run
from millrace.tracking.search import latest_metric, param
from millrace.tracking.sweeps import Params, Sweep
from millrace.workspace import materialize

MAX_PARALLEL_CLASSES = 8


class TrainingData(NamedTuple):
    """Training data with standardized columns (``numbers``) and one-hot columns (``widths``)."""

    training: DataFrame
    target: str
    classes: Sequence[str]
    numbers: Sequence[str]
    widths: Mapping[str, int]

    def for_trees(self) -> tuple[Stage, DataFrame, list[str]]:
        """Return the category indexer, indexed training data and input columns for tree models."""
        indexer = CategoryIndexer(list(self.widths))
        return indexer, indexer.transform(self.training), [*self.numbers, *self.widths]


def _fit_logistic_regression(problem: TrainingData, **settings) -> Stage:
    train_df, target, _, numeric_cols, widths = problem
    return SparseLogistic.fit(train_df, target, numeric_cols, widths, **settings)


def _fit_random_forest(problem: TrainingData, **settings) -> Stage:
    indexer, train_df, input_cols = problem.for_trees()
    label = encode_label(problem.target, problem.classes)
    num_classes = len(problem.classes)
    forest = ClassForest.fit(
        train_df, input_cols, label, num_classes, EnsembleSettings(**settings)
    )
    return StagePipeline([indexer, forest])


def _fit_boosted_trees(problem: TrainingData, **settings) -> Stage:
    indexer, train_df, input_cols = problem.for_trees()

    def fit_binary(class_name: str) -> Stage:
        is_positive = column(problem.target) == class_name
        return GradientBoosting.fit(
            train_df, input_cols, is_positive, EnsembleSettings(**settings), True
        )

    models = map_concurrently(
        train_df.sparkSession, fit_binary, problem.classes, MAX_PARALLEL_CLASSES
    )
    return StagePipeline([indexer, OneVsRestClassifier(models)])


MODEL_FAMILIES: dict[str, tuple[Callable[..., Stage], Params]] = {
    "logistic_regression": (_fit_logistic_regression, {"inverse_strength": 0.1}),
    "random_forest": (_fit_random_forest, {"n_estimators": 30, "max_depth": 7}),
    "boosted_trees": (
        _fit_boosted_trees,
        {"n_estimators": 15, "max_depth": 3, "learning_rate": 0.2},
    ),
}


def _find_numeric_string_columns(
    df: DataFrame, string_cols: Sequence[str]
) -> list[str]:
    """Return the string columns in which most non-empty values parse as numbers."""
    values = F.array(*map(column, string_cols)).cast("array<string>")
    non_empty_df = df.select(F.posexplode(values)).where(F.trim("col") != "")
    ratios = non_empty_df.groupBy("pos").agg(
        F.avg(parse_double("col").isNotNull().cast("int"))
    )
    return [
        string_cols[position]
        for position, ratio in sorted(ratios.collect())
        if ratio > 0.5
    ]


def search_models(
    registry: Registry,
    df: DataFrame,
    key: str,
    input_cols: Sequence[str],
    target: str,
    model_name: str,
    seed: int = 0,
) -> DataFrame:
    """Train each of ``MODEL_FAMILIES`` on a string target and register the best by validation F1.

    Numeric inputs, including numeric strings, are imputed and scaled; the rest are categorical.
    Returns each family's ``predicted_class`` for every row, with its ``val_f1``, ``test_f1``
    and ``is_best`` flag. Ties go to the family that is listed first.
    """
    sweep = Sweep(registry.tracker, "model_search")
    supported_df = select_supported(df, [key, target, *input_cols])
    raw_df = write_table(
        supported_df.withColumn(
            "split", stratified_split_expr(supported_df, key, target, seed)
        ),
        registry.tracker.artifact_path(sweep.run_id, "training_data"),
    )
    string_cols = [name for name in input_cols if dict(raw_df.dtypes)[name] == "string"]
    numeric_string_cols = _find_numeric_string_columns(
        raw_df.where(in_split(TRAIN)), string_cols
    )
    parser = StagePipeline(
        [NumberParser(numeric_string_cols)] if numeric_string_cols else []
    )
    parsed_df = materialize(parser.transform(raw_df), "parsed")
    train_df = parsed_df.where(in_split(TRAIN))

    numeric_cols = numeric_columns(parsed_df.select(*map(column, input_cols)))
    categorical_cols = [name for name in input_cols if name not in numeric_cols]
    scalers = (
        [Standardize.fit(train_df, numeric_cols, fill_with_mean=True)]
        if numeric_cols
        else []
    )
    one_hot = [OneHot.fit(train_df, categorical_cols)] if categorical_cols else []
    encoder = StagePipeline(scalers + one_hot)
    classes = list(count_rows_by_class(train_df, target))
    encoded_df = materialize(encoder.transform(parsed_df), "encoded")
    widths = one_hot[0].widths if one_hot else {}
    train_data = TrainingData(
        encoded_df.where(in_split(TRAIN)), target, classes, numeric_cols, widths
    )
    predictions = {}

    def run_trial(run: Run, params: Params) -> None:
        fit, settings = MODEL_FAMILIES[params["family"]]
        classifier = StagePipeline(
            [fit(train_data, **settings), ArgmaxClassifier(classes)]
        )
        model = FittedClassifier(
            key, target, input_cols, classes, encoder, classifier, parsed_df, encoded_df
        )
        predictions[run.run_id] = model.log(run, raw_df, parser)

    candidates = [
        {"family": family, **settings}
        for family, (_, settings) in MODEL_FAMILIES.items()
    ]
    sweep.run("model_trial", candidates, run_trial, len(candidates))
    scores = [
        latest_metric(f"{split}_weighted_f1").alias(f"{split}_f1")
        for split in ("val", "test")
    ]
    trials_df = sweep.trials().select(
        "trial_no", "run_id", param("family").alias("family"), *scores
    )
    trials = trials_df.orderBy(F.desc("val_f1"), "trial_no").collect()
    best_model = registry.register(model_name, trials[0].run_id)
    predictions[best_model.run_id] = registry.load(
        model_name, best_model.version
    ).score(raw_df)
    result_dfs = (
        predictions[trial.run_id].select(
            column(key),
            F.lit(trial.family).alias("family"),
            column(target),
            "split",
            "predicted_class",
            *(
                F.lit(trial[score]).cast("double").alias(score)
                for score in ("val_f1", "test_f1")
            ),
            F.lit(trial.run_id == best_model.run_id).alias("is_best"),
        )
        for trial in trials
    )
    return reduce(DataFrame.union, result_dfs)
