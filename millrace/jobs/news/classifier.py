"""Fake news classification with gradient-boosted trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.classifiers import OUTPUTS, FittedClassifier, TrainingResult
from millrace.jobs.inputs import read_input
from millrace.jobs.news.features import INPUTS, KEY, LABEL, fit_encoder
from millrace.learning.boosting import FIT_ROWS, BoostingSettings, FitSample, GridBins
from millrace.learning.decisions import ArgmaxClassifier, BinaryProbabilities
from millrace.operators.frames import select_supported
from millrace.operators.sampling import (
    TRAIN,
    VALIDATION,
    in_split,
    stratified_split_expr,
)
from millrace.preparation.stages import StagePipeline
from millrace.tracking.registry import Registry
from millrace.tracking.runs import Tracker
from millrace.workspace import materialize

MODEL_NAME = "fake_news"
FAKE = "Fake"
CLASSES = ["Real", FAKE]
SEED = 799811440

# Tuned hyperparameters for the classifier.
SETTINGS = BoostingSettings(
    n_estimators=106,
    max_depth=7,
    learning_rate=0.0076366,
    min_child_weight=6,
    row_share=0.69722,
    column_share=0.73246,
    patience=5,
    seed=SEED,
)


def fit_news_classifier(
    articles: DataFrame, settings: BoostingSettings = SETTINGS, fit_rows: int = FIT_ROWS
) -> FittedClassifier:
    """Fit the encoder on all training articles and the trees on at most ``fit_rows`` of them.

    The full validation split is used for early stopping.
    """
    supported_df = select_supported(articles, [KEY, LABEL, *INPUTS])
    labelled_df = supported_df.where(F.col(LABEL).isin(CLASSES))
    split_df = supported_df.withColumn(
        "split", stratified_split_expr(labelled_df, KEY, LABEL, SEED)
    )
    encoder, assembler = fit_encoder(split_df.where(in_split(TRAIN)))
    encoded_df = materialize(encoder.transform(split_df), "encoded")

    binning = StagePipeline([assembler, GridBins()])
    binned_df = binning.transform(encoded_df.where(in_split(TRAIN, VALIDATION)))
    is_fake = F.col(LABEL) == FAKE
    trees = (
        FitSample.draw(binned_df, KEY, is_fake, in_split(VALIDATION), fit_rows)
        .fit(settings)
        .trees
    )
    classifier = StagePipeline(
        [binning, trees, BinaryProbabilities(), ArgmaxClassifier(CLASSES)]
    )
    return FittedClassifier(
        KEY, LABEL, INPUTS, CLASSES, encoder, classifier, split_df, encoded_df
    )


def train_label_model(
    tracker: Tracker, articles: DataFrame, fit_rows: int = FIT_ROWS
) -> TrainingResult:
    """Train the classifier and log its parameters, metrics and model to a new run."""
    with tracker.start_run("boosted_trees") as run:
        run.log_params({**vars(SETTINGS), "fit_rows": fit_rows})
        predictions = fit_news_classifier(articles, SETTINGS, fit_rows).log(
            run, articles
        )
    return TrainingResult(run.run_id, predictions)


def _format_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.withColumns(
        {
            "fake_probability": F.col("probabilities")[CLASSES.index(FAKE)],
            "predicted_label": F.col("predicted_class"),
        }
    ).drop(*OUTPUTS)


def classify_articles(
    registry: Registry, model_uri: str, articles: DataFrame
) -> DataFrame:
    """Add ``fake_probability`` and ``predicted_label`` using the model at ``model_uri``."""
    return _format_predictions(registry.load_address(model_uri).score(articles))


def news_label_model(
    spark: SparkSession, data_dir: str, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """Train and log the classifier, and return its prediction for every article."""
    articles = read_input(spark, data_dir, "news_articles")
    predictions = train_label_model(
        Tracker.temporary(spark), articles, fit_rows
    ).answers
    return _format_predictions(predictions).select(
        KEY, LABEL, "split", "fake_probability", "predicted_label", "split_f1"
    )


def news_registered_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the classifier, then score all articles via its run and version URIs."""
    articles = read_input(spark, data_dir, "news_articles")
    registry = Registry.temporary(spark)
    run_id = train_label_model(registry.tracker, articles).run_id
    version = registry.register(MODEL_NAME, run_id).version

    run_predictions = classify_articles(registry, f"runs:/{run_id}/model", articles)
    run_predictions = run_predictions.withColumnRenamed(
        "fake_probability", "run_probability"
    )
    return classify_articles(
        registry, f"models:/{MODEL_NAME}/{version}", run_predictions
    ).select(
        KEY,
        F.lit(version).alias("model_version"),
        "fake_probability",
        "run_probability",
        "predicted_label",
    )


def news_label_shapley(
    spark: SparkSession,
    data_dir: str,
    explained_rows: int = 1,
    background_rows: int = 100,
) -> DataFrame:
    """Compute Shapley values of the raw input columns for sampled validation articles."""
    model = fit_news_classifier(read_input(spark, data_dir, "news_articles"))
    return model.explain(explained_rows, background_rows, SEED)
