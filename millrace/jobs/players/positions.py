"""Player position prediction using L1-regularized multinomial logistic regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.classifiers import FittedClassifier, TrainingResult
from millrace.jobs.inputs import PLAYER_STATISTICS, read_input
from millrace.jobs.model_search import search_models
from millrace.jobs.players import preparation
from millrace.jobs.players.preparation import INPUTS, KEY, LABEL, SEED, parse_seasons
from millrace.learning.decisions import ArgmaxClassifier
from millrace.learning.logistic import SparseLogistic
from millrace.operators.sampling import TRAIN, in_split, stratified_split_expr
from millrace.preparation.numeric import Standardize
from millrace.preparation.stages import StagePipeline
from millrace.tracking.registry import Registry
from millrace.tracking.runs import Tracker
from millrace.workspace import materialize

# Weight of the summed loss relative to the L1 penalty.
INVERSE_REG_STRENGTH = 0.24969224748389082
# Coefficients converge more slowly than predictions, so reporting them needs a tighter tolerance.
REPORTED_TOLERANCE = 2e-6


def fit_position_model(seasons: DataFrame) -> FittedClassifier:
    """Fit the preprocessing stages and the classifier on the training split of raw seasons."""
    parsed_df = parse_seasons(seasons)
    split_df = parsed_df.withColumn(
        "split", stratified_split_expr(parsed_df, KEY, LABEL, SEED)
    )
    scaler, one_hot = preparation.fit_encoders(split_df.where(in_split(TRAIN)))
    encoder = StagePipeline([scaler, one_hot])
    encoded_df = materialize(encoder.transform(split_df), "encoded")
    logistic = SparseLogistic.fit(
        encoded_df.where(in_split(TRAIN)),
        LABEL,
        PLAYER_STATISTICS,
        one_hot.widths,
        INVERSE_REG_STRENGTH,
    )
    classes = logistic.classes
    classifier = StagePipeline([logistic, ArgmaxClassifier(classes)])
    return FittedClassifier(
        KEY, LABEL, INPUTS, classes, encoder, classifier, split_df, encoded_df
    )


def train_position_model(tracker: Tracker, seasons: DataFrame) -> TrainingResult:
    """Fit the model and log it to a tracking run with its parameters and metrics."""
    with tracker.start_run("logistic_regression") as run:
        run.log_params({"C": INVERSE_REG_STRENGTH, "penalty": "l1", "seed": SEED})
        predictions = fit_position_model(seasons).log(
            run, seasons, preparation.PARSE_STATISTICS
        )
    return TrainingResult(run.run_id, predictions)


def player_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and log the position model, and return its prediction for every season."""
    seasons = read_input(spark, data_dir, "player_stats")
    predictions = train_position_model(Tracker.temporary(spark), seasons).answers
    predicted_position = F.col("predicted_class").alias("predicted_position")
    return predictions.select(
        KEY, LABEL, "split", predicted_position, "probability", "split_f1"
    )


def player_position_shapley(
    spark: SparkSession,
    data_dir: str,
    explained_rows: int = 1,
    background_rows: int = 100,
) -> DataFrame:
    """Compute Shapley values per class and input feature for sampled validation rows."""
    model = fit_position_model(read_input(spark, data_dir, "player_stats"))
    return model.explain(explained_rows, background_rows, SEED)


def player_position_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression on the standardized statistics only and return its coefficients."""
    seasons = preparation.filter_labelled(
        parse_seasons(read_input(spark, data_dir, "player_stats"))
    )
    scaler = Standardize.fit(seasons, PLAYER_STATISTICS, fill_with_mean=True)
    model = SparseLogistic.fit(
        scaler.transform(seasons),
        LABEL,
        PLAYER_STATISTICS,
        one_hot_widths={},
        inverse_strength=INVERSE_REG_STRENGTH,
        tolerance=REPORTED_TOLERANCE,
    )
    return model.coefficients(spark)


def player_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three model families, register the best model and return every model's predictions."""
    seasons = read_input(spark, data_dir, "player_stats")
    registry = Registry.temporary(spark)
    predictions = search_models(
        registry, seasons, KEY, INPUTS, LABEL, "player_position", SEED
    )
    return predictions.withColumnRenamed("predicted_class", "predicted_position")
