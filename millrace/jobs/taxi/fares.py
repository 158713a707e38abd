"""Training set creation, training and batch scoring with feature lookups for the fare model."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.features.lookups import FeatureLookup, create_training_set
from millrace.features.store import FeatureStore
from millrace.functions.numbers import is_finite
from millrace.jobs.inputs import read_input
from millrace.jobs.taxi import features
from millrace.jobs.taxi.features import (
    DROPOFF,
    FEBRUARY,
    JANUARY,
    PICKUP,
    create_features,
)
from millrace.jobs.taxi.trips import ROUNDED_DROPOFF, ROUNDED_PICKUP, with_lookup_times
from millrace.learning.ensembles import EnsembleSettings, GradientBoosting
from millrace.learning.metrics import regression_error
from millrace.operators.sampling import TEST, TRAIN, holdout_split, in_split
from millrace.sources.ranges import Period
from millrace.tracking.packaging import PackagedModel
from millrace.tracking.registry import ModelVersion, Registry
from millrace.tracking.signature import Signature
from millrace.workspace import materialize

MODEL_NAME = "taxi_fare"
LABEL = "fare_amount"
SEED = 123
TEST_FRACTION = 0.25
# A maximum depth of 5 limits each tree to 32 leaves.
SETTINGS = EnsembleSettings(
    n_estimators=100, max_depth=5, min_leaf_rows=20, bins=255, seed=SEED
)

PICKUP_LOOKUP = FeatureLookup(
    PICKUP.table,
    [features.MEAN_FARE, features.PICKUP_COUNT],
    ["pickup_zip", ROUNDED_PICKUP],
)
DROPOFF_LOOKUP = FeatureLookup(
    DROPOFF.table,
    [features.DROPOFF_COUNT, features.WEEKEND],
    ["dropoff_zip", ROUNDED_DROPOFF],
)
LOOKUPS = [PICKUP_LOOKUP, DROPOFF_LOOKUP]
TRIP_INPUTS = ["trip_distance", "pickup_zip", "dropoff_zip"]
LOOKUP_FEATURES = [*PICKUP_LOOKUP.features, *DROPOFF_LOOKUP.features]

# Excluded from training because the model would overfit to individual timestamps.
TIME_COLUMNS = [
    PICKUP.time_column,
    DROPOFF.time_column,
    "received_at",
    ROUNDED_PICKUP,
    ROUNDED_DROPOFF,
]


class FareTrainingResult(NamedTuple):
    """A registered model version, its labelled examples with their ``split``, and its test RMSE."""

    version: ModelVersion
    examples: DataFrame
    test_rmse: float | None


def create_fare_training_set(
    store: FeatureStore, trips: DataFrame, windows_back: int = 0
) -> DataFrame:
    """Join every trip to its stored features, keeping the fare label and dropping time columns."""
    return create_training_set(
        store, with_lookup_times(trips, windows_back), LOOKUPS, LABEL, TIME_COLUMNS
    )


def train_fare_model(
    store: FeatureStore,
    registry: Registry,
    trips: DataFrame,
    model_name: str = MODEL_NAME,
    settings: EnsembleSettings = SETTINGS,
) -> FareTrainingResult:
    """Fit a gradient-boosted model on 75% of the trips and register it with its feature lookups."""
    feature_columns = TRIP_INPUTS + LOOKUP_FEATURES
    labelled_df = create_fare_training_set(store, trips.where(is_finite(LABEL)))
    split_expr = holdout_split("trip_id", TEST_FRACTION, SEED)
    examples = materialize(labelled_df.withColumn("split", split_expr), "examples")

    with registry.tracker.start_run("fare_model") as run:
        run.log_params(vars(settings))
        regressor = GradientBoosting.fit(
            examples.where(in_split(TRAIN)), feature_columns, LABEL, settings
        )
        signature = Signature.of(examples, feature_columns, prediction="double")
        model = PackagedModel(signature, [regressor], LOOKUPS)
        test_predictions = model.score(examples.where(in_split(TEST)))
        test_rmse = regression_error(test_predictions, LABEL, "prediction").first().rmse
        run.log_metrics({"test_rmse": test_rmse})
        run.log_model(model)
    return FareTrainingResult(
        registry.register(model_name, run.run_id), examples, test_rmse
    )


def score_trips(
    store: FeatureStore,
    registry: Registry,
    trips: DataFrame,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Predict fares for raw trips with the latest model version, rounded to the nearest cent."""
    if {PICKUP.time_column, DROPOFF.time_column} <= set(trips.columns):
        trips = with_lookup_times(trips)
    predictions = registry.load(model_name).score(
        trips, store, prediction="predicted_fare_amount"
    )
    return predictions.withColumn(
        "predicted_fare_amount", F.round("predicted_fare_amount", 2)
    )


def _prepare_trips_and_store(
    spark: SparkSession, data_dir: str, *periods: Period
) -> tuple[DataFrame, FeatureStore]:
    trips = read_input(spark, data_dir, "taxi_trips")
    store = FeatureStore.temporary(spark)
    create_features(store, trips, *periods)
    return trips, store


def taxi_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up January's and February's stored features for every trip."""
    trips, store = _prepare_trips_and_store(spark, data_dir, JANUARY, FEBRUARY)
    return create_fare_training_set(store, trips)


def taxi_training_set_lagged(
    spark: SparkSession, data_dir: str, windows_back: int = 1
) -> DataFrame:
    """Build the training set from lagged feature windows to prevent target leakage."""
    trips, store = _prepare_trips_and_store(spark, data_dir)
    return create_fare_training_set(store, trips, windows_back)


def taxi_fare_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the fare model, and return its prediction for every labelled trip."""
    trips, store = _prepare_trips_and_store(spark, data_dir, JANUARY, FEBRUARY)
    registry = Registry.temporary(spark)
    result = train_fare_model(store, registry, trips)
    model = registry.load(MODEL_NAME, result.version.version)
    return model.score(result.examples).select(
        "trip_id",
        LABEL,
        "split",
        "prediction",
        F.lit(result.test_rmse).cast("double").alias("test_rmse"),
    )


def taxi_fare_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all raw trips with the registered fare model, using its packaged feature lookups."""
    trips, store = _prepare_trips_and_store(spark, data_dir, JANUARY, FEBRUARY)
    registry = Registry.temporary(spark)
    train_fare_model(store, registry, trips)
    return score_trips(store, registry, trips).select(
        "trip_id",
        "predicted_fare_amount",
        LABEL,
        *TRIP_INPUTS,
        ROUNDED_PICKUP,
        ROUNDED_DROPOFF,
        *LOOKUP_FEATURES,
    )
