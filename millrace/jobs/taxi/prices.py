"""End-to-end training and deployment of the green taxi price model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import is_finite
from millrace.jobs.inputs import read_input
from millrace.jobs.taxi.green import FIRST_MONTH, PICKUP_TIME, clean_trips, load_months
from millrace.learning.ensembles import EnsembleSettings, GradientBoosting
from millrace.learning.linear import LeastSquares
from millrace.learning.metrics import regression_error
from millrace.operators.sampling import TEST, TRAIN, VALIDATION, in_split, random_split
from millrace.preparation.calendar import CALENDAR_PARTS, CalendarParts
from millrace.preparation.numeric import FillMissing
from millrace.preparation.stages import Stage
from millrace.sources.ranges import Period
from millrace.tracking.packaging import PackagedModel
from millrace.tracking.registry import Registry
from millrace.tracking.runs import Run
from millrace.tracking.search import latest_metric, param
from millrace.tracking.signature import Signature
from millrace.tracking.stage_log import PRODUCTION
from millrace.tracking.sweeps import Params, Sweep
from millrace.workspace import materialize

MODEL_NAME = "green_taxi_price"
TARGET = "total_amount"
NUMERIC_COLUMNS = ["vendor_code", "passenger_count", "trip_distance"]
FEATURES = NUMERIC_COLUMNS + CALENDAR_PARTS
SEED = 7
SPLIT_FRACTIONS = {TRAIN: 0.6, VALIDATION: 0.2, TEST: 0.2}
TREE_SETTINGS = EnsembleSettings(
    n_estimators=20, max_depth=4, min_leaf_rows=20, seed=SEED
)
MODEL_FAMILIES = [{"family": "linear"}, {"family": "trees", **vars(TREE_SETTINGS)}]


def _fit_stages(family: str, train_df: DataFrame) -> list[Stage]:
    calendar_stage = CalendarParts(PICKUP_TIME)
    features_df = calendar_stage.transform(train_df)
    if family == "trees":
        return [
            calendar_stage,
            GradientBoosting.fit(features_df, FEATURES, TARGET, TREE_SETTINGS),
        ]
    imputer = FillMissing.with_means(features_df, FEATURES)
    return [
        calendar_stage,
        imputer,
        LeastSquares.fit(imputer.transform(features_df), FEATURES, TARGET),
    ]


def deploy_price_model(
    registry: Registry,
    trips: DataFrame,
    first_period: Period = FIRST_MONTH,
    months: int = 12,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Train linear and tree models on cleaned trips and deploy the one with lower validation MSE.

    Returns the trips scored by both candidates and the production model, with its test metrics.
    """
    cleaned_df = clean_trips(load_months(trips, first_period, months)).where(
        is_finite(TARGET)
    )
    split_expr = random_split(F.struct(*cleaned_df.columns), SPLIT_FRACTIONS, SEED)
    examples, tracker = (
        materialize(cleaned_df.withColumn("split", split_expr), "trips"),
        registry.tracker,
    )
    signature = Signature.of(
        examples, [*NUMERIC_COLUMNS, PICKUP_TIME], prediction="double"
    )

    def run_trial(run: Run, params: Params) -> None:
        model = PackagedModel(
            signature, _fit_stages(params["family"], examples.where(in_split(TRAIN)))
        )
        val_predictions = model.score(examples.where(in_split(VALIDATION)))
        run.log_metrics(
            {
                "val_mse": regression_error(val_predictions, TARGET, "prediction")
                .first()
                .mse
            }
        )
        run.log_model(model)

    sweep = Sweep(tracker, "price_comparison")
    sweep.run("price_model", MODEL_FAMILIES, run_trial, len(MODEL_FAMILIES))
    best_trial = (
        sweep.trials()
        .orderBy(latest_metric("val_mse").asc_nulls_last(), "trial_no")
        .first()
    )
    registry.move(
        model_name, registry.register(model_name, best_trial.run_id).version, PRODUCTION
    )

    trials = sweep.trials().select("trial_no", param("family"), "run_id").collect()
    for _, family, run_id in sorted(trials):
        examples = tracker.load_model(run_id).score(
            examples, prediction=f"{family}_prediction"
        )
    predictions = materialize(
        registry.load(model_name, PRODUCTION).score(examples), "prices"
    )
    with tracker.start_run("price_evaluation") as run:
        error = F.col("prediction") - F.col(TARGET)
        metric_exprs = F.sqrt(F.avg(error**2)).alias("test_rmse"), F.avg(
            F.abs(error)
        ).alias("test_mae")
        test_metrics = (
            predictions.where(in_split(TEST)).agg(*metric_exprs).first().asDict()
        )
        run.log_params({"model_name": model_name, "model_run_id": best_trial.run_id})
        run.log_metrics(test_metrics)
    return predictions.withColumns(
        {key: F.lit(value).cast("double") for key, value in test_metrics.items()}
    )


def green_taxi_train_and_deploy(
    spark: SparkSession, data_dir: str, months: int = 12, model_name: str = MODEL_NAME
) -> DataFrame:
    """Load and clean a year of green taxi trips, and deploy the better of two tracked price models."""
    trips = read_input(spark, data_dir, "green_trips")
    return deploy_price_model(
        Registry.temporary(spark), trips, FIRST_MONTH, months, model_name
    )
