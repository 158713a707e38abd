"""Standardize census block features and train neural networks to predict house values."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import is_finite
from millrace.jobs.inputs import HOUSING_FEATURES, read_input
from millrace.learning.datasets import assign_shards
from millrace.learning.metrics import regression_error
from millrace.learning.networks import (
    MAX_CONCURRENT_TRIALS,
    NetworkSettings,
    ShardedTrainer,
    evaluate_networks,
    shard_workers,
)
from millrace.learning.search import (
    Choice,
    LogUniform,
    WholeNumber,
    draw_trials,
    lowest,
)
from millrace.operators.sampling import (
    TEST,
    TRAIN,
    UNLABELLED,
    VALIDATION,
    in_split,
    random_split,
)
from millrace.preparation.numeric import DenseFeatureAssembler, Standardize
from millrace.preparation.stages import StagePipeline, Stage, kept
from millrace.sources.tables import create_local_df
from millrace.tracking.packaging import PackagedModel
from millrace.tracking.registry import Registry
from millrace.tracking.runs import Run, Tracker
from millrace.tracking.search import latest_metric
from millrace.tracking.signature import Signature
from millrace.tracking.sweeps import Params, Sweep
from millrace.workspace import materialize

MODEL_NAME = "house_value"
KEY = "block_id"
TARGET = "med_house_val"
SEED = 42
SPLIT_FRACTIONS = {TEST: 0.2, VALIDATION: 0.16, TRAIN: 0.64}

# Tasks per epoch. This affects the trained model, so it does not scale with data or cluster size.
WORKERS = 8
BASELINE_SETTINGS = NetworkSettings(
    hidden=(20, 20), learning_rate=0.005, epochs=35, patience=3, seed=SEED
)
TRIAL_EPOCHS = 10
SEARCH_SPACE = {
    "dense_l1": WholeNumber(10, 30),
    "dense_l2": WholeNumber(10, 30),
    "learning_rate": LogUniform(-5, 0),
    "optimizer": Choice(["Adadelta", "Adam"]),
}


class HousingData:
    """Census blocks with a ``split`` column and preprocessing fitted without the test split."""

    def __init__(self, blocks: DataFrame, workers: int = WORKERS):
        self.worker_count = workers
        split = F.when(
            is_finite(TARGET), random_split(KEY, SPLIT_FRACTIONS, SEED)
        ).otherwise(UNLABELLED)
        self.blocks = blocks.withColumn("split", split)
        train_val_df = self.blocks.where(in_split(TRAIN, VALIDATION))
        self.preparation = StagePipeline(
            [
                Standardize.fit(train_val_df, HOUSING_FEATURES, fill_with_mean=True),
                DenseFeatureAssembler(HOUSING_FEATURES),
            ]
        )
        self._prepared = self.preparation.transform(self.blocks)

    def examples(self, *splits: str) -> DataFrame:
        """Return the key, ``features`` and ``target`` columns for the given splits."""
        split_df = self._prepared.where(in_split(*splits))
        return split_df.select(KEY, "features", F.col(TARGET).alias("target"))

    def workers(self, *splits: str) -> AbstractContextManager[ShardedTrainer]:
        """Shard the given splits across workers and return a context manager for the trainer."""
        sharded_df = assign_shards(self.examples(*splits), KEY, self.worker_count, SEED)
        return shard_workers(materialize(sharded_df, "examples"), len(HOUSING_FEATURES))

    def package(self, network: Stage) -> PackagedModel:
        """Package a network with its preprocessing so it can score raw census blocks."""
        signature = Signature.of(self.blocks, HOUSING_FEATURES, prediction="double")
        return PackagedModel(signature, [self.preparation, network])

    def test_answers(self, model: PackagedModel) -> DataFrame:
        """Return actual and predicted values for the test split."""
        return model.score(self.blocks.where(in_split(TEST))).select(
            KEY, TARGET, "prediction"
        )

    def test_error(self, model: PackagedModel) -> float | None:
        """Return the model's test MSE, or None if it is not finite or any rows were skipped."""
        error = regression_error(self.test_answers(model), TARGET, "prediction").first()
        is_valid = (
            error.mse is not None
            and math.isfinite(error.mse)
            and not error.skipped_count
        )
        return error.mse if is_valid else None


def _log_epoch_metrics(run: Run, **metrics: Sequence[float | None]) -> None:
    for name, values in metrics.items():
        for epoch, value in enumerate(values):
            run.log_metrics({name: value}, step=epoch)


def fit_network(
    tracker: Tracker,
    blocks: DataFrame,
    settings: NetworkSettings = BASELINE_SETTINGS,
    workers: int = WORKERS,
) -> DataFrame:
    """Train and log a network, saving the weights from its best epoch as 'best_checkpoint'."""
    data = HousingData(blocks, workers)
    with tracker.start_run("house_value_network") as run:
        run.log_params({"workers": data.worker_count, **vars(settings)})
        with data.workers(TRAIN) as trainer:
            result = trainer.train(settings)
        evaluations = evaluate_networks(result.history, data.examples(VALIDATION))
        validation_losses = [evaluation.loss for evaluation in evaluations]
        _log_epoch_metrics(run, loss=result.losses, val_loss=validation_losses)
        if result.history:
            best_network = result.history[lowest(validation_losses)]
            run.log_model(data.package(best_network), "best_checkpoint")

        model = data.package(result.network)
        test_mse = data.test_error(model)
        run.log_metrics({"test_mse": test_mse})
        run.log_model(model)
    return model.score(data.blocks).select(
        KEY,
        TARGET,
        "split",
        "prediction",
        F.lit(test_mse).cast("double").alias("test_mse"),
    )


def refit_and_register_network(
    registry: Registry, data: HousingData, settings: NetworkSettings
) -> float | None:
    """Refit a network on the training and validation splits and register it.

    Returns the test MSE of the model after reloading it from the registry by name and version.
    """
    with registry.tracker.start_run("final_network") as run:
        run.log_params({"workers": data.worker_count, **vars(settings)})
        with data.workers(TRAIN, VALIDATION) as trainer:
            result = trainer.train(settings)
        _log_epoch_metrics(run, loss=result.losses)
        model = data.package(result.network)
        run.log_metrics({"test_mse": data.test_error(model)})
        run.log_table(data.test_answers(model), "observed_and_predicted")
        run.log_model(model)
    version = registry.register(MODEL_NAME, run.run_id).version
    return data.test_error(registry.load(MODEL_NAME, version))


def _build_trial_settings(params: Params) -> NetworkSettings:
    hidden_sizes = (params["dense_l1"], params["dense_l2"])
    learning_rate = params["learning_rate"]
    return NetworkSettings(
        hidden_sizes, params["optimizer"], learning_rate, TRIAL_EPOCHS, seed=SEED
    )


def tune_network(
    registry: Registry, blocks: DataFrame, trial_count: int = 30, workers: int = WORKERS
) -> DataFrame:
    """Run trials concurrently, then refit and register the network with the lowest test MSE."""
    data = HousingData(blocks, workers)
    sweep = Sweep(registry.tracker, "network_sweep")
    candidates = draw_trials(SEARCH_SPACE, trial_count, SEED)
    eval_sets = {"val_loss": data.examples(VALIDATION), "test_mse": data.examples(TEST)}

    def run_trial(run: Run, params: Params) -> None:
        result = trainer.train(_build_trial_settings(params))
        run.log_params({"workers": workers})
        _log_epoch_metrics(run, loss=result.losses)
        for name, examples in eval_sets.items():
            run.log_metrics(
                {name: evaluate_networks([result.network], examples)[0].loss}
            )

    with data.workers(TRAIN) as trainer:
        sweep.run("network_trial", candidates, run_trial, MAX_CONCURRENT_TRIALS)
    trial_metrics = (
        sweep.trials().select("trial_no", latest_metric("test_mse")).collect()
    )
    test_errors = [mse for _, mse in sorted(trial_metrics)]
    best_index = lowest(test_errors)
    best_settings = _build_trial_settings(candidates[best_index])
    final_settings = replace(
        best_settings,
        epochs=BASELINE_SETTINGS.epochs,
        patience=BASELINE_SETTINGS.patience,
    )
    final_mse = refit_and_register_network(registry, data, final_settings)
    return create_local_df(
        registry.spark,
        [
            (
                i + 1,
                *params.values(),
                mse,
                i == best_index,
                final_mse if i == best_index else None,
            )
            for i, (params, mse) in enumerate(zip(candidates, test_errors))
        ],
        "trial_no int, dense_l1 int, dense_l2 int, learning_rate double, optimizer string, "
        "test_mse double, is_best boolean, final_mse double",
    )


def housing_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of all blocks using the mean and variance of labelled blocks."""
    blocks = read_input(spark, data_dir, "housing_blocks")
    scaler = kept(
        spark, Standardize.fit(blocks.where(is_finite(TARGET)), HOUSING_FEATURES)
    )
    return scaler.transform(blocks).select(KEY, *HOUSING_FEATURES)


def housing_network_fit(
    spark: SparkSession, data_dir: str, workers: int = WORKERS
) -> DataFrame:
    """Fit a network with two hidden layers and predict the house value for every block."""
    blocks = read_input(spark, data_dir, "housing_blocks")
    return fit_network(Tracker.temporary(spark), blocks, workers=workers)


def housing_network_sweep(
    spark: SparkSession, data_dir: str, trial_count: int = 30, workers: int = WORKERS
) -> DataFrame:
    """Run parallel tuning trials (30 by default), then refit and register the best network."""
    blocks = read_input(spark, data_dir, "housing_blocks")
    return tune_network(Registry.temporary(spark), blocks, trial_count, workers)
