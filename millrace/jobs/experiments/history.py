"""Queries over training run history and model registry events."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.inputs import read_input
from millrace.tracking import search, stage_log
from millrace.tracking.registry import Registry


def runs_latest_by_name(
    spark: SparkSession, data_dir: str, run_name: str = "untuned_random_forest"
) -> DataFrame:
    """Return each experiment's latest run named ``run_name``, for model registration."""
    return search.latest_runs(
        read_input(spark, data_dir, "tracking_runs"), run_name, "auc"
    )


def runs_top_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top 10 runs by test AUC, with their main hyperparameters."""
    runs_df = read_input(spark, data_dir, "tracking_runs")
    return search.top_runs(
        runs_df, "test_auc", 10, ["n_estimators", "max_depth", "learning_rate"]
    )


def runs_sweep_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how numeric hyperparameters correlate with trial AUC in each sweep."""
    return search.compare_trials(read_input(spark, data_dir, "tracking_runs"), "auc")


def runs_learning_curves(
    spark: SparkSession, data_dir: str, metric: str = "loss"
) -> DataFrame:
    """Return each run's learning curve as the value of ``metric`` at each step."""
    return search.metric_history(read_input(spark, data_dir, "tracking_runs"), metric)


def registry_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version number of each registered model."""
    return stage_log.latest_versions(read_input(spark, data_dir, "registry_events"))


def registry_version_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stage and last transition time of each model version."""
    events_df = read_input(spark, data_dir, "registry_events")
    return stage_log.current_versions(events_df).drop("event_id")


def registry_production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production version and source run of each registered model."""
    events_df = read_input(spark, data_dir, "registry_events")
    return stage_log.production_models(
        events_df, read_input(spark, data_dir, "tracking_runs")
    )


def registry_promote_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each experiment's best run over its production models, in a copy of the registry."""
    registry = Registry.temporary(spark)
    registry.start_from(read_input(spark, data_dir, "registry_events"))
    return registry.promote_best(read_input(spark, data_dir, "tracking_runs"), "auc")
