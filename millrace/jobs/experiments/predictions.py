"""Evaluate and compare model versions using their logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.features.keys import get_latest_per_key
from millrace.functions.numbers import is_finite
from millrace.functions.times import utc_literal, utc_now
from millrace.jobs.inputs import read_input
from millrace.learning import metrics
from millrace.tracking.runs import Tracker
from millrace.workspace import materialize

VERSION_KEYS = ["model_name", "model_version"]
EVALUATION_KEYS = [*VERSION_KEYS, "split_name"]
CLASSIFICATION_TASKS = ("binary", "multiclass")


def _answers(spark: SparkSession, data_dir: str, *tasks: str) -> DataFrame:
    return read_input(spark, data_dir, "prediction_log").where(
        F.col("task").isin(*tasks)
    )


def evaluate_classifiers(tracker: Tracker, pred_df: DataFrame) -> DataFrame:
    """Evaluate each classifier version on each split and log one run per evaluation.

    Metric names are prefixed with the split name, e.g. 'val_accuracy'.
    """
    eval_df = materialize(
        metrics.class_metrics(pred_df, "actual", "class_probs", EVALUATION_KEYS)
    )
    now = utc_literal(utc_now())
    param_structs = (
        F.struct(
            F.lit(name).alias("param_name"),
            F.col(name).cast("string").alias("param_value"),
        )
        for name in EVALUATION_KEYS
    )
    metric_structs = (
        F.struct(
            F.concat("split_name", F.lit(f"_{name}")).alias("metric_name"),
            F.col(name).alias("metric_value"),
            F.lit(0).cast("bigint").alias("step"),
            now.alias("logged_at"),
        )
        for name in metrics.CLASS_METRICS
    )
    tracker.append(
        eval_df.select(
            F.md5(F.to_json(F.struct(*EVALUATION_KEYS, now))).alias("run_id"),
            F.lit(tracker.experiment_id).cast("bigint").alias("experiment_id"),
            F.lit(None).cast("string").alias("parent_run_id"),
            F.lit("evaluation").alias("run_name"),
            F.lit("FINISHED").alias("status"),
            now.alias("start_time"),
            now.alias("end_time"),
            F.array(*param_structs).alias("params"),
            F.array(*metric_structs).alias("metrics"),
        )
    )
    return eval_df


def prediction_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each binary model version and split."""
    return metrics.roc_auc(
        _answers(spark, data_dir, "binary"), "actual", "prediction", EVALUATION_KEYS
    )


def prediction_roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each binary model version's ROC AUC to within 0.005, without ranking predictions."""
    pred_df = _answers(spark, data_dir, "binary").where(
        F.col("prediction").between(0, 1)
    )
    return metrics.estimate_roc_auc(pred_df, "actual", "prediction", VERSION_KEYS)


def prediction_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves for each binary model version and split."""
    pred_df = _answers(spark, data_dir, "binary")
    return metrics.roc_curve(pred_df, "actual", "prediction", EVALUATION_KEYS)


def prediction_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and log accuracy, weighted precision, recall and F1, and log loss."""
    pred_df = _answers(spark, data_dir, *CLASSIFICATION_TASKS)
    return evaluate_classifiers(Tracker.temporary(spark), pred_df)


def prediction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each classifier version and split."""
    pred_df = _answers(spark, data_dir, *CLASSIFICATION_TASKS)
    counts_df = metrics.confusion_counts(
        pred_df, "actual", "class_probs", EVALUATION_KEYS
    )
    return counts_df.drop("summed_loss")


def prediction_regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE and RMSE for each regression model version and split."""
    pred_df = _answers(spark, data_dir, "regression")
    return metrics.regression_error(pred_df, "actual", "prediction", EVALUATION_KEYS)


def prediction_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest predictions of consecutive model versions on the same examples."""
    keys = [*VERSION_KEYS, "example_id"]
    order_by = ["scored_at", "prediction"]
    pred_df = read_input(spark, data_dir, "prediction_log").where(
        is_finite("prediction")
    )
    latest_df = get_latest_per_key(pred_df.select(*keys, *order_by), keys, order_by)
    return metrics.compare_versions(latest_df, *keys, "prediction")
