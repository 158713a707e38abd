"""Evaluation metrics, computed for any number of models at once.

Each function computes its results per group of the ``by`` columns, without ever collecting a whole
group into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column, constant
from millrace.functions.numbers import is_finite
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import RunningSum, with_running_sums
from millrace.workspace import checkpoint

MIN_PROBABILITY = 1e-15
CLASS_METRICS = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "log_loss",
)


def _binary_scores(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    valid_df = df.where(column(label).isin(0, 1) & is_finite(score))
    is_positive = (column(label) == 1).alias("is_positive")
    return valid_df.select(*by, is_positive, column(score).alias("score"))


def _count_labels_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    return (
        _binary_scores(df, label, score, by)
        .groupBy(*by, "score")
        .agg(
            F.count_if("is_positive").alias("positives"),
            F.count_if(~F.col("is_positive")).alias("negatives"),
        )
    )


def _merge_partial_rank_stats(
    stats_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge partial rank statistics. Each row's positives also outrank all preceding negatives."""
    prior_negatives = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy(order_by)
    ) - F.col("negatives")
    wins = F.col("wins") + F.col("positives").cast("double") * prior_negatives
    return (
        stats_df.withColumn("wins", wins)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )


def _merge_partition_rank_stats() -> Column:
    """Return an aggregate expression equivalent to ``_merge_partial_rank_stats``.

    Expects each group to have at most one row per shuffle partition.
    """

    def merge_stats(acc: Column, stats: Column) -> Column:
        wins = acc.wins + stats.wins + stats.positives.cast("double") * acc.negatives
        counts = (
            (acc[name] + stats[name]).alias(name) for name in ("positives", "negatives")
        )
        return F.struct(*counts, wins.alias("wins"))

    sorted_stats = F.sort_array(
        F.collect_list(F.struct("slice", "positives", "negatives", "wins"))
    )
    initial_stats = F.expr("struct(0L AS positives, 0L AS negatives, 0D AS wins)")
    return F.aggregate(sorted_stats, initial_stats, merge_stats)


def _tied_pair_credit() -> Column:
    return 0.5 * F.col("positives") * F.col("negatives")


def _auc_from_rank_stats() -> Column:
    return F.try_divide("wins", F.col("positives").cast("double") * F.col("negatives"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, with half credit for ties. The AUC is null if a class is absent.

    Only rows with a 0/1 label and a finite score are included. Distinct scores are
    range-partitioned, and rank statistics are computed per partition and then merged.
    """
    counts_df = _count_labels_by_score(df, label, score, by).withColumn(
        "wins", _tied_pair_credit()
    )
    partitioned_df = counts_df.repartitionByRange(*by, "score").withColumn(
        "slice", F.spark_partition_id()
    )
    stats_df = _merge_partial_rank_stats(partitioned_df, [*by, "slice"], "score")
    merged_df = (
        stats_df.groupBy(*by)
        .agg(_merge_partition_rank_stats().alias("whole"))
        .select(*by, "whole.*")
    )
    return merged_df.select(
        *by, "positives", "negatives", _auc_from_rank_stats().alias("auc")
    )


def estimate_roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate the ROC AUC to within ``tolerance``, shuffling only quantile sketches.

    Each class is approximated by evenly spaced quantiles of its scores. This shifts its CDF by at
    most half the quantile spacing plus the sketch's rank error. The same bound applies to the AUC,
    regardless of ties or skew in the scores.
    """
    num_points = round(2 / tolerance)
    levels = constant(
        [(i + 0.5) / num_points for i in range(num_points)], "array<double>"
    )
    class_filters = {
        "positives": F.col("is_positive"),
        "negatives": ~F.col("is_positive"),
    }
    sketches_df = (
        _binary_scores(df, label, score, by)
        .groupBy(*by)
        .agg(
            F.struct(
                *(F.count_if(cond).alias(name) for name, cond in class_filters.items())
            ).alias("counts"),
            F.array(
                *(
                    F.percentile_approx(
                        F.when(cond, F.col("score")), levels, 10 * num_points
                    )
                    for cond in class_filters.values()
                )
            ).alias("quantiles"),
        )
    )
    keys = [*by, "counts"]
    quantiles_df = sketches_df.select(*keys, F.posexplode("quantiles")).select(
        *keys, (1 - F.col("pos")).alias("label"), F.explode("col").alias("score")
    )
    counts_df = _count_labels_by_score(quantiles_df, "label", "score", keys).withColumn(
        "wins", _tied_pair_credit()
    )
    merged_df = _merge_partial_rank_stats(counts_df, keys, "score")
    return merged_df.select(
        *by, "counts.*", _auc_from_rank_stats().alias("auc_estimate")
    )


def roc_curve(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct score as a threshold."""
    counts_df = checkpoint(_count_labels_by_score(df, label, score, by))
    totals_df = counts_df.groupBy(*by).agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
    )
    cumulative_df = with_running_sums(
        lookup_join(counts_df, checkpoint(totals_df), by),
        [*by, F.desc("score")],
        [
            RunningSum("true_positives", F.col("positives"), tuple(by)),
            RunningSum("false_positives", F.col("negatives"), tuple(by)),
        ],
    )
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    return cumulative_df.select(
        *by,
        F.col("score").alias("threshold"),
        true_positives,
        false_positives,
        F.try_divide(true_positives, "all_positives").alias("true_positive_rate"),
        F.try_divide(false_positives, "all_negatives").alias("false_positive_rate"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
    )


def argmax_class(probabilities: ColumnOrName) -> Column:
    """Return the zero-based index of the highest probability, breaking ties by lowest index."""
    probabilities = column(probabilities)
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def confusion_counts(
    df: DataFrame,
    actual: ColumnOrName,
    probabilities: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count and summed log loss per actual and predicted class.

    A row is included only if all its probabilities are finite and ``actual`` is a valid index.
    """
    actual = column(actual).cast("double")
    probabilities = column(probabilities)
    valid_df = df.where(
        F.forall(probabilities, is_finite)
        & (actual >= 0)
        & (actual < F.size(probabilities))
        & (actual == F.rint(actual))
    )
    y_true = actual.try_cast("int")
    loss = -F.log(F.greatest(F.get(probabilities, y_true), F.lit(MIN_PROBABILITY)))
    return valid_df.groupBy(
        *by,
        y_true.alias("actual_class"),
        argmax_class(probabilities).alias("predicted_class"),
    ).agg(F.count("*").alias("example_count"), F.sum(loss).alias("summed_loss"))


def class_metrics(
    df: DataFrame,
    actual: ColumnOrName,
    probabilities: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute accuracy, log loss, and support-weighted precision, recall and F1."""
    count = F.col("example_count")
    y_true = F.col("actual_class")
    y_pred = F.col("predicted_class")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    per_class_df = (
        confusion_counts(df, actual, probabilities, by)
        .withColumn("class_no", F.explode(F.array_distinct(F.array(y_true, y_pred))))
        .groupBy(*by, "class_no")
        .agg(
            sum_if(y_true == F.col("class_no"), count).alias("size"),
            sum_if(y_pred == F.col("class_no"), count).alias("guesses"),
            sum_if(y_true == y_pred, count).alias("hits"),
            sum_if(y_true == F.col("class_no"), F.col("summed_loss")).alias(
                "summed_loss"
            ),
        )
    )
    support = F.col("size")
    predicted_count = F.col("guesses")
    true_positives = F.col("hits")

    def weighted_avg(dividend: Column, divisor: Column) -> Column:
        return F.sum(
            support * F.coalesce(F.try_divide(dividend, divisor), F.lit(0))
        ) / F.sum(support)

    return per_class_df.groupBy(*by).agg(
        F.sum(support).alias("example_count"),
        (F.sum(true_positives) / F.sum(support)).alias("accuracy"),
        weighted_avg(true_positives, predicted_count).alias("weighted_precision"),
        weighted_avg(true_positives, support).alias("weighted_recall"),
        weighted_avg(2 * true_positives, support + predicted_count).alias(
            "weighted_f1"
        ),
        (F.sum("summed_loss") / F.sum(support)).alias("log_loss"),
    )


def regression_error(
    df: DataFrame, actual: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MSE and RMSE over rows where both the actual and predicted values are finite."""
    error = F.when(
        is_finite(actual) & is_finite(prediction), column(actual) - column(prediction)
    )
    return df.groupBy(*by).agg(
        F.count(error).alias("example_count"),
        F.count_if(error.isNull()).alias("skipped_count"),
        F.avg(error * error).alias("mse"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def compare_versions(
    df: DataFrame, model: str, version: str, example: str, prediction: str
) -> DataFrame:
    """Compare each model version with the previous one, given one prediction per example.

    Each example's predictions are compared in version order, which partitions the work by example
    and avoids a self-join. Comparisons between non-consecutive versions are then discarded.
    """
    example_window = Window.partitionBy(model, example).orderBy(version)
    difference = F.abs(
        column(prediction) - F.lag(column(prediction)).over(example_window)
    )
    diffs_df = (
        df.select(
            model,
            column(version).alias("new_version"),
            F.lag(version).over(example_window).alias("seen_before_by"),
            difference.alias("difference"),
        )
        .groupBy(model, "new_version", "seen_before_by")
        .agg(
            F.count("*").alias("examples"),
            F.count_if(F.col("difference") != 0).alias("differing"),
            F.max("difference").alias("difference"),
        )
    )
    version_window = Window.partitionBy(model).orderBy(
        F.col("new_version").cast("bigint")
    )
    preceding_window = version_window.rangeBetween(Window.unboundedPreceding, -1)
    version_pairs_df = (
        diffs_df.withColumn(
            "answered", F.sum("examples").over(version_window.rangeBetween(0, 0))
        )
        .withColumn(
            "old", F.max(F.struct("new_version", "answered")).over(preceding_window)
        )
        .where(F.col("old").isNotNull())
    )

    def get_overlap_stat(name: str) -> Column:
        return F.max(
            F.when(F.col("seen_before_by") == F.col("old.new_version"), F.col(name))
        )

    shared_count = F.coalesce(get_overlap_stat("examples"), F.lit(0))
    return version_pairs_df.groupBy(model, "new_version").agg(
        F.max("old.new_version").alias("old_version"),
        shared_count.alias("shared_examples"),
        (F.max("old.answered") - shared_count).alias("only_old"),
        (F.max("answered") - shared_count).alias("only_new"),
        F.coalesce(get_overlap_stat("differing"), F.lit(0)).alias("differing_examples"),
        get_overlap_stat("difference").alias("max_abs_difference"),
    )
