"""Run log queries. Metrics and parameters are extracted within each row, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import is_finite, parse_double
from millrace.functions.times import epoch_micros
from millrace.operators.ordering import top_n_per_group

MIN_CORRELATED_TRIALS = 3


def _metric_entries(name: str) -> Column:
    """Return a run's finite entries for a metric as structs sortable by step, time and value."""
    entries = F.filter(
        "metrics",
        lambda entry: (entry.metric_name == name) & is_finite(entry.metric_value),
    )
    fields = "step", "logged_at", "metric_value"
    return F.transform(
        entries, lambda entry: F.struct(*(entry[key].alias(key) for key in fields))
    )


def latest_metric(name: str) -> Column:
    """Return a run's latest finite value for a metric, ordered by step, timestamp, then value."""
    return F.array_max(_metric_entries(name)).metric_value


def metric_history(runs_df: DataFrame, name: str) -> DataFrame:
    """Return a metric's value per run and step, keeping the latest entry for duplicate steps."""
    history = F.col("history")
    deduplicated = F.filter(
        history,
        lambda entry, index: ~entry.step.eqNullSafe(F.get(history, index + 1).step),
    )
    return (
        runs_df.select("run_id", F.sort_array(_metric_entries(name)).alias("history"))
        .select("run_id", F.inline(deduplicated))
        .where(F.col("step").isNotNull())
        .select("run_id", "step", F.col("metric_value").alias(name))
    )


def param(name: str) -> Column:
    """Return the string value of a run's first parameter with the given name."""
    return F.get(
        F.filter("params", lambda entry: entry.param_name == name), 0
    ).param_value


def _newest_first() -> list[Column]:
    return [(-epoch_micros("start_time")).alias("age"), F.col("run_id")]


def best_run_by(score_col: str, *extra_cols: str) -> Column:
    """Build an aggregate expression that selects the run with the highest ``score_col``.

    Ties are broken by latest start time, then lowest run ID. The resulting struct includes
    ``run_id`` and the columns named by ``score_col`` and ``extra_cols``.
    """
    return F.min(
        F.struct(
            (-F.col(score_col)).alias("shortfall"),
            *_newest_first(),
            score_col,
            *extra_cols,
        )
    )


def latest_runs(runs_df: DataFrame, run_name: str, metric_name: str) -> DataFrame:
    """Return each experiment's latest run named exactly ``run_name``, with the given metric."""
    latest_run = F.min(
        F.struct(
            *_newest_first(),
            "start_time",
            "status",
            latest_metric(metric_name).alias("value"),
        )
    )
    return (
        runs_df.where(F.col("run_name") == run_name)
        .groupBy("experiment_id")
        .agg(latest_run.alias("run"), F.count("*").alias("matching_runs"))
        .select(
            "experiment_id",
            "run.run_id",
            "run.start_time",
            "run.status",
            "matching_runs",
            F.col("run.value").alias(metric_name),
        )
    )


def top_runs(
    runs_df: DataFrame, metric_name: str, n: int, params: Sequence[str]
) -> DataFrame:
    """Return each experiment's top ``n`` runs by a metric with ``params``, newest first on ties."""
    scored_runs_df = runs_df.select(
        "experiment_id",
        "run_id",
        "start_time",
        latest_metric(metric_name).alias(metric_name),
        *(param(name).alias(name) for name in params),
    ).dropna(subset=[metric_name])
    order_by = [F.desc(metric_name), F.desc("start_time"), "run_id"]
    top_df = top_n_per_group(scored_runs_df, ["experiment_id"], order_by, n, "run_rank")
    return top_df.select(
        "experiment_id", "run_rank", "run_id", "start_time", metric_name, *params
    )


def get_best_trial_no(runs_df: DataFrame, sweep_run_id: str, metric_name: str) -> int:
    """Return the ``trial_no`` of a sweep's highest-scoring trial, preferring the latest on ties."""
    trial_no = param("trial_no").cast("int")
    trials_df = runs_df.where(F.col("parent_run_id") == sweep_run_id)
    best_trial = (
        trials_df.orderBy(latest_metric(metric_name).desc(), trial_no.desc())
        .select(trial_no)
        .first()
    )
    if best_trial is None:
        raise LookupError(f"run {sweep_run_id} has no trials")
    return best_trial[0]


def compare_trials(runs_df: DataFrame, metric_name: str) -> DataFrame:
    """Return each numeric parameter's best-trial value and correlation with the metric, per sweep.

    The Pearson correlation is null if there are too few trials or either variable is constant.
    """
    deduplicated_params = F.filter(
        "params",
        lambda entry, index: F.array_position("params.param_name", entry.param_name)
        == index + 1,
    )
    trial_params_df = (
        runs_df.where(F.col("parent_run_id").isNotNull())
        .withColumn("score", latest_metric(metric_name))
        .select(
            "parent_run_id",
            "run_id",
            "start_time",
            "score",
            F.inline(deduplicated_params),
        )
        .withColumn("value", parse_double("param_value"))
        .dropna(subset=["score", "value"])
    )
    can_correlate = (
        (F.count("*") >= MIN_CORRELATED_TRIALS)
        & (F.min("value") < F.max("value"))
        & (F.min("score") < F.max("score"))
    )
    # Spark's built-in corr raises on a constant column instead of returning null.
    correlation = F.try_divide(
        F.covar_pop("value", "score"), F.stddev_pop("value") * F.stddev_pop("score")
    )
    best_trial = best_run_by("score", "value")
    return trial_params_df.groupBy("parent_run_id", "param_name").agg(
        F.count("*").alias("trial_count"),
        best_trial["score"].alias(f"best_{metric_name}"),
        best_trial["value"].alias("best_value"),
        F.when(can_correlate, F.round(correlation, 9)).alias("correlation"),
    )
