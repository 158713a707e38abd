"""Derive the state of all registered models from the stage transition log.

The log is append-only and may contain duplicate or late-arriving events, so every result is an
aggregate that is unaffected by event order or duplicates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.features.keys import get_latest_per_key
from millrace.functions.times import utc_literal
from millrace.operators.joins import lookup_join
from millrace.tracking.search import best_run_by, latest_metric
from millrace.workspace import materialize

EVENT_SCHEMA = (
    "event_id bigint, model_name string, model_version string, stage string, run_id string, "
    "changed_at timestamp_ntz"
)
NO_STAGE, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)
MAX_VERSION = 999_999_999


def version_number() -> Column:
    """Parse an event's version as an integer, returning null unless it is one to nine digits."""
    raw_version = F.col("model_version")
    return F.when(raw_version.rlike(r"\A[0-9]{1,9}\z"), raw_version.try_cast("int"))


def in_stage(stage: str) -> Column:
    """Check whether an event's stage matches ``stage``, ignoring ASCII case."""
    return F.col("stage").rlike(rf"(?i)\A{stage}\z")


def latest_versions(events_df: DataFrame) -> DataFrame:
    """Return each model's highest version (at least 1) and its distinct version count."""
    versions_df = events_df.select(
        "model_name", version_number().alias("version")
    ).distinct()
    return versions_df.groupBy("model_name").agg(
        F.greatest(F.max("version"), F.lit(1)).alias("latest_version"),
        F.count("version").alias("version_count"),
    )


def current_versions(events_df: DataFrame) -> DataFrame:
    """Return the latest event for each valid model version, with the version cast to an integer."""
    valid_df = events_df.withColumn("model_version", version_number()).dropna(
        subset=["model_version"]
    )
    return get_latest_per_key(
        valid_df, ["model_name", "model_version"], ["changed_at", "event_id"]
    )


def model_states(events_df: DataFrame) -> DataFrame:
    """Return each model's version counts by stage and its serving (highest production) version."""
    serving = F.max(
        F.when(in_stage(PRODUCTION), F.struct("model_version", "run_id", "changed_at"))
    )
    return (
        current_versions(events_df)
        .groupBy("model_name")
        .agg(
            F.count_if(in_stage(PRODUCTION)).alias("production_count"),
            F.count_if(in_stage(STAGING)).alias("staging_count"),
            F.count_if(in_stage(ARCHIVED)).alias("archived_count"),
            serving["model_version"].alias("production_version"),
            serving["run_id"].alias("run_id"),
            serving["changed_at"].alias("promoted_at"),
            F.max("model_version").alias("greatest_version"),
        )
    )


def production_models(events_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each model's serving version with the experiment ID and status of its source run."""
    states_df = materialize(model_states(events_df).drop("greatest_version"), "models")
    run_info_df = runs_df.select(
        "run_id", "experiment_id", F.col("status").alias("run_status")
    )
    return lookup_join(states_df, run_info_df, ["run_id"])


def plan_promotions(
    events_df: DataFrame, runs_df: DataFrame, metric_name: str, now: datetime
) -> DataFrame:
    """Plan stage transitions for production models outperformed by their experiment's best run.

    Each such model gets two transitions: the serving version is archived, and the best run is
    promoted to production as the next version. Neither predates the event it supersedes.
    """
    scored_runs_df = materialize(
        runs_df.select(
            "run_id",
            "experiment_id",
            "start_time",
            latest_metric(metric_name).alias("score"),
        ),
        "runs",
    )
    challengers_df = (
        scored_runs_df.dropna(subset=["score"])
        .groupBy("experiment_id")
        .agg(best_run_by("score").alias("challenger"))
    )
    serving_df = materialize(
        model_states(events_df).dropna(subset=["run_id"]), "models"
    )
    champions_df = lookup_join(
        serving_df, scored_runs_df.drop("start_time"), ["run_id"], "inner"
    )
    outperformed_df = lookup_join(
        champions_df, materialize(challengers_df), ["experiment_id"], "inner"
    ).where(F.col("score").isNull() | (F.col("score") < F.col("challenger.score")))

    def build_transition(
        stage: str, version: Column, run_id_col: str, score_col: str
    ) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            version.alias("model_version"),
            F.col(run_id_col).alias("run_id"),
            F.col(score_col).alias(metric_name),
        )

    transitions = F.array(
        build_transition(ARCHIVED, F.col("production_version"), "run_id", "score"),
        build_transition(
            PRODUCTION,
            F.col("greatest_version") + 1,
            "challenger.run_id",
            "challenger.score",
        ),
    )
    changed_at = F.greatest("promoted_at", utc_literal(now)).alias("changed_at")
    return outperformed_df.select("model_name", F.inline(transitions), changed_at)
