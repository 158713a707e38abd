"""Model registry: named models, their versions and their lifecycle stages."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.times import utc_now
from millrace.sources.tables import create_local_df
from millrace.tracking import stage_log
from millrace.tracking.packaging import PackagedModel
from millrace.tracking.runs import Tracker
from millrace.tracking.stage_log import EVENT_SCHEMA, NO_STAGE, PRODUCTION, STAGES
from millrace.workspace import materialize

LATEST = "latest"
TRANSITION_SCHEMA = "model_name string, model_version int, stage string, run_id string, changed_at timestamp_ntz"


class ModelVersion(NamedTuple):
    """A version of a registered model."""

    name: str
    version: int
    stage: str
    run_id: str


class Registry:
    """A log of stage transitions for a tracker's models. Concurrent writers are not supported."""

    def __init__(self, tracker: Tracker):
        self.tracker = tracker
        self.spark = tracker.spark
        self._log = f"{tracker.location}/registry"

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Registry":
        """Create an empty registry and run log that are deleted when the application exits."""
        return cls(Tracker.temporary(spark))

    def events(self) -> DataFrame:
        """Return a snapshot of the event log."""
        if not storage.exists(self.spark, self._log):
            return create_local_df(self.spark, [], EVENT_SCHEMA)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self._log)

    def start_from(self, events_df: DataFrame) -> None:
        """Initialize a new registry with a copy of another registry's event log."""
        events_df.write.parquet(self._log)

    def versions(self, name: str) -> DataFrame:
        """Return each version of a model with its current stage and run ID."""
        return stage_log.current_versions(
            self.events().where(F.col("model_name") == name)
        )

    def register(self, name: str, run_id: str) -> ModelVersion:
        """Register a run's model as the next version of ``name``."""
        if not storage.exists(self.spark, self.tracker.artifact_path(run_id)):
            raise ValueError(f"run {run_id} has no model")
        version_col = F.when(F.col("model_name") == name, stage_log.version_number())
        max_version, last_event_id = (
            self.events().agg(F.max(version_col), F.max("event_id")).first()
        )
        return self._record(
            ModelVersion(name, (max_version or 0) + 1, NO_STAGE, run_id), last_event_id
        )

    def move(self, name: str, version: int, stage: str) -> ModelVersion:
        """Transition an existing model version to the given stage."""
        updated_version = self.resolve(name, version)._replace(
            stage=_resolve_stage(stage)
        )
        return self._record(updated_version, self._last_event())

    def resolve(self, name: str, selector: int | str = LATEST) -> ModelVersion:
        """Resolve a version number, a stage or 'latest' to the highest matching version."""
        versions_df = self.versions(name)
        if str(selector).isdecimal():
            versions_df = versions_df.where(F.col("model_version") == int(selector))
        elif selector != LATEST:
            versions_df = versions_df.where(
                stage_log.in_stage(_resolve_stage(selector))
            )
        row = versions_df.orderBy(F.desc("model_version")).first()
        if row is None:
            raise LookupError(f"model {name} has no version {selector}")
        return ModelVersion(name, row.model_version, row.stage, row.run_id)

    def load(self, name: str, selector: int | str = LATEST) -> PackagedModel:
        """Load the model version selected by ``resolve``."""
        return self.tracker.load_model(self.resolve(name, selector).run_id)

    def load_address(self, model_uri: str) -> PackagedModel:
        """Load a model by URI: 'runs:/<run id>/<folder>' or 'models:/<name>/<version or stage>'."""
        uri_match = re.fullmatch(r"(runs|models):/(.+)/([^/]+)", model_uri)
        if not uri_match:
            raise ValueError(f"not a model address: {model_uri}")
        loader = self.tracker.load_model if uri_match[1] == "runs" else self.load
        return loader(uri_match[2], uri_match[3])

    def promote_best(self, runs_df: DataFrame, metric_name: str) -> DataFrame:
        """Replace each production model with its experiment's best run, if that run scores higher.

        Return the resulting stage transitions.
        """
        transitions_df = materialize(
            stage_log.plan_promotions(self.events(), runs_df, metric_name, utc_now())
        )
        self._append(transitions_df, self._last_event())

        promoted_df = transitions_df.where(
            (F.col("stage") == PRODUCTION)
            & (F.col("model_version") <= stage_log.MAX_VERSION)
        )
        serving_df = stage_log.model_states(self.events()).select(
            "model_name", F.col("production_version").alias("model_version")
        )
        if stale := promoted_df.join(
            serving_df, serving_df.columns, "left_anti"
        ).first():
            raise RuntimeError(
                f"{stale.model_name} does not serve version {stale.model_version}"
            )
        return transitions_df.drop("changed_at")

    def _last_event(self) -> int | None:
        return self.events().agg(F.max("event_id")).first()[0]

    def _record(self, version: ModelVersion, last_event_id: int | None) -> ModelVersion:
        self._append(
            create_local_df(self.spark, [(*version, utc_now())], TRANSITION_SCHEMA),
            last_event_id,
        )
        return version

    def _append(self, transitions_df: DataFrame, last_event_id: int | None) -> None:
        events_df = transitions_df.select(
            (F.monotonically_increasing_id() + ((last_event_id or 0) + 1)).alias(
                "event_id"
            ),
            "model_name",
            F.col("model_version").cast("string"),
            "stage",
            "run_id",
            "changed_at",
        )
        events_df.write.mode("append").parquet(self._log)


def _resolve_stage(name: str) -> str:
    for stage in STAGES:
        if stage.lower() == name.lower():
            return stage
    raise ValueError(f"unknown stage {name}; the stages are {', '.join(STAGES)}")
