"""Training run tracking. Each run has a row in the run log and a directory of artifacts."""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace import storage
from millrace.functions.times import utc_now
from millrace.persistence import Saved
from millrace.sources.tables import create_local_df
from millrace.tracking.packaging import PackagedModel
from millrace.workspace import create_scratch_folder

RUN_SCHEMA = (
    "run_id string, experiment_id bigint, parent_run_id string, run_name string, status string, "
    "start_time timestamp_ntz, end_time timestamp_ntz, "
    "params array<struct<param_name:string,param_value:string>>, "
    "metrics array<struct<metric_name:string,metric_value:double,step:bigint,"
    "logged_at:timestamp_ntz>>"
)
MODEL = "model"


class Run:
    """An active training run."""

    def __init__(
        self, tracker: "Tracker", name: str, parent: "Run | None", run_id: str = ""
    ):
        self.tracker = tracker
        self.name = name
        self.parent = parent
        self.run_id = run_id or uuid.uuid4().hex
        self.status = "RUNNING"
        self.start_time = utc_now()
        self.end_time: datetime | None = None
        self.params: dict[str, str] = {}
        self.metrics: list[tuple[str, float, int, datetime]] = []

    def log_params(self, params: Mapping[str, Any]) -> None:
        """Log parameters as strings."""
        self.params.update({name: str(value) for name, value in params.items()})

    def log_metrics(self, metrics: Mapping[str, float | None], step: int = 0) -> None:
        """Log metrics, skipping ``None`` values."""
        now = utc_now()
        self.metrics += [
            (name, float(value), step, now)
            for name, value in metrics.items()
            if value is not None
        ]

    def log_model(self, model: Saved, name: str = MODEL) -> None:
        """Save a model as a run artifact."""
        model.save(self.tracker.spark, self.tracker.artifact_path(self.run_id, name))

    def log_table(self, df: DataFrame, name: str) -> None:
        """Save a DataFrame as a run artifact in Parquet format."""
        df.write.parquet(self.tracker.artifact_path(self.run_id, name))

    def row(self) -> tuple:
        """Return the run as a tuple matching ``RUN_SCHEMA``."""
        return (
            self.run_id,
            self.tracker.experiment_id,
            self.parent and self.parent.run_id,
            self.name,
            self.status,
            self.start_time,
            self.end_time,
            list(self.params.items()),
            self.metrics,
        )


class Tracker:
    """Stores the run log and run artifacts under one root directory."""

    def __init__(self, spark: SparkSession, location: str, experiment_id: int = 0):
        self.spark = spark
        self.location = location
        self.experiment_id = experiment_id
        self._log = f"{location}/runs"
        self._lock = threading.Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Tracker":
        """Create an empty tracker whose data is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "tracking").path)

    @contextmanager
    def start_run(self, name: str, parent: Run | None = None) -> Iterator[Run]:
        """Start a run and log it when the ``with`` block exits; an exception marks it as failed."""
        run, status = Run(self, name, parent), "FINISHED"
        try:
            yield run
        except BaseException as error:
            status = "FAILED" if isinstance(error, Exception) else "KILLED"
            raise
        finally:
            self.end_run(run, status)

    def end_run(self, run: Run, status: str) -> None:
        """Set a run's final status and end time, and append it to the log."""
        run.status, run.end_time = status, utc_now()
        self.append(create_local_df(self.spark, [run.row()], RUN_SCHEMA))

    def append(self, runs_df: DataFrame) -> None:
        """Append completed runs to the log. Writes to the same directory must be serialized."""
        with self._lock:
            runs_df.write.mode("append").parquet(self._log)

    def runs(self) -> DataFrame:
        """Return a snapshot of the run log."""
        if not storage.exists(self.spark, self._log):
            return create_local_df(self.spark, [], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(self._log)

    def artifact_path(self, run_id: str, name: str = MODEL) -> str:
        """Return the directory of a run artifact."""
        return f"{self.location}/artifacts/{run_id}/{name}"

    def load_model(self, run_id: str, name: str = MODEL) -> PackagedModel:
        """Load a run's model from storage."""
        return PackagedModel.load(self.spark, self.artifact_path(run_id, name))
