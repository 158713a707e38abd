"""Base classes for fitted preprocessing stages and models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from millrace.persistence import Saved
from millrace.workspace import create_scratch_folder

Fitted = TypeVar("Fitted", bound="Stage")


@dataclass(frozen=True, eq=False)
class Stage(Saved, ABC):
    """A fitted, persistable transformer that processes each row independently."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Return the input rows with columns replaced or added."""


@dataclass(frozen=True, eq=False)
class StagePipeline(Stage):
    """Applies a sequence of stages in order."""

    stages: Sequence[Stage]

    def transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df


def kept(spark: SparkSession, stage: Fitted, path: str | None = None) -> Fitted:
    """Save and reload a fitted stage, so the result matches what later batches will load.

    If no path is given, the stage is saved to a scratch folder.
    """
    path = path or create_scratch_folder(spark, "fitted").path
    stage.save(spark, path)
    return type(stage).load(spark, path)
