"""Save fitted objects to a directory and load them back.

Plain values are stored in one JSON file and arrays in one NumPy archive. Spark writes DataFrames
as Parquet and Spark ML models in their native format. Nothing is pickled.
"""

import importlib
import io
from dataclasses import dataclass, fields
from typing import Any, Self

import numpy as np
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace import storage

DESCRIPTION_FILE = "description.json"
ARRAYS_FILE = "arrays.npz"


@dataclass(frozen=True, eq=False)
class Saved:
    """Base class for dataclasses that are serialized field by field."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. The description file is written last as a completion marker."""
        serializer = _Serializer(path)
        description = serializer.describe(self)
        if serializer.arrays:
            archive = io.BytesIO()
            np.savez(archive, **serializer.arrays)
            storage.write_bytes(spark, f"{path}/{ARRAYS_FILE}", archive.getvalue())
        storage.write_json(spark, f"{path}/{DESCRIPTION_FILE}", description)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an instance of this class from a directory written by ``save``."""
        instance = _Deserializer(spark, path).build(
            storage.read_json(spark, f"{path}/{DESCRIPTION_FILE}")
        )
        if not isinstance(instance, cls):
            raise ValueError(
                f"{path} holds a {type(instance).__name__}, not a {cls.__name__}"
            )
        return instance


def _qualified_class_name(value: Any) -> str:
    return f"{type(value).__module__}:{type(value).__name__}"


def _resolve_class(qualified_name: str, base_class: type) -> type:
    module_name, _, class_name = qualified_name.partition(":")
    resolved_class = getattr(importlib.import_module(module_name), class_name)
    if not (
        isinstance(resolved_class, type) and issubclass(resolved_class, base_class)
    ):
        raise ValueError(f"{qualified_name} is not a {base_class.__name__}")
    return resolved_class


class _Serializer:
    def __init__(self, path: str):
        self.path = path
        self.arrays: dict[str, np.ndarray] = {}
        self.parts = 0

    def _next_name(self, prefix: str) -> str:
        self.parts += 1
        return f"{prefix}_{self.parts}"

    def describe(self, value: Any) -> Any:
        match value:
            case Saved():
                field_names = [field.name for field in fields(value)]
                field_specs = {
                    name: self.describe(getattr(value, name)) for name in field_names
                }
                return {"object": _qualified_class_name(value), "fields": field_specs}
            case DataFrame():
                name = self._next_name("table")
                value.write.parquet(f"{self.path}/{name}")
                return {"table": name, "schema": value.schema.jsonValue()}
            case MLWritable():
                name = self._next_name("model")
                value.save(f"{self.path}/{name}")
                return {"model": name, "class": _qualified_class_name(value)}
            case np.ndarray():
                name = self._next_name("array")
                self.arrays[name] = value
                return {"array": name}
            case dict():
                return {
                    "entries": {key: self.describe(item) for key, item in value.items()}
                }
            case list() | tuple():
                return [self.describe(item) for item in value]
        return value


class _Deserializer:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.arrays = None

    def build(self, description: Any) -> Any:
        match description:
            case {"object": name, "fields": field_specs}:
                kwargs = {key: self.build(spec) for key, spec in field_specs.items()}
                return _resolve_class(name, Saved)(**kwargs)
            case {"table": name, "schema": schema}:
                reader = self.spark.read.schema(StructType.fromJson(schema))
                return reader.parquet(f"{self.path}/{name}")
            case {"model": name, "class": class_name}:
                return _resolve_class(class_name, MLReadable).load(
                    f"{self.path}/{name}"
                )
            case {"array": name}:
                if self.arrays is None:
                    archive = storage.read_bytes(
                        self.spark, f"{self.path}/{ARRAYS_FILE}"
                    )
                    self.arrays = np.load(io.BytesIO(archive))
                return self.arrays[name]
            case {"entries": entries}:
                return {key: self.build(item) for key, item in entries.items()}
            case list():
                return [self.build(item) for item in description]
        return description
