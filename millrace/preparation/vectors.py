"""Sparse feature vectors stored as arrays of (``index``, ``value``) entries sorted by index.

Unlike Spark ML vectors, these arrays can be built and read with SQL expressions, and they have
the 64-bit indices needed to one-hot encode free text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.columns import column, constant, quote_name
from millrace.preparation.stages import Stage

ENTRIES_TYPE = "array<struct<index:bigint,value:double>>"
SPARSE_VECTOR_TYPE = 0


def make_entry(index: Column, value: Column) -> Column:
    """Build the (``index``, ``value``) struct for one sparse vector entry."""
    return F.struct(
        index.cast("bigint").alias("index"), value.cast("double").alias("value")
    )


def empty_entries() -> Column:
    """Return an empty entry array, which represents the zero vector."""
    return F.array().cast(ENTRIES_TYPE)


def read_entries(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of vectors to COO format: row indices, feature indices and values."""
    indices, values = (field.to_numpy() for field in vectors.flatten().flatten())
    return np.repeat(np.arange(len(vectors)), vectors.value_lengths()), indices, values


def to_ml_vector(entries: Column, size: int) -> Column:
    """Convert an entry array to a sparse Spark ML vector.

    Spark SQL has no vector constructor, but ``from_json`` can build one without a Python worker.
    """
    vector = F.struct(
        F.lit(SPARSE_VECTOR_TYPE).alias("type"),
        F.lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def from_ml_vector(sparse_vector: Column) -> Column:
    """Convert a sparse Spark ML vector to an entry array."""
    vector_struct = F.unwrap_udt(sparse_vector)
    return F.arrays_zip(vector_struct["indices"], vector_struct["values"]).cast(
        ENTRIES_TYPE
    )


@dataclass(frozen=True, eq=False)
class StandardizeBlocks(Stage):
    """Standardizes each feature of fixed-width vector columns using its training mean and variance.

    Only stored entries are scaled, to preserve sparsity. A missing entry represents the
    standardized value of zero, ``-mean / stddev``.
    """

    means: Mapping[str, Sequence[float]]
    deviations: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, train_df: DataFrame, widths: Mapping[str, int]) -> "StandardizeBlocks":
        """Compute per-feature means and standard deviations, treating missing entries as zeros."""
        names, row_count = list(widths), train_df.count()
        means = {name: [0.0] * width for name, width in widths.items()}
        stddevs = {name: [1.0] * width for name, width in widths.items()}
        stats_df = (
            train_df.select(
                F.posexplode(F.array(*map(column, names))).alias("block", "entries")
            )
            .select("block", F.inline("entries"))
            .groupBy("block", "index")
            .agg(F.count("*"), F.avg("value"), F.var_pop("value"))
        )
        for block, index, count, mean, variance in stats_df.collect():
            density = count / row_count
            means[names[block]][index] = density * mean
            total_variance = density * variance + density * (1 - density) * mean**2
            stddevs[names[block]][index] = math.sqrt(total_variance) or 1.0
        return cls(means, stddevs)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self._scaled(name) for name in self.means})

    def _scaled(self, name: str) -> Column:
        means = constant(self.means[name], "array<double>")
        stddevs = constant(self.deviations[name], "array<double>")

        def scale_entry(entry: Column) -> Column:
            index = entry["index"].cast("int")
            return make_entry(index, (entry["value"] - means[index]) / stddevs[index])

        return F.transform(column(name), scale_entry)


@dataclass(frozen=True, eq=False)
class FeatureAssembler(Stage):
    """Concatenates numeric columns, then fixed-width vector columns, into a ``features`` vector."""

    numbers: Sequence[str]
    widths: Mapping[str, int]

    @property
    def size(self) -> int:
        """The length of the assembled vector."""
        return len(self.numbers) + sum(self.widths.values())

    def source_of(self, index: Column) -> Column:
        """Return the source column name for an index of the assembled vector."""
        sources = [
            F.get(constant(list(self.numbers), "array<string>"), index.try_cast("int"))
        ]
        end = len(self.numbers)
        for name, width in self.widths.items():
            end += width
            sources.append(F.when(index < end, name))
        return F.coalesce(*sources)

    def transform(self, df: DataFrame) -> DataFrame:
        numeric_entries = ", ".join(
            f"struct({index}L AS index, double({quote_name(name)}) AS value)"
            for index, name in enumerate(self.numbers)
        )
        exprs = [f"CAST(array({numeric_entries}) AS {ENTRIES_TYPE})"]
        offset = len(self.numbers)
        for name, width in self.widths.items():
            shifted_entry = (
                f"struct(stored.index + {offset}L AS index, stored.value AS value)"
            )
            exprs.append(f"transform({quote_name(name)}, stored -> {shifted_entry})")
            offset += width
        return df.withColumn("features", F.expr(f"concat({', '.join(exprs)})"))
