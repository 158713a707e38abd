"""Helpers for materializing intermediate job steps and fitting small models on bounded samples."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.llm.batches import SLICE_BYTES, releasing
from millrace.plans.scopes import session_options
from millrace.workspace import materialize

_STEP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default batch is 10,000 texts, which both the JVM and the Python worker hold in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 7 // 8),
}


def step(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes use small Arrow batches and clean up their shuffle files."""
    return session_options(spark, _STEP_OPTIONS)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage as a single ``step``.

    Downstream steps read the stored table, so losing an executor never triggers recomputation.
    """
    with step(df.sparkSession):
        return materialize(df, label)


def fit_on_sample(
    sample: DataFrame, max_bytes: int, fit: Callable[[pa.Table], dict[str, bytes]]
) -> dict[str, bytes]:
    """Fit a model on a ``bottom_k_sample`` in a single task and return its serialized artifacts.

    Rows are taken in ascending ``draw`` order, skipping any whose full text would exceed the
    remaining ``max_bytes`` budget.
    """
    schema = to_arrow_schema(sample.schema)

    @releasing
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected, remaining_bytes = [], max_bytes
        for batch in batches:
            mask = []
            for size in pc.binary_length(batch["text"]).fill_null(0).to_pylist():
                mask.append(size <= remaining_bytes)
                remaining_bytes -= size * mask[-1]
            selected.append(batch.filter(pa.array(mask, pa.bool_())).cast(schema))
        artifacts = fit(pa.Table.from_batches(selected, schema))
        yield pa.record_batch(
            {"name": list(artifacts), "content": list(artifacts.values())}
        )

    rows = (
        sample.coalesce(1)
        .mapInArrow(fit_partition, "name string, content binary")
        .collect()
    )
    return {name: bytes(content) for name, content in rows} or fit(schema.empty_table())
