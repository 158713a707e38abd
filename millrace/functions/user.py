"""Python and pandas UDF helpers for logic that built-in Spark expressions do not cover."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, NullType, StructType

from millrace.functions.columns import column

TYPE_INFERENCE_ROWS = 1000


class ScalarFunction:
    """A scalar UDF that can be used in column expressions and in Spark SQL.

    With ``batched=True``, it runs as a vectorized pandas UDF and receives a Series per argument.
    Otherwise it is called once per row, which is much slower. Keyword arguments are constants
    passed through unchanged; non-column positional arguments become literal columns.
    """

    def __init__(
        self, func: Callable, return_type: DataType | str, batched: bool = False
    ):
        self.name = func.__name__
        self._function = func
        self._result_type = return_type
        self._batched = batched

    def _udf(self, kwargs: dict[str, Any]) -> Callable[..., Column]:
        func = self._function

        def wrapper(*args):
            return func(*args, **kwargs)

        if self._batched:
            return F.pandas_udf(wrapper, self._result_type)
        return F.udf(wrapper, self._result_type, useArrow=True)

    def __call__(self, *args: Any, **kwargs: Any) -> Column:
        return self._udf(kwargs)(*map(F.lit, args))

    def register(
        self, spark: SparkSession, name: str | None = None, /, **kwargs: Any
    ) -> None:
        """Register the function as a Spark SQL UDF, with ``kwargs`` bound as constants."""
        spark.udf.register(name or self.name, self._udf(kwargs))


def scalar_function(
    return_type: DataType | str, batched: bool = False
) -> Callable[[Callable], ScalarFunction]:
    """Return a decorator that wraps a function in a ``ScalarFunction`` with this return type."""
    return lambda func: ScalarFunction(func, return_type, batched)


def predict_with(
    predict: Callable[[pd.DataFrame], Any],
    input_cols: Sequence[str],
    return_type: str = "double",
) -> Column:
    """Score rows with a model that maps a pandas DataFrame of inputs to one value per row."""

    @F.pandas_udf(return_type)
    def predict_udf(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(predict(batch))

    return predict_udf(F.struct(*map(column, input_cols)))


def map_series(
    df: DataFrame,
    func: Callable[[pd.Series], pd.Series],
    columns: Sequence[str],
    return_type: DataType | str | None = None,
) -> DataFrame:
    """Replace each of ``columns`` with the result of an element-wise pandas function.

    If ``return_type`` is omitted, it is inferred by applying the function to a sample of the
    column's non-null values. Aggregating functions are rejected because they would only see one
    batch at a time; use ``millrace.operators.statistics`` to aggregate entire columns.
    """

    def apply_elementwise(values: pd.Series) -> pd.Series:
        result = func(values)
        if not isinstance(result, pd.Series) or len(result) != len(values):
            raise ValueError(
                "the function must return one value for each value it is given"
            )
        return result

    def infer_type(name: str) -> DataType:
        non_null_df = df.select(column(name)).where(column(name).isNotNull())
        sample = non_null_df.limit(TYPE_INFERENCE_ROWS).toArrow().column(0).to_pandas()
        inferred_type = from_arrow_type(
            pa.Array.from_pandas(apply_elementwise(sample)).type
        )
        if isinstance(inferred_type, NullType):
            raise ValueError(
                f"cannot infer a result type from column {name}; declare one"
            )
        return inferred_type

    return df.withColumns(
        {
            name: F.pandas_udf(apply_elementwise, return_type or infer_type(name))(
                column(name)
            )
            for name in columns
        }
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Apply a pandas function to each batch and select only the columns in ``schema``.

    The function may drop rows and add columns, but must not depend on batch boundaries.
    ``schema`` defaults to the input schema.
    """
    output_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema or df.schema
    )
    output_cols = output_schema.fieldNames()

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield func(batch)[output_cols]

    return df.mapInPandas(transform, output_schema)


def filter_batches(
    df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    """Filter each batch with a pandas function, selecting rows by the index of its result.

    Output rows come from the original Arrow batch, since pandas would conflate NaN and null.
    """

    def apply_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(func(batch.to_pandas()).index.to_numpy())

    return df.mapInArrow(apply_filter, df.schema)
