"""Tests for Python UDFs applied to scalars, series and batches."""

from math import nan

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from millrace.functions import user
from millrace.plans.scopes import session_options
from tests.support import assert_rows


@pytest.fixture
def numbers(spark, frame):
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        yield frame("n bigint, x double", [(1, 1.5), (2, None), (3, -2.0)]).coalesce(1)


def test_scalar_udf_accepts_literals_in_dataframe_api_and_sql(spark, numbers):
    @user.scalar_function("string")
    def repeated(count, text):
        return count * text

    repeated.register(spark)
    expected = [("ab",), ("abab",), ("ababab",)]
    assert_rows(numbers.select(repeated(F.col("n"), "ab")), expected)
    assert_rows(
        spark.sql("SELECT repeated(n, 'ab') FROM {rows}", rows=numbers), expected
    )


def test_batched_udf_is_called_once_per_batch(spark, numbers):
    @user.scalar_function("bigint", batched=True)
    def plus_batch_size(values, factor):
        return values + factor * len(values)

    plus_batch_size.register(spark, factor=10)
    expected = [(21,), (22,), (13,)]
    assert_rows(numbers.select(plus_batch_size(F.col("n"), factor=10)), expected)
    assert_rows(
        spark.sql("SELECT plus_batch_size(n) FROM {rows}", rows=numbers), expected
    )


def test_map_series_uses_declared_or_inferred_return_type(numbers):
    declared_df = user.map_series(numbers, lambda values: values**2, ["x"], "double")
    inferred_df = user.map_series(numbers, lambda values: values > 1, ["n"])
    assert_rows(declared_df, [(1, 2.25), (2, None), (3, 4.0)])
    assert dict(inferred_df.dtypes)["n"] == "boolean"
    assert_rows(inferred_df.select("n"), [(False,), (True,), (True,)])


def test_map_series_rejects_aggregating_function(numbers):
    with pytest.raises(PythonException, match="one value for each"):
        user.map_series(numbers, lambda values: values.max(), ["x"], "double").collect()


def test_map_batches_output_matches_declared_schema(numbers):
    result = user.map_batches(
        numbers, lambda batch: batch.assign(m=-batch.n), "m bigint, n bigint"
    )
    assert_rows(result, [(-1, 1), (-2, 2), (-3, 3)])


def test_filter_batches_distinguishes_nan_from_null(frame):
    df = frame("n int, x double", [(1, nan), (2, None), (3, 0.5)])
    result = user.filter_batches(df, lambda batch: batch[batch.n < 3])
    assert_rows(result, [(1, nan), (2, None)])


def test_predict_with_passes_inputs_by_column_name(numbers):
    prediction = user.predict_with(lambda batch: batch["n"] * batch["x"], ["x", "n"])
    assert_rows(numbers.select(prediction), [(1.5,), (None,), (-6.0,)])
