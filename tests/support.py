"""Assertion helpers and reference implementations for verifying Spark job results."""

import math
import struct
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DataFolder(NamedTuple):
    """A test data directory. Model quality expectations apply only when ``is_usual`` is true."""

    spark: SparkSession
    path: str
    is_usual: bool

    def table(self, name: str, key: str | None = None) -> pd.DataFrame:
        """Read a table into pandas, indexed and sorted by ``key`` if given."""
        return _index_by_key(pd.read_parquet(f"{self.path}/{name}.parquet"), key)

    def run(
        self, job: Callable[..., DataFrame], key: str | None = None, **options
    ) -> pd.DataFrame:
        """Run a job on this data and collect to pandas, indexed and sorted by ``key`` if given."""
        return _index_by_key(
            job(self.spark, self.path, **options).toArrow().to_pandas(), key
        )


def _index_by_key(pdf: pd.DataFrame, key: str | None) -> pd.DataFrame:
    return pdf.set_index(key).sort_index() if key else pdf


def only(values: pd.Series):
    """Return the single distinct value in a series."""
    (value,) = values.unique()
    return value


def assert_function_of(outputs: pd.Series, inputs: pd.DataFrame) -> None:
    """Assert that identical inputs map to identical outputs."""
    assert len(inputs.assign(answer=outputs).drop_duplicates()) == len(
        inputs.drop_duplicates()
    )


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first so rounding errors cannot reorder rows."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    return exact, [value is None for value in row], rounded


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 2e-9
) -> None:
    """Assert that rows match in any order, treating null and NaN as distinct."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        pairs = zip(left, right, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{left} != {right}"


@cache
def sql_engine(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    expected = sql_engine(data_dir).cursor().sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    has_floats = any(data_type == "float" for _, data_type in result_df.dtypes)
    assert_rows(
        zip(*actual.to_pydict().values()),
        zip(*expected.to_pydict().values()),
        2e-7 if has_floats else 2e-9,
    )


def pairwise_auc(labels: Sequence, scores: Sequence) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, np.newaxis]
    negatives = scores[labels == 0]
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def weighted_f1(actual: pd.Series, predicted: pd.Series) -> float:
    """Compute the mean per-class F1 score, weighted by support."""
    total = 0.0
    for label, support in actual.value_counts().items():
        true_positives = ((actual == label) & (predicted == label)).sum()
        total += support * 2 * true_positives / (support + (predicted == label).sum())
    return total / len(actual)


def _softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = features @ weights[:, :-1].T + weights[:, -1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def l1_objective(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray, loss_weight: float
) -> float:
    """Compute the weighted total cross-entropy plus an L1 penalty that excludes intercepts."""
    true_class_probs = _softmax(weights, features)[np.arange(len(labels)), labels]
    return -loss_weight * np.log(true_class_probs).sum() + np.abs(weights[:, :-1]).sum()


def l1_minimum(features: np.ndarray, labels: np.ndarray, loss_weight: float) -> float:
    """Approximate the minimum of ``l1_objective`` with accelerated proximal gradient descent."""
    one_hot = np.eye(labels.max() + 1)[labels]
    design = np.c_[features, np.ones(len(features))]
    step = 2 / (loss_weight * np.linalg.norm(design, 2) ** 2)
    threshold = step * np.append(np.ones(features.shape[1]), 0)
    weights = lookahead = np.zeros((one_hot.shape[1], design.shape[1]))
    for i in range(5000):
        updated = (
            lookahead
            - step * loss_weight * (_softmax(lookahead, features) - one_hot).T @ design
        )
        thresholded = updated - updated.clip(-threshold, threshold)
        weights, lookahead = thresholded, thresholded + i / (i + 3) * (
            thresholded - weights
        )
    return l1_objective(weights, features, labels, loss_weight)


def encode_bitmap(pixels: np.ndarray) -> bytes:
    """Encode RGB pixels, given top row first, as an uncompressed 24-bit BMP file."""
    height, width, _ = pixels.shape
    body = b"".join(
        row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in pixels[::-1]
    )
    header = struct.pack(
        "<2sI4xIIiiHH24x", b"BM", 54 + len(body), 54, 40, width, height, 1, 24
    )
    return header + body


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_sample_fraction(
    mask: pd.Series, fraction: float, max_stddevs: float = 4.0
) -> None:
    """Assert that the count of true values is plausible for Bernoulli sampling at ``fraction``."""
    stddev = math.sqrt(len(mask) * fraction * (1 - fraction))
    assert abs(mask.sum() - fraction * len(mask)) <= max_stddevs * stddev + 1
