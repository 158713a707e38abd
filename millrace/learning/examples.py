"""Partitioning and caching of training examples for Spark ML's iterative estimators."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from millrace.plans.scopes import cached

MAX_TASK_ROWS = 1_000_000


def get_task_count(row_count: int) -> int:
    """Return the number of tasks per pass, based on row count and independent of cluster size.

    The task count and rows per task both grow with the square root of the row count, until each
    task has ``MAX_TASK_ROWS`` rows.
    """
    return max(
        1, math.ceil(math.sqrt(row_count) / 64), math.ceil(row_count / MAX_TASK_ROWS)
    )


def cached_examples(
    examples_df: DataFrame, row_count: int
) -> AbstractContextManager[DataFrame]:
    """Repartition examples evenly and cache them for the duration of a ``with`` block."""
    return cached(examples_df.repartition(get_task_count(row_count)))
