"""Pandas-style operations on DataFrames that use a regular column as the index."""

from collections.abc import Callable, Mapping, Sequence
from datetime import time
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column, require_columns
from millrace.functions.draws import random_integer
from millrace.functions.times import time_of_day_between
from millrace.operators.ordering import with_position
from millrace.plans.scopes import current_options
from millrace.sources.tables import collect_small


def select_supported(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, ignoring extra columns and raising if any are missing."""
    require_columns(df, columns)
    return df.select(*map(column, columns))


def rename_columns(df: DataFrame, mapper: Callable[[str], str]) -> DataFrame:
    """Rename every column by applying ``mapper`` to its name."""
    return df.toDF(*map(mapper, df.columns))


def map_columns(
    df: DataFrame, func: Callable[[Column], Column], columns: Sequence[str]
) -> DataFrame:
    """Replace each given column with the result of ``func``; Spark infers the result type."""
    return df.withColumns({name: func(column(name)) for name in columns})


def running_across(values: Sequence[ColumnOrName]) -> list[Column]:
    """Return cumulative sums across columns. Nulls stay null and are skipped in later sums."""
    total, sums = F.lit(0), []
    for value in map(column, values):
        sums.append(total + value)
        total = total + F.coalesce(value, F.lit(0))
    return sums


def slice_labels(
    df: DataFrame, index: str, start: Any = None, end: Any = None
) -> DataFrame:
    """Filter rows to an inclusive range of index labels. None leaves that side unbounded."""
    if start is not None:
        df = df.where(column(index) >= start)
    if end is not None:
        df = df.where(column(index) <= end)
    return df


def slice_positions(
    df: DataFrame, index: str, row_slice: slice, column_slice: slice = slice(None)
) -> DataFrame:
    """Slice rows (in index order) and non-index columns by position, using Python semantics.

    ``row_position`` holds each row's position in the full DataFrame.
    """
    value_cols = [column(name) for name in df.columns if name != index][column_slice]
    start, stop, step = row_slice.indices(df.count())
    if step < 0:
        raise ValueError("rows can only be sliced forwards")
    position = F.col("row_position")
    return (
        with_position(df.select(column(index), *value_cols), [index], "row_position")
        .where(
            (position >= start) & (position < stop) & ((position - start) % step == 0)
        )
        .select(column(index), position, *value_cols)
    )


def filter_between_times(
    df: DataFrame, time_col: str, start: time, end: time
) -> DataFrame:
    """Filter rows to an inclusive UTC time-of-day range, regardless of date."""
    return df.where(time_of_day_between(time_col, start, end))


def transpose(df: DataFrame, index: str, name_col: str) -> DataFrame:
    """Transpose a small DataFrame, using the ``index`` values as column names.

    Raises an error if the row count exceeds the ``max_rows`` option.
    """
    local_df = df.sparkSession.createDataFrame(collect_small(df), df.schema)
    return local_df.transpose(column(index)).withColumnRenamed("key", name_col)


def random_frame(
    spark: SparkSession,
    n_rows: int,
    index: str,
    columns: Mapping[str, tuple[int, int]],
    seed: int,
) -> DataFrame:
    """Generate a zero-indexed DataFrame of independent random integers within the given bounds."""
    random_cols = [
        random_integer(low, high, seed, F.lit(name), index).alias(name)
        for name, (low, high) in columns.items()
    ]
    return spark.range(n_rows).toDF(index).select(column(index), *random_cols)


def _require_combine_frames() -> None:
    if not current_options().combine_frames:
        raise ValueError(
            "combining two frames joins them; allow it with frame_options(combine_frames=True)"
        )


def assign_aligned(
    df: DataFrame, other: DataFrame, index: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Assign columns from ``other`` by joining on its unique index; unmatched rows get null."""
    _require_combine_frames()
    return df.drop(*columns).join(
        select_supported(other, [*index, *columns]), list(index), "left"
    )


def align(left: DataFrame, right: DataFrame, index: Sequence[str]) -> DataFrame:
    """Align two DataFrames with a full outer join on their unique indexes."""
    _require_combine_frames()
    return left.join(right, list(index), "full")


def add_aligned(left: DataFrame, right: DataFrame, index: Sequence[str]) -> DataFrame:
    """Add two DataFrames with the same columns element-wise; unmatched rows get null.

    Adding a DataFrame to itself skips the join and does not require ``combine_frames``.
    """
    value_cols = [name for name in left.columns if name not in index]
    if left is right:
        return map_columns(left, lambda value: value + value, value_cols)
    aliases = {name: f"_addend_{position}" for position, name in enumerate(value_cols)}
    renamed_right = select_supported(right, [*index, *value_cols]).withColumnsRenamed(
        aliases
    )
    return align(left, renamed_right, index).select(
        *map(column, index),
        *(
            (column(name) + column(alias)).alias(name)
            for name, alias in aliases.items()
        ),
    )
