"""Aggregations by key and time window. ``ts`` is the window's end time in Unix seconds.

Windows are half-open: the start is inclusive and the end is exclusive.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column
from millrace.functions.times import epoch_seconds


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    aggregates: Mapping[str, Column],
    minutes: int,
    slide_minutes: int | None = None,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame over tumbling or sliding windows.

    Rows with a missing key or timestamp are dropped.
    """
    window = F.window(
        time_column, f"{minutes} minutes", f"{slide_minutes or minutes} minutes"
    )
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys, window)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
        .select(*keys, epoch_seconds(F.col("window.end")).alias("ts"), *aggregates)
    )


def sliding_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    totals: Mapping[str, Column],
    minutes: int,
    slide_minutes: int,
) -> DataFrame:
    """Compute sums and counts over sliding windows, processing each row once.

    Rows are pre-aggregated into one pane per slide, and only these partial aggregates are exploded
    into the overlapping windows. A plain sliding window would replicate every input row.
    """
    if minutes % slide_minutes:
        raise ValueError("the window's length must be a multiple of its slide")
    panes_df = aggregate_windows(df, keys, time_column, totals, slide_minutes)
    window_ends = F.array(
        *(F.col("ts") + 60 * offset for offset in range(0, minutes, slide_minutes))
    )
    return sum_by_key(
        panes_df.withColumn("ts", F.explode(window_ends)), [*keys, "ts"], list(totals)
    )


def sum_by_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum the given columns by key."""
    return df.groupBy(*keys).agg(*(F.sum(column(name)).alias(name) for name in columns))
