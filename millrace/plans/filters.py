"""Filters for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where`` but without predicate pushdown, for parsed or decoded columns.

    Spark would push a regular filter below the projection and recompute those columns for every
    reference in the condition. A generator that emits zero or one row is not pushed down.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("_passes", filter_generator).drop("_passes")
