"""Column statistics for summaries, data profiles and charts.

Unless noted otherwise, functions consider finite values only.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from millrace.functions.columns import column, quote_name, to_sql_string_literal
from millrace.functions.numbers import finite, finite_sql, is_finite
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import RunningSum, top_n_per_group, with_running_sums
from millrace.sources.tables import create_local_df
from millrace.workspace import checkpoint

QUARTILES = (0.25, 0.5, 0.75)
RANK_ACCURACY = 10_000
DISTINCT_SKETCH_BITS = 14
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the DataFrame's numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _select_finite_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *(f"{finite_sql(name)} AS {quote_name(name)}" for name in columns)
    )


def _build_column_structs(
    columns: Sequence[str], build_fields: Callable[[str], Mapping[str, str]]
) -> Column:
    """Build an array with one struct per column: ``column_name``, then the given SQL fields."""

    def build_struct_sql(name: str) -> str:
        fields = {"column_name": to_sql_string_literal(name), **build_fields(name)}
        return f"struct({', '.join(f'{expr} AS {alias}' for alias, expr in fields.items())})"

    return F.expr(f"array({', '.join(map(build_struct_sql, columns))})")


def _summarize(
    df: DataFrame, build_aggs: Callable[[str], Mapping[str, str]]
) -> DataFrame:
    """Compute one row of aggregates per column in a single pass, even for empty input."""
    return df.agg(_build_column_structs(df.columns, build_aggs).alias("rows")).select(
        F.inline("rows")
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into ``column_name`` and ``value`` rows, keeping only finite values."""
    structs = _build_column_structs(
        columns, lambda name: {"value": f"double({quote_name(name)})"}
    )
    return df.select(*id_cols, F.inline(structs)).where(is_finite("value"))


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, quartiles: bool = False
) -> DataFrame:
    """Compute per-column count, mean, sample stddev, range and optional approximate quartiles."""

    def build_aggs(name: str) -> dict[str, str]:
        col = quote_name(name)
        aggs = {
            "value_count": f"count({col})",
            "mean": f"avg({col})",
            "stddev": f"stddev_samp({col})",
            "min_value": f"min({col})",
        }
        if quartiles:
            estimates = f"percentile_approx({col}, array{QUARTILES}, {RANK_ACCURACY})"
            aggs.update(
                q25=f"{estimates}[0]", q50=f"{estimates}[1]", q75=f"{estimates}[2]"
            )
        return {**aggs, "max_value": f"max({col})"}

    return _summarize(
        _select_finite_doubles(df, columns or numeric_columns(df)), build_aggs
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""

    def build_aggs(name: str) -> dict[str, str]:
        is_missing = f"{quote_name(name)} IS NULL"
        if isinstance(df.schema[name].dataType, FloatType | DoubleType):
            is_missing += f" OR isnan({quote_name(name)})"
        return {
            "has_missing": f"count_if({is_missing}) > 0",
            "missing_count": f"count_if({is_missing})",
        }

    return _summarize(df, build_aggs)


def estimate_profile(df: DataFrame) -> DataFrame:
    """Profile the numeric columns in one pass that shuffles only fixed-size sketches."""

    def build_aggs(name: str) -> dict[str, str]:
        col = quote_name(name)
        value_hash = f"CASE WHEN {col} IS NOT NULL THEN xxhash64({col}) END"
        sketch = f"hll_sketch_agg({value_hash}, {DISTINCT_SKETCH_BITS})"
        return {
            "value_count": f"count({col})",
            "missing_count": f"count(*) - count({col})",
            "zero_count": f"count_if({col} = 0)",
            "min_value": f"min({col})",
            "max_value": f"max({col})",
            "mean": f"avg({col})",
            "distinct_estimate": f"hll_sketch_estimate({sketch})",
            "median_estimate": f"percentile_approx({col}, 0.5, {RANK_ACCURACY // 10})",
        }

    return _summarize(_select_finite_doubles(df, numeric_columns(df)), build_aggs)


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with ``column_name`` and a finite ``number`` or ``text``."""
    numeric_cols = set(numeric_columns(df))

    def build_fields(name: str) -> dict[str, str]:
        number, text = (
            (quote_name(name), "NULL")
            if name in numeric_cols
            else ("NULL", quote_name(name))
        )
        return {"number": f"double({number})", "text": f"string({text})"}

    unpivoted_df = df.select(F.inline(_build_column_structs(df.columns, build_fields)))
    return unpivoted_df.withColumn("number", F.expr(finite_sql("number")))


def _is_present() -> Column:
    return F.col("number").isNotNull() | F.col("text").isNotNull()


def profile(df: DataFrame) -> DataFrame:
    """Profile every column exactly: missing, distinct and zero counts, range, mean and stddev."""
    count_aggs = {
        "row_count": F.count("*"),
        "missing_count": F.count_if(~_is_present()),
        "distinct_count": F.count_distinct(
            F.when(_is_present(), F.struct("number", "text"))
        ),
        "zero_count": F.count_if(F.col("number") == 0),
    }
    stats_df = (
        _unpivot_cells(df)
        .groupBy("column_name")
        .agg(
            *(expr.alias(name) for name, expr in count_aggs.items()),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.avg("number").alias("mean"),
            F.stddev_samp("number").alias("stddev"),
        )
    )
    numeric_cols = set(numeric_columns(df))
    column_kinds = [
        (name, "number" if name in numeric_cols else "text") for name in df.columns
    ]
    return (
        create_local_df(
            df.sparkSession, column_kinds, "column_name string, kind string"
        )
        .join(stats_df, "column_name", "left")
        .fillna(0, list(count_aggs))
        .withColumn(
            "zero_count", F.when(F.col("kind") == "number", F.col("zero_count"))
        )
    )


def frequent_values(df: DataFrame, top_n: int) -> DataFrame:
    """Return each column's most frequent ``number`` or ``text`` values, smallest first on ties."""
    counts_df = (
        _unpivot_cells(df)
        .where(_is_present())
        .groupBy("column_name", "number", "text")
        .agg(F.count("*").alias("value_count"))
    )
    order_by = [F.desc("value_count"), "number", "text"]
    return top_n_per_group(counts_df, ["column_name"], order_by, top_n, "value_rank")


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    The last bin includes its upper edge. All values of a constant column go in the first bin.
    """
    if num_bins < 1:
        raise ValueError(f"bins must be at least 1, got {num_bins}")
    values_df = unpivot_finite_values(df, columns)
    ranges_df = values_df.groupBy("column_name").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    low, span = F.col("low"), F.col("span")
    scaled = F.when(span > 0, num_bins * (F.col("value") - low) / span).otherwise(0.0)
    bin_index = F.floor(F.least(scaled, F.lit(num_bins - 1))).cast("int").alias("bin")
    # Both stay small: the broadcast has one row per column, and each count map one entry per bin.
    counts_df = (
        values_df.join(F.broadcast(ranges_df), "column_name")
        .groupBy("column_name", "low", "span", bin_index)
        .count()
        .groupBy("column_name", "low", "span")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "tallies"
            )
        )
    )
    return counts_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    ).select(
        "column_name",
        "bin",
        (low + F.col("bin") * span / num_bins).alias("bin_start"),
        (low + (F.col("bin") + 1) * span / num_bins).alias("bin_end"),
        F.coalesce(F.try_element_at("tallies", "bin"), F.lit(0)).alias("value_count"),
    )


def _quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from materialized value counts.

    The cumulative sum in value order is distributed, so no single task holds an entire group.
    """
    value, frequency = F.col("value"), F.col("count")
    group_sizes_df = checkpoint(
        counts_df.groupBy(*keys).agg(F.sum(frequency).alias("value_count"))
    )
    cumulative_df = with_running_sums(
        lookup_join(counts_df, group_sizes_df, keys),
        [*keys, "value"],
        [RunningSum("values_so_far", frequency, tuple(keys))],
    )

    def get_value_at(position: Column) -> Column:
        running_count = F.col("values_so_far")
        return F.max(
            F.when(
                (running_count - frequency <= position) & (position < running_count),
                value,
            )
        )

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    quantile_aggs = (
        interpolate_quantile(p).alias(name) for name, p in probabilities.items()
    )
    return cumulative_df.groupBy(*keys, "value_count").agg(*quantile_aggs)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of each non-empty column, using linear interpolation."""
    counts_df = checkpoint(
        unpivot_finite_values(df, columns).groupBy("column_name", "value").count()
    )
    return _quantiles_from_counts(counts_df, ["column_name"], probabilities)


def box_statistics(df: DataFrame, columns: Sequence[str], group_col: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per column and non-null group key."""
    keys = ["column_name", group_col]
    quartile_names = ["q1", "median", "q3"]
    value, frequency = F.col("value"), F.col("count")
    values_df = unpivot_finite_values(
        df.where(column(group_col).isNotNull()), columns, [group_col]
    )
    counts_df = checkpoint(values_df.groupBy(*keys, "value").count())
    quartiles = _quantiles_from_counts(
        counts_df, keys, dict(zip(quartile_names, QUARTILES))
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(
        F.col("q1") - fence_offset - FENCE_TOLERANCE,
        F.col("q3") + fence_offset + FENCE_TOLERANCE,
    )
    return (
        lookup_join(counts_df, checkpoint(quartiles), keys)
        .groupBy(*keys, "value_count", *quartile_names)
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(frequency)).alias("outlier_count"),
        )
    )


def column_maxima(
    df: DataFrame, columns: Sequence[str], subsets: Mapping[str, Column]
) -> DataFrame:
    """Return one row per named subset, with each column's maximum within that subset."""
    finite_values = {name: F.expr(finite_sql(name)) for name in columns}
    subset_structs = [
        F.struct(
            F.lit(subset).alias("subset"),
            *(
                F.max(F.when(condition, value)).alias(name)
                for name, value in finite_values.items()
            ),
        )
        for subset, condition in subsets.items()
    ]
    return df.agg(F.array(*subset_structs).alias("rows")).select(F.inline("rows"))


def group_sums(
    df: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    columns: Sequence[str],
    share_of: str,
) -> DataFrame:
    """Sum columns over several named grouping sets in a single pass.

    Rows with a null key are excluded from the grouping sets that use that key. ``share`` is the
    group's fraction of the ``share_of`` total for its grouping set, or null if that total is 0.
    """
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    partial_sums_df = df.groupBy(*keys).agg(
        *(F.sum(finite(name)).alias(name) for name in columns)
    )

    def build_group_key(name: str, group_cols: Sequence[str]) -> Column:
        key_values = [
            F.when(F.lit(key in group_cols), column(key)).alias(key) for key in keys
        ]
        has_all_keys = ~F.array_contains(
            F.array(*(column(key).isNull() for key in group_cols)), True
        )
        return F.when(
            has_all_keys, F.struct(F.lit(name).alias("grouped_by"), *key_values)
        )

    group_keys = F.array_compact(
        F.array(*(build_group_key(name, cols) for name, cols in groupings.items()))
    )
    sums_df = checkpoint(
        partial_sums_df.select(F.inline(group_keys), *map(column, columns))
        .groupBy("grouped_by", *keys)
        .agg(
            *(F.coalesce(F.sum(column(name)), F.lit(0)).alias(name) for name in columns)
        )
    )
    # One row per grouping set, so the totals are small enough to broadcast.
    totals_df = sums_df.groupBy("grouped_by").agg(
        F.sum(column(share_of)).alias("_total")
    )
    return (
        sums_df.join(F.broadcast(totals_df), "grouped_by")
        .withColumn("share", F.try_divide(column(share_of), F.col("_total")))
        .drop("_total")
    )
