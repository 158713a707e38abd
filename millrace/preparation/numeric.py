"""Parse, impute and scale numeric columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column, to_double_array, to_sql_double_literal
from millrace.functions.numbers import finite, finite_sql, parse_double
from millrace.operators.statistics import frequent_values, numeric_columns
from millrace.preparation.stages import Stage


class Moments(NamedTuple):
    """Mean and population variance of a column's finite values, and their fraction of all rows."""

    mean: float
    variance: float
    present_share: float


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute each column's moments in a single pass, omitting columns with no finite values."""
    unpivoted_df = df.select(
        F.posexplode(to_double_array(columns)).alias("position", "value")
    )
    value = finite("value")
    # Floating-point summation error would otherwise give a constant column nonzero variance.
    is_constant = F.min(value) == F.max(value)
    moments_df = unpivoted_df.groupBy("position").agg(
        F.when(is_constant, F.min(value)).otherwise(F.avg(value)),
        F.when(is_constant, 0.0).otherwise(F.var_pop(value)),
        F.count(value) / F.count("*"),
    )
    return {
        columns[row[0]]: Moments(*row[1:])
        for row in moments_df.collect()
        if row[1] is not None
    }


@dataclass(frozen=True, eq=False)
class NumberParser(Stage):
    """Parses string columns as doubles; anything but a finite decimal becomes null."""

    columns: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        # Parse as one array: a parser per column makes the generated method too large for the JIT.
        parsed_array = F.transform(F.array(*map(column, self.columns)), parse_double)
        parsed_cols = {
            name: F.expr(f"_numbers[{index}]")
            for index, name in enumerate(self.columns)
        }
        return (
            df.withColumn("_numbers", parsed_array)
            .withColumns(parsed_cols)
            .drop("_numbers")
        )


@dataclass(frozen=True, eq=False)
class FillMissing(Stage):
    """Imputes nulls and non-finite numbers with one fill value per column."""

    values: Mapping[str, Any]

    @classmethod
    def with_means(cls, train_df: DataFrame, columns: Sequence[str]) -> "FillMissing":
        """Impute with the training means, or 0 for columns with no finite training values."""
        moments = compute_column_moments(train_df, columns)
        return cls(
            {name: moments[name].mean if name in moments else 0.0 for name in columns}
        )

    @classmethod
    def with_modes(cls, train_df: DataFrame, columns: Sequence[str]) -> "FillMissing":
        """Impute with the training modes, choosing the smallest value on ties."""
        return cls.from_modes(
            frequent_values(train_df.select(*map(column, columns)), 1)
        )

    @classmethod
    def from_modes(cls, modes_df: DataFrame) -> "FillMissing":
        """Impute with modes precomputed by ``frequent_values``, one per column."""
        rows = modes_df.select("column_name", "number", "text").collect()
        return cls(
            {name: number if text is None else text for name, number, text in rows}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        numeric_cols = set(numeric_columns(df))

        def impute(name: str, value: Any) -> Column:
            if name in numeric_cols:
                return F.expr(
                    f"coalesce({finite_sql(name)}, {to_sql_double_literal(value)})"
                )
            return F.coalesce(column(name), F.lit(value))

        return df.withColumns(
            {name: impute(name, value) for name, value in self.values.items()}
        )


@dataclass(frozen=True, eq=False)
class Standardize(Stage):
    """Scales columns to zero mean and unit population variance using training statistics.

    Columns that are constant in the training data use a scale of 1. Missing values map to
    ``missing``, as do all values of a column with no fitted mean.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]
    missing: float | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], fill_with_mean: bool = False
    ) -> "Standardize":
        """Compute each column's mean and standard deviation.

        With ``fill_with_mean``, missing values are imputed with the mean, or 0 if there is none.
        """
        fill_value = 0.0 if fill_with_mean else None
        means = dict.fromkeys(columns, fill_value)
        stddevs = dict.fromkeys(columns, 1.0)
        for name, (mean, variance, present_share) in compute_column_moments(
            train_df, columns
        ).items():
            means[name] = mean
            stddevs[name] = (
                math.sqrt(variance * (present_share if fill_with_mean else 1)) or 1.0
            )
        return cls(means, stddevs, fill_value)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self._scaled(name) for name in self.means})

    def _scaled(self, name: str) -> Column:
        mean = to_sql_double_literal(self.means[name])
        stddev = to_sql_double_literal(self.deviations[name])
        scaled_sql = f"({finite_sql(name)} - {mean}) / {stddev}"
        return F.expr(f"coalesce({scaled_sql}, {to_sql_double_literal(self.missing)})")


@dataclass(frozen=True, eq=False)
class DenseFeatureAssembler(Stage):
    """Assembles imputed columns into the ``features`` array."""

    columns: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", F.array(*map(column, self.columns)))
