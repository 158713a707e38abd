"""Encode categorical features and class labels.

High-cardinality columns such as names or titles have about as many categories as rows, so the
fitted indexes stay in a lookup table joined to the input. They are never collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column, constant
from millrace.functions.numbers import nan_to_null
from millrace.operators.joins import fits_broadcast, lookup_join
from millrace.operators.ordering import with_position
from millrace.operators.sampling import MAX_CLASSES
from millrace.operators.statistics import numeric_columns
from millrace.preparation.stages import Stage
from millrace.preparation.vectors import make_entry, empty_entries
from millrace.sources.tables import collect_small

CATEGORY_BYTES = 64


def count_rows_by_class(df: DataFrame, label: str) -> dict[str, int]:
    """Count rows per non-null value of a low-cardinality label, in code point order."""
    counts_df = df.select(column(label).alias("name")).dropna().groupBy("name").count()
    return dict(
        sorted(zip(*collect_small(counts_df, MAX_CLASSES).to_pydict().values()))
    )


def encode_label(label: str, classes: Sequence[str]) -> Column:
    """Return the label's index in ``classes``, or null for an unknown label."""
    class_to_index = {name: index for index, name in enumerate(classes)}
    return F.try_element_at(constant(class_to_index, "map<string,int>"), column(label))


def with_label_index(df: DataFrame, label: str) -> DataFrame:
    """Add ``label_index``, the index among the sorted distinct labels, and ``num_classes``."""
    labels_df = with_position(
        df.select(column(label)).dropna().distinct(), [label], "label_index"
    )
    lookup_df = labels_df.withColumn("label_index", F.col("label_index").cast("int"))
    return lookup_join(df, lookup_df, [label]).withColumn(
        "num_classes", F.lit(labels_df.count())
    )


def _normalize_category(df: DataFrame, name: str) -> Column:
    """Normalize a value for comparison: NaN becomes null and -0.0 becomes 0.0."""
    is_floating_point = dict(df.dtypes)[name] in ("float", "double")
    return nan_to_null(name) + 0.0 if is_floating_point else column(name)


def _digest(value: Column) -> Column:
    """Hash a value into a compact join key. Null maps to empty bytes so it also matches in joins."""
    return F.coalesce(F.unhex(F.sha2(value.cast("string"), 256)), F.lit(b""))


@dataclass(frozen=True, eq=False)
class OneHot(Stage):
    """One-hot encodes each column, with one indicator per training category, including null.

    Unseen values map to the zero vector. If ``standardize`` is set, the active indicator is
    stored as its standardized value and the others remain implicit.
    """

    categories: DataFrame
    widths: Mapping[str, int]
    training_rows: int
    standardize: bool = False

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        standardize: bool = False,
        in_value_order: bool = False,
    ) -> "OneHot":
        """Assign an index to each category in the training data.

        With ``in_value_order``, categories are indexed in ascending order, nulls last. Otherwise
        the order is arbitrary but deterministic, and digests are shuffled instead of full strings.
        """
        numeric_cols = set(numeric_columns(train_df))

        def build_category_struct(name: str) -> Column:
            value = _normalize_category(train_df, name)
            fields = [F.lit(name).alias("column_name")]
            if in_value_order:
                fields += [
                    value.isNull().alias("is_null"),
                    (value if name in numeric_cols else F.lit(None))
                    .cast("double")
                    .alias("number"),
                    value.cast("string").alias("category"),
                ]
            return F.struct(*fields, _digest(value).alias("digest"))

        unpivoted_df = train_df.select(
            F.inline(F.array(*map(build_category_struct, columns)))
        )
        counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
            F.count("*").alias("row_count")
        )
        indexed_df = with_position(counts_df, unpivoted_df.columns, "hot_index").drop(
            "is_null", "number"
        )

        ranges = (
            indexed_df.groupBy("column_name")
            .agg(F.min("hot_index"), F.count("*"))
            .collect()
        )
        offsets = constant(
            {name: offset for name, offset, _ in ranges}, "map<string,bigint>"
        )
        index = F.col("hot_index") - offsets[F.col("column_name")]
        widths = dict.fromkeys(columns, 0) | {name: width for name, _, width in ranges}
        return cls(
            indexed_df.withColumn("hot_index", index),
            widths,
            train_df.count(),
            standardize,
        )

    def hot_indexes(self, df: DataFrame, key: str) -> DataFrame:
        """Look up the ``hot_index`` for each ``key`` and ``column_name`` with a single join."""
        digests = {name: _digest(_normalize_category(df, name)) for name in self.widths}
        indexed_df = self._look_up(df, column(key), digests)
        return indexed_df.select(column(key), "column_name", "hot_index")

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode columns, broadcasting the smallest lookups that fit together; the rest share one."""
        encoded_df = df.withColumns(
            {name: _digest(_normalize_category(df, name)) for name in self.widths}
        )
        low_cardinality_cols = sorted(self.widths, key=self.widths.get)
        high_cardinality_cols = []
        # The shared lookup needs an aggregation that is not supported on streaming input.
        while low_cardinality_cols and not df.isStreaming:
            if fits_broadcast(self.categories, self._bytes(low_cardinality_cols)):
                break
            high_cardinality_cols.append(low_cardinality_cols.pop())
        if high_cardinality_cols:
            encoded_df = self._encode_together(encoded_df, high_cardinality_cols)
        for name in low_cardinality_cols:
            lookup_df = self.categories.where(F.col("column_name") == name)
            lookup_df = lookup_df.select(
                F.col("digest").alias(name), self._indicator().alias("_found")
            )
            joined_df = lookup_join(
                encoded_df, lookup_df, [name], "left", self._bytes([name])
            )
            encoded_df = joined_df.withColumn(
                name, F.coalesce("_found", empty_entries())
            ).drop("_found")
        return encoded_df

    def _bytes(self, columns: Sequence[str]) -> int:
        return CATEGORY_BYTES * sum(self.widths[name] for name in columns)

    def _indicator(self) -> Column:
        z_score = F.sqrt((self.training_rows - F.col("row_count")) / F.col("row_count"))
        return F.array(
            make_entry(F.col("hot_index"), z_score if self.standardize else F.lit(1.0))
        )

    def _look_up(
        self, df: DataFrame, key: Column, digests: Mapping[str, Column]
    ) -> DataFrame:
        """Unpivot the digests and join each to its fitted category, with nulls if unmatched."""
        structs = (
            F.struct(F.lit(name).alias("column_name"), digest.alias("digest"))
            for name, digest in digests.items()
        )
        lookup_df = self.categories.where(F.col("column_name").isin(*digests))
        return lookup_join(
            df.select(key, F.inline(F.array(*structs))),
            lookup_df.select("column_name", "digest", "hot_index", "row_count"),
            ["column_name", "digest"],
            table_bytes=self._bytes(list(digests)),
        )

    def _encode_together(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Encode each combination of the columns' digests, then join back to the input once."""
        digests = {name: column(name) for name in columns}
        composite_key = _digest(F.concat_ws(",", *map(F.hex, digests.values())))
        keyed_df = df.withColumn("_combination", composite_key)
        matched_df = self._look_up(keyed_df, F.col("_combination"), digests).dropna(
            subset=["hot_index"]
        )
        indicator_map = F.map_from_entries(
            F.collect_set(F.struct("column_name", self._indicator()))
        )
        lookup_df = matched_df.groupBy("_combination").agg(
            indicator_map.alias("_found")
        )
        joined_df = lookup_join(
            keyed_df, lookup_df, ["_combination"], table_bytes=math.inf
        )
        vectors = {
            name: F.coalesce(F.col("_found")[name], empty_entries()) for name in columns
        }
        return joined_df.withColumns(vectors).drop("_combination", "_found")


@dataclass(frozen=True, eq=False)
class CategoryIndexer(Stage):
    """Replaces one-hot vectors with their category index, or null for unseen values."""

    columns: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.get(column(name), 0)["index"] for name in self.columns}
        )
