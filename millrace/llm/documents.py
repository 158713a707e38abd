"""Numeric join keys for documents, so results can be shuffled without the document text."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column, require_columns
from millrace.llm.steps import store
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import top_n_per_group


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Append the given struct fields as columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "_record")
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


class NumberedDocuments:
    """Documents with a ``number`` key for joining results back to them.

    The key is the ``doc_id``. If that is null or duplicated, the key is a hash of the id and the
    ``content`` columns, so only duplicate rows share a key.
    """

    def __init__(self, docs: DataFrame, content: Sequence[str] = ("text",)):
        require_columns(docs, ["doc_id", *content])
        self._number = unique_column_name(docs, "_number")
        self._working = unique_column_name(docs, "_working")
        duplicate_ids = docs.groupBy("doc_id").agg(F.count("*").alias(self._working))
        duplicate_ids = duplicate_ids.where(F.col(self._working) > 1)
        self._has_repeats = duplicate_ids.count() > 0
        id_key = F.col("doc_id").cast("bigint")
        if self._has_repeats:
            docs = lookup_join(docs, store(duplicate_ids, "repeated_ids"), ["doc_id"])
            id_key = F.when(F.col(self._working).isNull(), id_key)
        hash_cols = [column(name) for name in ("doc_id", *content)]
        hash_key = F.xxhash64(*hash_cols, *(col.isNull() for col in hash_cols))
        self._rows = docs.withColumn(self._number, F.coalesce(id_key, hash_key)).drop(
            self._working
        )

    def select(self, *columns: ColumnOrName) -> DataFrame:
        """Select the ``number`` key and the given columns."""
        return self._rows.select(
            F.col(self._number).alias("number"), *map(column, columns)
        )

    def annotate(
        self,
        results: DataFrame,
        build_columns: Callable[[Column], Mapping[str, Column]],
        how: str = "left",
        once: bool = False,
    ) -> DataFrame:
        """Join ``results`` to the documents and add the columns returned by ``build_columns``.

        ``results`` is a materialized table keyed by ``number``. ``build_columns`` receives the
        matching row as a struct, or null if there is none. ``once`` deduplicates documents by key.
        """
        joined = self._join(results, how, once)
        return joined.withColumns(build_columns(F.col(self._working))).drop(
            self._number, self._working
        )

    def without(self, excluded: DataFrame, once: bool = False) -> DataFrame:
        """Anti-join the documents against a materialized table on ``number``."""
        joined = self._join(excluded.select("number"), "left", once)
        return joined.where(F.col(self._working).isNull()).drop(
            self._number, self._working
        )

    def _join(self, results: DataFrame, how: str, once: bool) -> DataFrame:
        docs = self._rows
        if once and self._has_repeats:
            order_by = [F.struct(*map(column, docs.columns)).cast("string")]
            docs = top_n_per_group(
                docs, [self._number], order_by, 1, self._working
            ).drop(self._working)
        lookup = results.select(
            F.col("number").alias(self._number), F.struct("*").alias(self._working)
        )
        return lookup_join(docs, lookup, [self._number], how)
