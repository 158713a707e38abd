"""Parse delimited files from a DataFrame of lines, using each file's own header.

Spark's CSV reader applies one header to all files and silently repairs invalid quoting. Uploads
instead need per-file schemas and a quarantine for malformed lines.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column, constant
from millrace.functions.numbers import parse_as
from millrace.operators.joins import lookup_join
from millrace.plans.filters import filter_without_pushdown
from millrace.sources.tables import collect_small, write_table
from millrace.workspace import materialize

# Column types from narrowest to widest; each can represent all values of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")
MAX_COLUMNS = 10_000
SOURCE_COLUMNS = ("file_path", "line_no")


class Field(NamedTuple):
    """The header name and data type of a column to read."""

    header: str
    data_type: str = "string"


class LoadResult(NamedTuple):
    """The two tables that a load writes, and the folder that holds the records."""

    records: DataFrame
    damaged_lines: DataFrame
    records_path: str


def _split_fields(line: Column, separator: str) -> Column:
    """Split a line into RFC 4180 fields, leaving inner quotes escaped.

    Return null if the line has a stray or unclosed quote.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError("the separator must be one character other than a quote")
    sep_re = re.escape(separator)
    quoted_re = r'(?:[^"]++|"")*+'
    unquoted_re = rf'[^"{sep_re}]*+'
    field_re = rf'(?:"{quoted_re}"|{unquoted_re})'
    content_re = rf'"?+((?<="){quoted_re}|{unquoted_re})"?+{sep_re}'
    # Fast path: most lines have no quotes or only redundant ones. A plain split is twice as fast.
    redundant_quotes_re = (
        rf'\A(?:[^"]*+(?<![^{sep_re}])"{unquoted_re}"(?![^{sep_re}]))*+[^"]*+\z'
    )
    is_plain = ~line.contains('"') | line.rlike(redundant_quotes_re)
    return F.when(is_plain, F.split(F.replace(line, F.lit('"')), sep_re)).when(
        line.rlike(rf"\A{field_re}(?:{sep_re}{field_re})*+\z"),
        F.regexp_extract_all(F.concat(line, F.lit(separator)), F.lit(content_re), 1),
    )


def _unquote(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def _cell(field: Column, data_type: str = "string") -> Column:
    if data_type == "string":
        return F.when(field != "", _unquote(field))
    return parse_as(field, data_type)


def _column_names() -> Column:
    def fill_empty_name(name: Column, position: Column) -> Column:
        return F.when(
            name == "", F.concat(F.lit("_c"), position.cast("string"))
        ).otherwise(name)

    return F.transform("names", fill_empty_name)


def _deduplicate_headers(columns_df: DataFrame, *agg_exprs: Column) -> dict[str, tuple]:
    """Deduplicate headers across files, mapping unique column names to ``(header, *aggregates)``.

    Spark column names are case-insensitive, so names that collide when case is ignored get
    underscores appended.
    """
    names_df = columns_df.groupBy("column_name").agg(
        F.min("column_no").alias("column_no"), *agg_exprs
    )
    sorted_headers = collect_small(
        names_df.orderBy("column_no", "column_name"), MAX_COLUMNS
    )
    used_names, headers = set(SOURCE_COLUMNS), {}
    for row in zip(*sorted_headers.drop("column_no").to_pydict().values()):
        name = row[0]
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        headers[name] = row
    return headers


class DelimitedFiles:
    """Parses delimited files from a DataFrame of lines.

    A file's lowest-numbered line is its header, and all other non-empty lines are records. A record
    is malformed if it or its header has invalid quoting, or if their field counts differ. Only
    header extraction groups by file; records can be parsed in any partition.
    """

    def __init__(
        self,
        lines: DataFrame,
        separator: str = ",",
        rename: Callable[[Column], Column] = lambda name: name,
    ):
        self._lines = lines.select(*SOURCE_COLUMNS, "line_text")
        self._separator = separator
        names = F.transform(
            _split_fields(F.col("line_text"), separator),
            lambda field: rename(_unquote(field)),
        )
        first_lines_df = lines.groupBy("file_path").agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line_text", "line_no").alias("line_text"),
        )
        headers_df = first_lines_df.select(
            "file_path", "header_no", names.alias("names")
        )
        self.headers = materialize(headers_df, "headers")

    def columns(self) -> DataFrame:
        """Return one row per file and header field. Empty names default to ``_c<position>``."""
        return self.headers.select(
            "file_path", F.posexplode(_column_names()).alias("column_no", "column_name")
        )

    def records(self, fields: Mapping[str, Field]) -> DataFrame:
        """Return the valid records with the requested columns, matched by header name.

        A value is null if its file lacks the column or it cannot be parsed as the field's type.
        """
        valid_df = filter_without_pushdown(
            self._parsed(self._positions(fields)), ~F.col("damaged")
        )
        return valid_df.select(*SOURCE_COLUMNS, *self._typed(fields))

    def damaged_lines(self) -> DataFrame:
        """Return the raw malformed lines, with the error reason in ``damage``."""
        malformed_df = filter_without_pushdown(self._parsed(), F.col("damaged"))
        return malformed_df.select(*SOURCE_COLUMNS, "damage", "line_text")

    def load(self, fields: Mapping[str, Field], path: str) -> LoadResult:
        """Write the typed records and the malformed lines to a new folder in a single pass."""
        return self._write(
            self._parsed(self._positions(fields)), self._typed(fields), path
        )

    def load_text(self, path: str) -> LoadResult:
        """Like ``load``, but write all fields as strings in the ``names`` and ``cells`` arrays."""
        parsed_df = self._parsed(_column_names().alias("names"))
        cells = F.transform("fields", lambda field: _cell(field)).alias("cells")
        return self._write(parsed_df, [F.col("names"), cells], path)

    def column_types(self) -> DataFrame:
        """Infer the narrowest type that fits all values, per file and column."""
        fields_df = self._parsed().select(
            "file_path",
            F.posexplode(F.when(~F.col("damaged"), F.col("fields"))).alias(
                "column_no", "field"
            ),
        )
        non_empty_df = fields_df.where(F.col("field") != "")
        narrowest_rank = F.coalesce(
            *(
                F.when(parse_as("field", data_type).isNotNull(), rank)
                for rank, data_type in enumerate(INFERRED_TYPES)
            )
        )
        stats_df = non_empty_df.groupBy("file_path", "column_no").agg(
            F.count("*").alias("value_count"), F.max(narrowest_rank).alias("rank")
        )
        inferred_type = F.get(F.lit(list(INFERRED_TYPES)), F.col("rank"))
        return (
            self.columns()
            .join(stats_df, ["file_path", "column_no"], "left")
            .fillna({"value_count": 0})
            .withColumn("inferred_type", F.coalesce(inferred_type, F.lit("string")))
            .drop("rank")
        )

    def infer_fields(self) -> dict[str, Field]:
        """Infer a merged schema, using the narrowest type that fits each column in all files."""
        rank = F.array_position(F.lit(list(INFERRED_TYPES)), F.col("inferred_type")) - 1
        widest_rank = F.max(F.when(F.col("value_count") > 0, rank))
        headers = _deduplicate_headers(
            self.column_types(), F.coalesce(widest_rank, F.lit(-1))
        )
        return {
            name: Field(header, INFERRED_TYPES[rank])
            for name, (header, rank) in headers.items()
        }

    def _parsed(self, *header_exprs: Column) -> DataFrame:
        headers_df = self.headers.select(
            "file_path",
            "header_no",
            F.array_size("names").alias("field_count"),
            *header_exprs,
        )
        lines_df = lookup_join(
            self._lines.where(F.col("line_text") != ""), headers_df, ["file_path"]
        )
        error_reason = (
            F.when(F.col("field_count").isNull(), "bad_header")
            .when(F.col("fields").isNull(), "bad_quotes")
            .when(F.array_size("fields") != F.col("field_count"), "field_count")
        )
        return (
            lines_df.where(F.col("line_no") > F.col("header_no"))
            .withColumn("fields", _split_fields(F.col("line_text"), self._separator))
            .withColumn("damage", error_reason)
            .withColumn("damaged", F.col("damage").isNotNull())
        )

    @staticmethod
    def _positions(fields: Mapping[str, Field]) -> Column:
        requested_headers = constant(
            [field.header for field in fields.values()], "array<string>"
        )

        def find_position(header: Column) -> Column:
            raw_name_position = F.nullifzero(F.array_position("names", header))
            return (
                F.coalesce(raw_name_position, F.array_position(_column_names(), header))
                - 1
            )

        return (
            F.transform(requested_headers, find_position)
            .cast("array<int>")
            .alias("positions")
        )

    @staticmethod
    def _typed(fields: Mapping[str, Field]) -> list[Column]:
        return [
            _cell(F.expr(f"get(fields, positions[{index}])"), field.data_type).alias(
                name
            )
            for index, (name, field) in enumerate(fields.items())
        ]

    @staticmethod
    def _write(parsed_df: DataFrame, values: Sequence[Column], path: str) -> LoadResult:
        error_info = F.when(F.col("damaged"), F.struct("damage", "line_text")).alias(
            "_aside"
        )
        df = parsed_df.select(
            *SOURCE_COLUMNS,
            *values,
            error_info,
            F.col("damaged").alias("is_damaged_line"),
        )
        written_df = write_table(df, path, ["is_damaged_line"])
        return LoadResult(
            written_df.where("NOT is_damaged_line").drop("is_damaged_line", "_aside"),
            written_df.where("is_damaged_line").select(*SOURCE_COLUMNS, "_aside.*"),
            f"{path}/is_damaged_line=false",
        )


def explode_fields(records_df: DataFrame) -> DataFrame:
    """Explode ``load_text`` records into one row per field."""
    fields_df = records_df.select(
        *SOURCE_COLUMNS,
        F.posexplode(F.arrays_zip("names", "cells")).alias("column_no", "field"),
    )
    return fields_df.select(
        *SOURCE_COLUMNS,
        "column_no",
        F.col("field.names").alias("column_name"),
        F.col("field.cells").alias("cell"),
    )


def to_text_table(records_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Expand ``load_text`` records into one string column per header name in ``columns_df``."""
    cells = (
        F.get("cells", (F.array_position("names", header) - 1).cast("int")).alias(name)
        for name, (header,) in _deduplicate_headers(columns_df).items()
    )
    return records_df.select(*map(column, SOURCE_COLUMNS), *cells)
