"""Columnar tables, catalog registration, and conversion between small DataFrames and local data."""

import atexit
from collections.abc import Iterable, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace import storage
from millrace.functions.columns import quote_name, to_sql_string_literal
from millrace.plans.scopes import current_options
from millrace.workspace import create_scratch_folder


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write a new table and read it back. Raise if the path already exists."""
    df.write.format(file_format).mode("errorifexists").partitionBy(*partition_by).save(
        path
    )
    return df.sparkSession.read.format(file_format).schema(df.schema).load(path)


class Database:
    """A catalog database of external tables, created on first use."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = storage.qualify_path(spark, location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Database":
        """Return an empty database scoped to the lifetime of the application."""
        folder = create_scratch_folder(spark, "tables")

        def drop_database() -> None:
            if SparkSession.getActiveSession():
                spark.sql(f"DROP DATABASE IF EXISTS {folder.name} CASCADE")

        # A persistent metastore would keep the database entry after its scratch folder is deleted.
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_database)
        return cls(spark, folder.name, folder.path)

    def sql_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quote_name(self.name)}.{quote_name(table)}"

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self.sql_name(table))

    def register(
        self,
        table: str,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        description: str = "",
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Register existing files in place as an external table, replacing any previous entry."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(self.name)} "
            f"LOCATION {to_sql_string_literal(self.location)}"
        )
        self._forget(table)
        clauses = [f"CREATE TABLE {self.sql_name(table)}"]
        if schema:
            clauses.append(f"({schema.toNullable().toDDL()})")
        clauses.append(f"USING {quote_name(file_format)}")
        if options:
            clauses.append(f"OPTIONS ({_format_properties(options)})")
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
            )
        if properties:
            clauses.append(f"TBLPROPERTIES ({_format_properties(properties)})")
        clauses.append(f"COMMENT {to_sql_string_literal(description)}")
        clauses.append(
            f"LOCATION {to_sql_string_literal(storage.qualify_path(self.spark, path))}"
        )
        self.spark.sql(" ".join(clauses))

    def new_folder(self, table: str) -> str:
        """Return a unique folder path for the next version of a table."""
        return storage.OwnedFolder(self.spark, f"{self.location}/{table}", "load_").path

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Write rows to a new folder, then register the table at that location.

        Readers see the previous version until the write completes, and a failed write
        leaves the table unchanged.
        """
        path = self.new_folder(table)
        self.register(table, path, write_table(rows, path).schema)
        return self.read(table)

    def _forget(self, table: str) -> None:
        name = self.sql_name(table)
        if not self.spark.catalog.tableExists(name):
            return
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; dropping it could lose data"
            )
        self.spark.sql(f"DROP TABLE {name}")


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{to_sql_string_literal(key)} = {to_sql_string_literal(value)}"
        for key, value in properties.items()
    )


def create_local_df(
    spark: SparkSession,
    data: Iterable[Sequence] | Mapping | pd.DataFrame,
    schema: StructType | str,
) -> DataFrame:
    """Create a small DataFrame with ``schema`` from rows, a pandas DataFrame or a dict of columns.

    Scalar column values are repeated for every row. The data is embedded in the query plan, so
    Spark knows its size and can read it without a Python worker.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    if isinstance(data, Mapping | pd.DataFrame):
        table = pa.Table.from_pandas(
            pd.DataFrame(data), arrow_schema, preserve_index=False
        )
    else:
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
        )
    return spark.createDataFrame(table, spark_schema)


def collect_small(df: DataFrame, max_rows: int | None = None) -> pa.Table:
    """Collect a DataFrame as an Arrow table. Raise instead of truncating above the row limit."""
    limit = current_options().max_rows if max_rows is None else max_rows
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"the frame has more than max_rows={limit} rows")
    return table


def to_pandas(df: DataFrame, max_rows: int | None = None) -> pd.DataFrame:
    """Convert a small DataFrame to pandas. Raise if it exceeds the row limit."""
    return collect_small(df, max_rows).to_pandas()


def preview(df: DataFrame, rows: int = 10) -> pd.DataFrame:
    """Return a few rows from a DataFrame of any size for inspection in pandas."""
    return to_pandas(df.limit(rows))
