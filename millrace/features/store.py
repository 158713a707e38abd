"""Parquet-backed feature tables with primary keys, supporting overwrite and upsert.

Parquet cannot be safely updated in place, so every write goes to a new directory and a small JSON
manifest maps each partition to its directory. Writing the manifest commits the change: a job that
fails before the commit leaves the table unchanged and is safe to rerun.
Each table supports only one writer at a time.

    <location>/tables/<name>/000000007.json
    <location>/data/write=<name>_<id>/<partition column>=<value>/part-*.parquet
"""

import math
import re
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.features.keys import (
    PrimaryKeyViolationError,
    validate_keys_and_estimate_size,
    find_key_violations,
    upsert,
)
from millrace.functions.columns import (
    column,
    quote_name,
    to_sql_string_literal,
    require_columns,
)
from millrace.sources.tables import Database, create_local_df

# Spark's partition directory name for null and empty values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
UNPARTITIONED = ""
RETENTION_SECONDS = 3600


@dataclass(frozen=True)
class FeatureTable:
    """Metadata for one version of a feature table.

    ``folders`` maps each partition value to its directory. ``progress`` holds writer state that is
    committed with the data, such as a stream's last micro-batch. See ``FeatureStore.create`` for
    ``partition_rule`` and ``hidden``. ``most_bytes`` is an upper bound on the table's in-memory
    size, if known.
    """

    name: str
    keys: list[str]
    partition_column: str | None
    description: str
    columns: dict[str, str]
    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    partition_rule: str | None = None
    hidden: list[str] = field(default_factory=list)
    most_bytes: int | None = None

    @property
    def schema(self) -> StructType:
        """The full storage schema, including hidden columns."""
        fields = (
            f"{quote_name(name)} {data_type}"
            for name, data_type in self.columns.items()
        )
        return StructType.fromDDL(", ".join(fields))

    @property
    def visible(self) -> StructType:
        """The schema exposed to readers, excluding hidden columns."""
        return StructType([col for col in self.schema if col.name not in self.hidden])

    @property
    def partition_by(self) -> list[str]:
        """The partition column as a list, empty if the table is unpartitioned."""
        return [self.partition_column] if self.partition_column else []


class FeatureStore:
    """Manages the feature tables under one directory and exposes them as a SQL database.

    Directories that this instance wrote and later replaced are retained for in-flight readers
    through the next write, and for at least ``retention_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.retention_seconds = retention_seconds
        self.database = Database(spark, database, location)
        self._data = f"{self.database.location}/data"
        self._records = f"{self.database.location}/tables"
        self._last_needed: dict[str, dict[storage.OwnedFolder, float]] = defaultdict(
            dict
        )
        self._published: dict[str, FeatureTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "FeatureStore":
        """Create an empty store scoped to the application's lifetime."""
        database = Database.temporary(spark)
        return cls(spark, database.location, database.name)

    def names(self) -> list[str]:
        """List the names of the tables in the store."""
        return [
            name
            for name in storage.list_names(self.spark, self._records)
            if self.exists(name)
        ]

    def exists(self, name: str) -> bool:
        """Return whether a table exists."""
        return bool(storage.list_names(self.spark, f"{self._records}/{name}"))

    def table(self, name: str) -> FeatureTable:
        """Load the metadata for the latest version of a table."""
        versions = storage.list_names(self.spark, f"{self._records}/{name}")
        if not versions:
            raise ValueError(f"unknown feature table: {name}")
        return FeatureTable(
            **storage.read_json(self.spark, f"{self._records}/{name}/{versions[-1]}")
        )

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of a table, optionally limited to the given partitions."""
        table = self.table(name)
        selected_partitions = table.folders.keys() & (
            table.folders if partitions is None else partitions
        )
        partition_dirs = {
            value: table.folders[value] for value in sorted(selected_partitions)
        }
        return self._read(table, partition_dirs).drop(*table.hidden)

    def create(
        self,
        name: str,
        keys: Sequence[str],
        df_or_schema: DataFrame | StructType,
        partition_column: str | None = None,
        description: str = "",
        partition_rule: str | None = None,
        hidden: Sequence[str] = (),
    ) -> FeatureTable:
        """Create a table from a DataFrame, or an empty table from a schema.

        Keys cannot move between partitions. ``partition_rule`` is a SQL expression that derives the
        partition value from the keys; it is used to validate every write and to prune lookups.
        Without a rule, each merge must scan the keys in all partitions for validation.

        ``hidden`` columns hold writer-only state, such as the sums used to compute a mean. Nothing
        is persisted if validation fails.
        """
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"a table name is a lower-case identifier, got {name!r}")
        if self.exists(name):
            raise ValueError(f"feature table {name} already exists")
        if not keys:
            raise ValueError("a feature table needs at least one key column")
        is_dataframe = isinstance(df_or_schema, DataFrame)
        df = (
            df_or_schema
            if is_dataframe
            else create_local_df(self.spark, [], df_or_schema)
        )
        table = FeatureTable(
            name, list(keys), partition_column, description, dict(df.dtypes)
        )
        require_columns(df, table.keys, "key column")
        require_columns(df, table.partition_by, "partition column")
        require_columns(
            df.drop(*table.keys, *table.partition_by), hidden, "column to hide"
        )
        if partition_rule:
            # Spark's analyzer rejects a rule that references non-key columns.
            create_local_df(
                self.spark, [], df.select(*map(column, keys)).schema
            ).selectExpr(partition_rule)
        table = replace(table, partition_rule=partition_rule, hidden=list(hidden))
        staged_dirs, size_bytes = self._stage(table, df) if is_dataframe else ({}, 0)
        return self._commit(replace(table, most_bytes=size_bytes), staged_dirs)

    def overwrite(self, name: str, df: DataFrame) -> FeatureTable:
        """Replace all rows of a table, keeping its keys, partition column and description."""
        table = self.table(name)
        staged_dirs, size_bytes = self._stage(table, df)
        return self._commit(replace(table, most_bytes=size_bytes), staged_dirs)

    def merge(
        self,
        name: str,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> FeatureTable:
        """Upsert rows by key, rewriting only partitions present in both the table and ``df``.

        By default, an incoming row replaces the existing row with the same key. If ``combine`` is
        given, it receives the union of existing and incoming rows and must return one row per key.
        """
        table = self.table(name)
        staged_dirs, size_bytes = self._stage(table, df)
        if table.partition_column and table.folders and not table.partition_rule:
            self._refuse_moved_keys(table, staged_dirs)
        partition_dirs = {**table.folders, **staged_dirs}
        shared_partitions = staged_dirs.keys() & table.folders.keys()
        if shared_partitions:
            target_df = self._read(
                table, {value: table.folders[value] for value in shared_partitions}
            )
            source_df = self._read(
                table, {value: staged_dirs[value] for value in shared_partitions}
            )
            merged_df = upsert(target_df, source_df, table.keys, combine)
            partition_dirs.update(
                self._write(table, merged_df, self._new_folder(table))
            )
        # A combined row may be larger than its inputs, which invalidates the size bound.
        is_bounded = table.most_bytes is not None and not (
            shared_partitions and combine
        )
        max_bytes = table.most_bytes + size_bytes if is_bounded else None
        return self._commit(
            replace(table, most_bytes=max_bytes), partition_dirs, progress
        )

    def describe_as(self, name: str, description: str) -> FeatureTable:
        """Update a table's description."""
        table = replace(self.table(name), description=description)
        self._published.pop(name, None)
        return self._commit(table, table.folders)

    def sql_name(self, name: str) -> str:
        """Publish the current table version to the catalog and return its SQL name."""
        self._publish(self.table(name))
        return self.database.sql_name(name)

    def unused_folders(self) -> list[str]:
        """List directories that no current table references, for cleanup by a retention job."""
        referenced_dirs = _get_referenced_write_dirs(*map(self.table, self.names()))
        write_dirs = storage.list_names(self.spark, self._data)
        return [
            f"{self._data}/{name}" for name in write_dirs if name not in referenced_dirs
        ]

    def _read(
        self, table: FeatureTable, partition_dirs: Mapping[str, str]
    ) -> DataFrame:
        if not partition_dirs:
            return create_local_df(self.spark, [], table.schema)
        reader = self.spark.read.schema(table.schema).option("basePath", self._data)
        df = reader.parquet(
            *(f"{self._data}/{path}" for path in partition_dirs.values())
        )
        return df.select(*map(column, table.columns))

    def _new_folder(self, table: FeatureTable) -> storage.OwnedFolder:
        write_dir = storage.OwnedFolder(self.spark, self._data, f"write={table.name}_")
        self._last_needed[table.name][write_dir] = -math.inf
        return write_dir

    def _write(
        self, table: FeatureTable, df: DataFrame, write_dir: storage.OwnedFolder
    ) -> dict[str, str]:
        if dict(df.dtypes) != table.columns:
            raise ValueError(
                f"{table.name} has the columns {table.columns}, not {df.dtypes}"
            )
        df.write.partitionBy(*table.partition_by).parquet(write_dir.path)
        if not table.partition_column:
            return {UNPARTITIONED: write_dir.name}
        partitions = storage.list_names(self.spark, write_dir.path)
        return {
            unquote(name.partition("=")[2]): f"{write_dir.name}/{name}"
            for name in partitions
        }

    def _stage(self, table: FeatureTable, df: DataFrame) -> tuple[dict[str, str], int]:
        """Stage rows and return their paths and size. Validate the files to avoid recomputation."""
        write_dir = self._new_folder(table)
        try:
            staged_dirs = self._write(table, df, write_dir)
            if NULL_PARTITION in staged_dirs:
                raise PrimaryKeyViolationError(
                    f"partition column {table.partition_column} is null or empty"
                )
            in_wrong_partition = F.lit(False)
            if table.partition_column and table.partition_rule:
                expected_partition = F.expr(table.partition_rule)
                in_wrong_partition = ~column(table.partition_column).eqNullSafe(
                    expected_partition
                )
            size_bytes = validate_keys_and_estimate_size(
                self._read(table, staged_dirs), table.keys, in_wrong_partition
            )
        except Exception:
            write_dir.clear()
            raise
        return staged_dirs, size_bytes

    def _refuse_moved_keys(
        self, table: FeatureTable, staged_dirs: Mapping[str, str]
    ) -> None:
        combined_df = self._read(table, table.folders).union(
            self._read(table, staged_dirs)
        )
        key_partitions_df = combined_df.select(
            *map(column, {*table.keys, table.partition_column})
        ).distinct()
        if violation := find_key_violations(key_partitions_df, table.keys).first():
            key = {name: violation[name] for name in table.keys}
            raise PrimaryKeyViolationError(
                f"the key {key} is stored in another partition"
            )

    def _commit(
        self,
        table: FeatureTable,
        partition_dirs: dict[str, str],
        progress: Mapping[str, Any] | None = None,
    ) -> FeatureTable:
        merged_progress = {**table.progress, **(progress or {})}
        new_table = replace(
            table,
            version=table.version + 1,
            folders=partition_dirs,
            progress=merged_progress,
        )
        manifest_path = f"{self._records}/{table.name}/{new_table.version:09d}.json"
        storage.write_json(self.spark, manifest_path, asdict(new_table))
        self._publish(new_table)

        referenced_dirs = _get_referenced_write_dirs(table, new_table)
        owned_dirs = self._last_needed[table.name]
        for write_dir, last_referenced_at in list(owned_dirs.items()):
            if write_dir.name in referenced_dirs:
                owned_dirs[write_dir] = time.monotonic()
            elif time.monotonic() - last_referenced_at >= self.retention_seconds:
                write_dir.clear()
                del owned_dirs[write_dir]
        return new_table

    def _publish(self, table: FeatureTable) -> None:
        """Sync the catalog's table and partition locations with this version."""
        published = self._published.pop(table.name, None)
        if published is None or (published != table and not table.partition_column):
            self.database.register(
                table.name,
                self._home(table),
                table.visible,
                partition_by=table.partition_by,
                description=table.description,
                properties={"primary_keys": ",".join(table.keys)},
            )
        if table.partition_column:
            self._publish_partitions(table, published.folders if published else {})
        self._published[table.name] = table

    def _home(self, table: FeatureTable) -> str:
        """Return the table location, required by the catalog even if partitions have their own."""
        if UNPARTITIONED in table.folders:
            return f"{self._data}/{table.folders[UNPARTITIONED]}"
        placeholder_dir = f"{self.database.location}/empty/{table.name}"
        storage.make_folder(self.spark, placeholder_dir)
        return placeholder_dir

    def _publish_partitions(
        self, table: FeatureTable, published_dirs: Mapping[str, str]
    ) -> None:
        alter_sql = f"ALTER TABLE {self.database.sql_name(table.name)}"
        add_clauses = []
        for value in published_dirs.keys() | table.folders.keys():
            partition_spec = f"PARTITION ({quote_name(table.partition_column)} = {to_sql_string_literal(value)})"
            location = "LOCATION " + to_sql_string_literal(
                f"{self._data}/{table.folders.get(value)}"
            )
            if value not in published_dirs:
                add_clauses.append(f"{partition_spec} {location}")
            elif value not in table.folders:
                self.spark.sql(f"{alter_sql} DROP IF EXISTS {partition_spec}")
            elif published_dirs[value] != table.folders[value]:
                self.spark.sql(f"{alter_sql} {partition_spec} SET {location}")
        if add_clauses:
            self.spark.sql(f"{alter_sql} ADD IF NOT EXISTS {' '.join(add_clauses)}")


def _get_referenced_write_dirs(*tables: FeatureTable) -> set[str]:
    return {
        path.partition("/")[0] for table in tables for path in table.folders.values()
    }
