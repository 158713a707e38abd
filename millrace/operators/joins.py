"""Lookup joins that handle tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from millrace.functions.columns import column
from millrace.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.millrace.broadcastBytes"
DEFAULT_BROADCAST_BYTES = str(96 * 2**20)

WORD_BYTES = 8
HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 1000
KEY_SAMPLE_SHARE = 0.01

_SALT = "_salt"


def _variable_length_bytes(value: Column, data_type: DataType) -> Column | None:
    """Return the byte size of a value's variable-length data, or None for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        size = F.octet_length(value)
    elif isinstance(data_type, StructType):
        size = _record_bytes(
            [(value[field.name], field.dataType) for field in data_type]
        )
    elif isinstance(data_type, ArrayType):
        size = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + _record_bytes([(x, data_type.elementType)]),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        size = _variable_length_bytes(F.map_entries(value), ArrayType(entry_type))
    else:
        return None
    return F.coalesce(size, F.lit(0))


def _record_bytes(values: Sequence[tuple[Column, DataType]]) -> Column:
    variable_sizes = (
        _variable_length_bytes(value, data_type) for value, data_type in values
    )
    fixed_size = F.lit(WORD_BYTES * len(values)).cast("bigint")
    return sum((size for size in variable_sizes if size is not None), fixed_size)


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the in-memory size of each row, in bytes."""
    return (
        _record_bytes([(column(field.name), field.dataType) for field in df.schema])
        + WORD_BYTES
    )


def measure_bytes(df: DataFrame) -> int:
    """Compute a DataFrame's in-memory size in bytes. File sizes understate it, often by 10x."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def fits_broadcast(table: DataFrame, known_bytes: int | None = None) -> bool:
    """Check whether a table's measured or known size is within the broadcast limit.

    Returns False if Spark's automatic broadcast joins are disabled and no explicit limit is set.
    """
    conf = table.sparkSession.conf
    is_disabled = conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    limit = int(
        conf.get(
            BROADCAST_LIMIT_SETTING, "0" if is_disabled else DEFAULT_BROADCAST_BYTES
        )
    )
    return (
        limit > 0
        and (measure_bytes(table) if known_bytes is None else known_bytes) <= limit
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table on ``keys``, appending the table's non-key columns.

    A table within the broadcast limit is broadcast to avoid shuffling ``rows``. Otherwise both
    sides are shuffled, and hot keys in ``rows`` are salted across partitions. The table is read
    twice, so it should be materialized or cheap to recompute.

    Pass ``table_bytes`` to skip measuring a table of known size. ``keys_from`` is a cheaper
    DataFrame with the same key values as ``rows``, used for hot key detection.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or inner join, not {how}")
    keys = list(keys)
    if fits_broadcast(table, table_bytes):
        joined = rows.join(F.broadcast(table), keys, how)
    elif rows.isStreaming:
        # A stream's hot keys are not known up front; AQE handles skew in each micro-batch.
        joined = rows.join(table, keys, how)
    else:
        joined = _salted_join(
            rows, table, keys, how, rows if keys_from is None else keys_from
        )
    lookup_cols = [name for name in table.columns if name not in keys]
    return joined.select(*map(column, rows.columns + lookup_cols))


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, keys_from: DataFrame
) -> DataFrame:
    key_hash = F.xxhash64(
        *(column(key).try_cast(table.schema[key].dataType) for key in keys)
    )
    hot_hashes = _estimate_hot_keys(keys_from, key_hash)
    if not hot_hashes:
        return rows.join(table, keys, how)
    n_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = key_hash.isin(hot_hashes)
    hash_salt = F.pmod(key_hash, F.lit(n_salts)).cast("int")
    # Salting by input partition id spreads even exact duplicates and is stable across task retries.
    salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(hash_salt)
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(n_salts - 1))).otherwise(
        F.array(hash_salt)
    )
    # Use the salt directly as the partition id; hashing would put several salts in one partition.
    salted = rows.withColumn(_SALT, salt).repartitionById(n_salts, _SALT)
    replicated = table.withColumn(_SALT, F.explode(salts)).repartitionById(
        n_salts, _SALT
    )
    return salted.join(replicated, [*keys, _SALT], how)


def _estimate_hot_keys(df: DataFrame, value: Column) -> list[int]:
    """Estimate hot keys from a sample. They affect partition balance, not the join result."""
    counts = (
        df.select(value.alias("value"))
        .sample(KEY_SAMPLE_SHARE, 0)
        .groupBy("value")
        .count()
    )
    hot_keys = counts.where(F.col("count") > HOT_KEY_ROWS * KEY_SAMPLE_SHARE)
    return [row.value for row in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]
