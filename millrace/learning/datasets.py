"""Shard training datasets evenly and cache them, so all workers run the same number of steps."""

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.columns import column
from millrace.functions.numbers import integer_divide
from millrace.operators.joins import row_bytes
from millrace.operators.ordering import with_random_rank

PIECE_BYTES = 256 * 2**20
SMALL_PIECE_BYTES = 2**20
LAYOUT_COLUMNS = ("shard", "piece", "place", "set_size")


def assign_shards(
    df: DataFrame, key: str, shards: int, seed: int, pieces: int | None = None
) -> DataFrame:
    """Shuffle rows deterministically into shards whose sizes differ by at most one.

    Adds ``shard``, ``place`` (the row's index within its shard), ``set_size`` (the total row
    count) and ``piece`` (a chunk of consecutive rows processed by a single task).
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    rank = F.col("random_rank")
    row_count = F.col("group_size")
    shard = integer_divide(rank * shards, row_count)
    return with_random_rank(df, key, seed, slices=pieces).select(
        *map(column, df.columns),
        shard.cast("int").alias("shard"),
        F.col("random_slice").alias("piece"),
        (rank - integer_divide(shard * row_count + (shards - 1), shards)).alias(
            "place"
        ),
        row_count.alias("set_size"),
    )


def assign_batches(sharded_df: DataFrame, shards: int, batch_size: int) -> DataFrame:
    """Add ``batch_no`` and ``steps_per_epoch``, the number of full batches in every shard.

    Remainder rows get null for both ``shard`` and ``batch_no``.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, got {batch_size}")
    steps = integer_divide(F.col("set_size"), shards * batch_size)
    batch_no = integer_divide(F.col("place"), batch_size)
    return sharded_df.withColumns(
        {
            "shard": F.when(batch_no < steps, F.col("shard")),
            "batch_no": F.when(batch_no < steps, batch_no),
            "steps_per_epoch": steps,
        }
    )


@dataclass(frozen=True)
class CachedDataset:
    """A serializable handle to a sharded dataset in shared storage, usable from any worker."""

    path: str
    schema: str
    row_count: int
    shards: int

    def __len__(self) -> int:
        return self.row_count

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset, including the columns added by ``assign_shards``."""
        return spark.read.schema(self.schema).parquet(self.path)

    def steps_per_epoch(self, batch_size: int) -> int:
        """Return the number of full batches available in every shard."""
        return self.row_count // (self.shards * batch_size)

    def batches(
        self,
        shard: int,
        batch_size: int,
        epochs: int | None = 1,
        transform: Callable[[pa.Table], Any] = lambda batch: batch,
    ) -> Iterator[Any]:
        """Yield one shard's full batches to a training worker without requiring Spark.

        Only that shard's files are opened. If ``epochs`` is None, repeat indefinitely.
        """
        if not 0 <= shard < self.shards:
            raise ValueError(
                f"shard must lie between 0 and {self.shards - 1}, got {shard}"
            )
        steps = self.steps_per_epoch(batch_size)
        if not steps:
            return
        for _ in itertools.count() if epochs is None else range(epochs):
            yield from map(
                transform, itertools.islice(self._epoch(shard, batch_size), steps)
            )

    def _epoch(self, shard: int, batch_size: int) -> Iterator[pa.Table]:
        # Arrow expects a percent-encoded URI and uses s3 instead of Hadoop's s3a scheme.
        uri = quote(self.path, safe=":/@").replace("s3a://", "s3://", 1)
        shard_dataset = pyarrow.dataset.dataset(
            f"{uri}/shard={shard}", partitioning="hive"
        )
        data_columns = [
            name for name in shard_dataset.schema.names if name not in LAYOUT_COLUMNS
        ]

        def get_sort_key(fragment: pyarrow.dataset.Fragment) -> tuple[int, str]:
            return (
                pyarrow.dataset.get_partition_keys(fragment.partition_expression)[
                    "piece"
                ],
                fragment.path,
            )

        buffer = shard_dataset.schema.empty_table().select(data_columns)
        for fragment in sorted(shard_dataset.get_fragments(), key=get_sort_key):
            for record_batch in fragment.to_batches(
                columns=data_columns, batch_size=batch_size
            ):
                buffer = pa.concat_tables([buffer, pa.table(record_batch)])
                if buffer.num_rows >= batch_size:
                    yield buffer.slice(0, batch_size)
                    buffer = buffer.slice(batch_size)


def cache_dataset(
    df: DataFrame, folder: str, key: str, workers: int, seed: int = 0
) -> CachedDataset:
    """Write the dataset as one shard per worker, or reuse an existing cache entry.

    The cache key uses a checksum of the rows rather than the query, so changed data never returns
    a stale entry and identical data gets a cache hit from any session.
    """
    spark = df.sparkSession
    checksum_expr = F.bit_xor(F.xxhash64(*map(column, df.columns)))
    size_expr = F.coalesce(F.sum(row_bytes(df)), F.lit(0))
    row_count, size_bytes, checksum = df.agg(
        F.count("*"), size_expr, checksum_expr
    ).first()
    cache_key = repr((df.dtypes, row_count, size_bytes, checksum, key, workers, seed))
    metadata_path = f"{folder}/{hashlib.sha256(cache_key.encode()).hexdigest()}.json"
    if storage.exists(spark, metadata_path):
        return CachedDataset(**storage.read_json(spark, metadata_path))

    parallelism = min(
        size_bytes // SMALL_PIECE_BYTES, 4 * spark.sparkContext.defaultParallelism
    )
    sharded_df = assign_shards(
        df,
        key,
        workers,
        seed,
        max(workers, parallelism, math.ceil(size_bytes / PIECE_BYTES)),
    )
    path = storage.OwnedFolder(spark, storage.qualify_path(spark, folder), "set_").path
    sorted_df = sharded_df.sortWithinPartitions("shard", "piece", "place")
    sorted_df.write.partitionBy("shard", "piece").parquet(path)
    cached_dataset = CachedDataset(
        path, sharded_df.schema.toNullable().toDDL(), row_count, workers
    )
    # A concurrent job may have cached the same rows; either copy is valid.
    with suppress(FileExistsError):
        storage.write_json(spark, metadata_path, asdict(cached_dataset))
    return cached_dataset
