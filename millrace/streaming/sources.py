"""Streaming sources for Parquet tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace import storage

DEFAULT_BATCH_BYTES = 256 * 2**30


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet file or directory as a stream with an explicit schema.

    New files are picked up as they arrive. Each micro-batch reads about ``batch_bytes`` of files,
    which limits the amount of data reprocessed after a restart.
    """
    if storage.is_file(spark, path):
        # The file source requires a directory unless the path is a glob pattern.
        parent, sep, name = path.rpartition("/")
        path = parent + sep + "{" + re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name) + "}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
