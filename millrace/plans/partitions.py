"""Ensure enough parallelism for expensive per-row operations."""

from pyspark.sql import DataFrame

from millrace import storage

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 2**20


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame across all cores if it has too few input splits.

    A few megabytes of input can take minutes to decode or score. A DataFrame with at least one
    file or row group per core is returned unchanged, so large inputs are never shuffled here.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return df
    estimated_splits = sum(
        1 + storage.get_file_size(spark, file) // ROW_GROUP_BYTES for file in files
    )
    return df if estimated_splits >= num_cores else df.repartition(num_cores)
