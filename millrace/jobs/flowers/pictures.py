"""Image ingestion and training data preparation: labels, caches, batches and tensors."""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.inputs import read_input, read_repartitioned_input
from millrace.learning.datasets import (
    CachedDataset,
    cache_dataset,
    assign_shards,
    assign_batches,
)
from millrace.learning.transforms import BatchTransform
from millrace.operators.sampling import TRAIN, VALIDATION, random_split
from millrace.plans.concurrency import map_concurrently
from millrace.preparation.categories import with_label_index
from millrace.session import get_shuffle_partitions
from millrace.sources.files import folder_name, read_binary_files
from millrace.sources.images import (
    TENSOR_SIDE,
    TENSOR_TRANSFORM,
    is_readable,
    iter_readable_batches,
)
from millrace.sources.tables import write_table
from millrace.storage import OwnedFolder
from millrace.workspace import create_scratch_folder

KEY = "file_path"
LABEL = "label"
SEED = 12345
WORKERS = 2
BATCH_SIZE = 32


def assign_image_split() -> Column:
    """Assign each image to 'train' or 'validation' using a deterministic 90/10 split."""
    return random_split(KEY, {TRAIN: 0.9, VALIDATION: 0.1}, SEED)


def ingest_files(files: DataFrame, output_path: str) -> DataFrame:
    """Write binary files to a table, labelling each with the name of its parent folder."""
    labelled_df = files.select(
        KEY,
        "modified_at",
        F.octet_length("content").cast("bigint").alias("content_bytes"),
        "content",
        folder_name(KEY).alias(LABEL),
    )
    return write_table(labelled_df, output_path)


def ingest_folder(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Run ``ingest_files`` on a directory tree with one subdirectory per class."""
    return ingest_files(read_binary_files(spark, folder), output_path)


def cache_images(
    images: DataFrame, folder: str, workers: int = WORKERS
) -> dict[str, CachedDataset]:
    """Cache the raw bytes of labelled images as 'train' and 'validation' datasets."""
    labelled_df = with_label_index(images.dropna(subset=[LABEL]), LABEL)
    examples_df = labelled_df.select(KEY, LABEL, "label_index", "content")

    def cache_split(split: str) -> CachedDataset:
        return cache_dataset(
            examples_df.where(assign_image_split() == split), folder, KEY, workers
        )

    splits = [TRAIN, VALIDATION]
    return dict(
        zip(
            splits,
            map_concurrently(images.sparkSession, cache_split, splits, len(splits)),
        )
    )


def cache_readable_images(
    images: DataFrame, folder: str, workers: int = WORKERS
) -> tuple[CachedDataset, DataFrame]:
    """Cache the raw bytes of readable, labelled images and list the unreadable files.

    Unreadable files are filtered out before sharding, so every decoded batch is full.
    """
    labelled_df = with_label_index(images.dropna(subset=[LABEL]), LABEL)
    readable_df = labelled_df.where(is_readable("content")).select(
        KEY, "label_index", "content"
    )
    unreadable_df = images.where(~is_readable("content")).select(KEY)
    rejected_df = write_table(
        unreadable_df, OwnedFolder(images.sparkSession, folder, "unreadable_").path
    )
    return cache_dataset(readable_df, folder, KEY, workers), rejected_df


def iter_worker_batches(
    dataset: CachedDataset,
    worker_index: int,
    batch_size: int = BATCH_SIZE,
    epochs: int | None = 1,
    transform: BatchTransform = TENSOR_TRANSFORM,
) -> Iterator[dict[str, np.ndarray]]:
    """Iterate over one worker's full batches of readable images, transforming them on read."""
    return dataset.batches(worker_index, batch_size, epochs, transform)


def build_feed_report(
    spark: SparkSession,
    dataset: CachedDataset,
    batch_size: int = BATCH_SIZE,
    transform: BatchTransform = TENSOR_TRANSFORM,
) -> DataFrame:
    """Return the label and checksum of each example in one epoch of ``iter_worker_batches``.

    Uses the same batches and transform, but runs at the cluster's full parallelism.
    """

    def summarize_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("place")
        examples = transform(batch)
        pixels = np.rint((examples["features"] + 1) * 127.5).astype(np.uint8)
        return pa.table(
            {
                "shard": batch["shard"],
                "batch_no": batch["batch_no"],
                "example_no": np.arange(len(batch), dtype=np.int32),
                "label_index": examples["label_index"],
                "tensor_sha256": [sha256(tensor).hexdigest() for tensor in pixels],
            }
        )

    batched_df = assign_batches(dataset.read(spark), dataset.shards, batch_size).dropna(
        subset="shard"
    )
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    batches = batched_df.repartition(num_partitions, "shard", "batch_no").groupBy(
        "shard", "batch_no"
    )
    return batches.applyInArrow(
        summarize_batch,
        "shard int, batch_no bigint, example_no int, label_index int, tensor_sha256 string",
    )


def _compute_tensor_means(files: pa.Array, labels: pa.Array) -> pa.Array:
    """Compute the RGB channel means and the top-half mean of each transformed image tensor."""
    batch = pa.record_batch({"content": files, "label_index": labels})
    means = {}
    for indices in iter_readable_batches(files):
        tensors = TENSOR_TRANSFORM(batch.take(indices))["features"]
        halves = tensors.reshape(-1, 2, TENSOR_SIDE // 2, TENSOR_SIDE, 3)
        halves = halves.mean(axis=2, dtype=float).mean(axis=2)
        means.update(
            zip(indices, np.c_[halves.mean(axis=1), halves[:, 0].mean(axis=1)])
        )
    return pa.array(map(means.get, range(len(files))), pa.list_(pa.float64()))


def flower_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest image files, labelled by folder, and return a checksum of each stored file."""
    files = read_input(spark, data_dir, "flower_images")
    return ingest_files(files, create_scratch_folder(spark, "pictures").path).select(
        KEY,
        "modified_at",
        F.col(LABEL).alias("folder_label"),
        "content_bytes",
        F.sha2("content", 256).alias("content_sha256"),
    )


def flower_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labels in sorted order and add the label index to each image."""
    return with_label_index(
        read_input(spark, data_dir, "flower_images").select(KEY, LABEL), LABEL
    )


def flower_training_cache(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    workers: int = WORKERS,
) -> DataFrame:
    """Cache a 90/10 train/validation split of the labelled images and list the cached records."""
    images = read_input(spark, data_dir, "flower_images")
    datasets = cache_images(
        images, folder or create_scratch_folder(spark, "cache").path, workers
    )
    train_df, val_df = (
        dataset.read(spark).select(
            KEY,
            LABEL,
            F.octet_length("content").cast("bigint").alias("content_bytes"),
            F.lit(split).alias("split"),
            F.lit(len(dataset)).cast("bigint").alias("split_rows"),
        )
        for split, dataset in datasets.items()
    )
    return train_df.union(val_df)


def flower_sharded_batches(
    spark: SparkSession,
    data_dir: str,
    shards: int = WORKERS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Partition the labelled images into equal-sized shards of full batches."""
    labelled_df = (
        read_input(spark, data_dir, "flower_images").dropna(subset=[LABEL]).select(KEY)
    )
    batched_df = assign_batches(
        assign_shards(labelled_df, KEY, shards, SEED), shards, batch_size
    )
    return batched_df.select(KEY, "shard", "batch_no", "steps_per_epoch")


def flower_worker_feed(
    spark: SparkSession,
    data_dir: str,
    shards: int = WORKERS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Report every example the workers receive in one epoch of full, decoded batches."""
    images = read_input(spark, data_dir, "flower_images")
    folder = create_scratch_folder(spark, "cache")
    dataset, _ = cache_readable_images(images, folder.path, shards)
    return build_feed_report(spark, dataset, batch_size)


def flower_image_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image into a 224 x 224 x 3 tensor and compute its means in the same UDF."""
    images = with_label_index(
        read_repartitioned_input(spark, data_dir, "flower_images"), LABEL
    )
    mean_cols = ["red_mean", "green_mean", "blue_mean", "top_mean"]
    means = F.arrow_udf(_compute_tensor_means, "array<double>")(
        "content", "label_index"
    )
    return images.withColumn("means", means).select(
        KEY,
        "label_index",
        F.col("means").isNotNull().alias("readable"),
        *(F.col("means")[i].alias(name) for i, name in enumerate(mean_cols)),
    )
