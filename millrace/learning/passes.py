"""Cache training rows as array blocks for iterative algorithms that run hundreds of passes."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from typing import Any, Self

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from millrace.learning.examples import get_task_count
from millrace.storage import list_names
from millrace.workspace import create_scratch_folder

# Checkpoint interval: caps the number of updates replayed to recompute a lost block.
CHANGES_BETWEEN_SAVES = 25
# Results above this total size are pre-aggregated on the executors, in groups of this many tasks.
COLLECTED_BYTES, TASKS_PER_SUM = 320_000, 64
# Blocks are already bytes. A serialized level would compress them, so every pass must decompress.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def get_pass_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks per pass, capped at one per core because the tasks are short."""
    return min(get_task_count(row_count), spark.sparkContext.defaultParallelism)


def _sum_in_order(parts: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(part for _, part in sorted(parts, key=lambda pair: pair[0]))


class CachedBlocks:
    """Context manager that caches data blocks and their training state on the executors.

    Each cached record adds a fixed overhead to every pass, so use ``per_record`` to batch small
    blocks together.
    """

    def __init__(self, spark: SparkSession, blocks: RDD, per_record: int = 1):
        self._spark = spark
        self._changes = 0
        self._folder = None
        records = blocks.mapPartitions(lambda partition: batched(partition, per_record))
        self._accepted = self._latest = records.persist(CACHE_LEVEL)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._latest.unpersist()
        self._accepted.unpersist()
        if self._folder:
            self._folder.clear()

    def propose(self, update_fn: Callable[[Any], Any]) -> None:
        """Stage updated copies of the accepted blocks for subsequent aggregations."""
        if self._latest is not self._accepted:
            self._latest.unpersist()
        updated_rdd = self._accepted.map(lambda blocks: tuple(map(update_fn, blocks)))
        self._latest = updated_rdd.persist(CACHE_LEVEL)

    def total(
        self, map_fn: Callable[[Any], np.ndarray], result_bytes: int
    ) -> np.ndarray:
        """Sum ``map_fn`` over all blocks. ``result_bytes`` is the estimated size of its result."""

        def sum_partition(
            index: int, records: Iterator[tuple]
        ) -> Iterator[tuple[int, np.ndarray]]:
            yield index, sum(map(map_fn, chain.from_iterable(records)))

        sums = self._latest.mapPartitionsWithIndex(sum_partition)
        num_tasks = self._latest.getNumPartitions()
        if (num_tasks - 1) * result_bytes > COLLECTED_BYTES:
            num_groups = math.ceil(num_tasks / TASKS_PER_SUM)
            sums = sums.groupBy(lambda kv: kv[0] % num_groups, num_groups).mapValues(
                _sum_in_order
            )
        return _sum_in_order(sums.collect())

    def each(self, map_fn: Callable[[Any], Any]) -> list[Any]:
        """Apply ``map_fn`` to each accepted block and collect the results."""
        return self._accepted.flatMap(lambda blocks: map(map_fn, blocks)).collect()

    def accept(self) -> None:
        """Commit the staged blocks. Call this after an aggregation has materialized them."""
        if self._latest is self._accepted:
            return
        self._accepted.unpersist()
        self._accepted, self._changes = self._latest, self._changes + 1
        if self._changes % CHANGES_BETWEEN_SAVES == 0:
            self._save()

    def _save(self) -> None:
        sc = self._spark.sparkContext
        previous_folder = self._folder
        self._folder = create_scratch_folder(self._spark, "blocks")
        self._accepted.saveAsPickleFile(self._folder.path, batchSize=1)
        self._accepted.unpersist()
        files = [
            self._folder / name for name in list_names(self._spark, self._folder.path)
        ]
        checkpoint_rdd = sc.union(
            [sc.pickleFile(file, 1).coalesce(1) for file in files]
        )
        self._accepted = self._latest = checkpoint_rdd.persist(CACHE_LEVEL)
        if previous_folder:
            previous_folder.clear()
