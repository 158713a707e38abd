"""Test sharding rows and reading them back as a training worker would."""

from collections import Counter
from itertools import islice

import pytest
from pyspark.sql import functions as F

from millrace.learning import datasets
from millrace.learning.datasets import cache_dataset, assign_shards, assign_batches
from tests.support import assert_rows


@pytest.mark.parametrize("count, shards, size", [(100, 3, 8), (63, 2, 32), (64, 2, 32)])
def test_shards_have_equal_number_of_full_batches(spark, count, shards, size):
    def collect_assignments(partitions: int):
        df = assign_shards(
            spark.range(0, count, numPartitions=partitions), "id", shards, seed=1
        )
        return (
            assign_batches(df, shards, size).select("id", "shard", "batch_no").collect()
        )

    actual = collect_assignments(1)
    steps = count // (shards * size)
    expected = Counter(
        {(shard, step): size for shard in range(shards) for step in range(steps)}
    )
    expected[None, None] = count - expected.total()
    assert Counter((row.shard, row.batch_no) for row in actual) == expected
    assert_rows(collect_assignments(5), actual)


def test_worker_reads_batches_from_its_own_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(datasets, "PIECE_BYTES", 120)
    dataset = cache_dataset(
        spark.range(101), str(tmp_path / "a cache"), "id", workers=2
    )
    expected = (
        assign_batches(dataset.read(spark), 2, 8).dropna().orderBy("place").collect()
    )
    assert len(dataset) == 101 and dataset.steps_per_epoch(8) == 6
    for shard in (0, 1):
        batches = [
            batch["id"].to_pylist() for batch in dataset.batches(shard, 8, epochs=2)
        ]
        assert set(map(len, batches)) == {8}
        assert (
            sum(batches, []) == [row.id for row in expected if row.shard == shard] * 2
        )
    assert len(list(islice(dataset.batches(0, 8, epochs=None), 50))) == 50
    assert not list(dataset.batches(0, 51, epochs=None))


def test_cache_is_reused_for_identical_data(spark, tmp_path):
    def cache_with_value(df, value: int):
        return cache_dataset(
            df.withColumn("value", F.lit(value)), str(tmp_path), "id", workers=3
        )

    first = cache_with_value(spark.range(20), 1)
    assert len(first.read(spark).inputFiles()) >= 3
    assert cache_with_value(spark.range(19, -1, -1), 1) == first
    assert cache_with_value(spark.range(20), 2).path != first.path
