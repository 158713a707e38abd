"""Test that blocks are cached in a few deserialized records and are all updated and summed."""

import numpy as np

from millrace.learning import passes
from millrace.learning.passes import CachedBlocks


def test_small_blocks_stay_batched_across_updates_and_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(passes, "CHANGES_BETWEEN_SAVES", 2)
    rdd = spark.sparkContext.parallelize([np.array([i]) for i in range(20)], 2)
    existing_ids = set(spark._jsc.getPersistentRDDs())
    with CachedBlocks(spark, rdd, per_record=4) as blocks:
        for step in (1, 2, 3):
            blocks.propose(lambda block: block + 1)
            assert blocks.total(lambda block: block, 8).tolist() == [190 + 20 * step]
            blocks.accept()
            cached_rdds = spark._jsc.getPersistentRDDs()
            (cached_rdd,) = (
                cached_rdds[rdd_id] for rdd_id in set(cached_rdds) - existing_ids
            )
            assert (
                cached_rdd.count() <= 6 and cached_rdd.getStorageLevel().deserialized()
            )
        assert blocks.each(lambda block: block.item()) == list(range(3, 23))
