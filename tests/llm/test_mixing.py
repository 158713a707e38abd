"""Tests that mixing meets each source's target exactly and samples blocks deterministically."""

from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.mixing import Mixture, list_sources
from millrace.llm.mixing_plan import MixingPlan, allocate_capped_targets, permute
from tests.llm import plain
from tests.support import assert_rows


def compute_capped_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Allocate 150% of the total size by weight, redistributing any excess over 2x a source's size."""
    caps = 2.0 * np.array(sizes)
    weights = np.array(weights)
    targets = 1.5 * sum(sizes) * weights / weights.sum()
    while (excess := (targets - caps).clip(0).sum()) > 0:
        uncapped_weights = weights * (targets < caps)
        targets = (
            np.minimum(targets, caps)
            + excess * uncapped_weights / uncapped_weights.sum()
        )
    return targets.tolist()


def test_targets_are_capped():
    sizes = [10, 1000, 0, 300, 90]
    weights = [5, 2, 1, 5, 2]
    assert allocate_capped_targets(sizes, weights, 1.5, 2) == pytest.approx(
        compute_capped_targets(sizes, weights)
    )
    assert allocate_capped_targets([10, 10], [1, 0], 1.5, 2) == [20, 0]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permute_returns_each_index_once(count):
    permutations = [
        permute(
            np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(count))
    assert count < 16 or sorted(permutations[0]) != permutations[0] != permutations[1]


def test_shards_are_multinomial_samples_that_sum_to_targets():
    plan = MixingPlan(
        np.array([40_003, 0, 9_000, 5]), np.array([30_000, 0, 15_001, 10]), 10, 50, 0
    )
    slots = pa.Table.from_batches(map(plan.slots, range(plan.n_shards))).to_pandas()
    assert slots.groupby("source_no").length.sum().to_dict() == {
        0: 30_000,
        2: 15_001,
        3: 10,
    }
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
    assert sorted(slots.shard * 50 + slots.slot) == list(range(len(slots)))
    first_source_counts = slots[slots.source_no == 0].groupby("shard").size().iloc[:90]
    assert first_source_counts.mean() == pytest.approx(50 * 2 / 3, abs=0.2)
    assert first_source_counts.std() == pytest.approx((50 * 2 / 9) ** 0.5, rel=0.25)


def test_blocks_documents_and_usage_are_consistent(frame):
    sources = [None, "a", "a", "a", "b"]
    texts = {
        doc_id: " ".join(f"{doc_id}:{pos}" for pos in range(doc_id % 37))
        for doc_id in range(200)
    }
    docs_df = frame(
        plain.EDGE_CASE_SCHEMA,
        [(doc_id, texts[doc_id], "en", sources[doc_id % 5]) for doc_id in texts],
    )
    options = {"total_share": 1.2, "block_length": 16, "shard_blocks": 20}
    mixture = Mixture(docs_df, {"a": 2, "b": 5, None: 1}, **options)
    usage = mixture.usage().collect()
    blocks = mixture.blocks().collect()

    word_counts = Counter(word for block in blocks for word in block.words)
    mixed_rows = mixture.documents().collect()
    assert word_counts == Counter(
        word for row in mixed_rows for word in row.text.split()
    )
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert {row.doc_id: row.taken for row in usage} == {
        doc_id: words_per_doc[doc_id] for doc_id in texts
    }
    assert sum(len(block.words) != 16 for block in blocks) <= 2 * len(set(sources))
    assert all(
        sources[doc_id % 5] == block.source
        for block in blocks
        for doc_id in block.doc_ids
    )
    repartitioned = Mixture(
        docs_df.repartition(7), {"a": 2, "b": 5, None: 1}, **options
    )
    assert_rows(repartitioned.blocks(), blocks)


def test_usage_counts_only_packed_words(frame, monkeypatch):
    docs_df = frame(
        plain.EDGE_CASE_SCHEMA,
        [(doc_id, f"{doc_id} " * 5, "en", "a") for doc_id in range(20)],
    )
    mixture = Mixture(docs_df, {"a": 1}, block_length=8)
    # Inject a fault so that only one word of each span is packed.
    monkeypatch.setattr(
        "millrace.llm.mixing.in_span", lambda items, _: F.slice(items, 1, 1)
    )
    packed_counts = Counter(
        int(word) for block in mixture.blocks().collect() for word in block.words
    )
    assert packed_counts.total() < 100
    assert {row.doc_id: row.taken for row in mixture.usage().collect()} == packed_counts


def test_mixture_handles_edge_cases(odd_documents, no_documents, as_if_large):
    assert list_sources(odd_documents) == ["a", "b", "é", None]
    mixture = Mixture(odd_documents, {"a": 1, "b": 1, None: 1}, total_share=5)
    rows_with_size = [
        (row, len(plain.words(row[1]))) for row in plain.EDGE_CASE_DOCUMENTS
    ]
    expected_usage = [
        (row[0], size, 0 if row[3] == "é" else 2 * size) for row, size in rows_with_size
    ]
    assert_rows(mixture.usage().select("doc_id", "size", "taken"), expected_usage)
    expected_docs = [
        (*row, *plain.CONFLICTING_COLUMNS)
        for row, size in rows_with_size
        if size and row[3] != "é"
    ]
    assert_rows(mixture.documents(), expected_docs * 2)
    assert jobs.build_weighted_mixture(no_documents).usage().collect() == []


def test_job_meets_each_source_target(spark, data):
    usage = jobs.source_mixture(spark, data).toPandas()
    sources = usage.groupby(["source", "source_size", "target"], as_index=False).sum()
    weights = [weight for _, weight in zip(sources.index, cycle([5, 2, 1]))]
    assert sources.source_size.tolist() == sources["size"].tolist()
    assert sources.target.tolist() == pytest.approx(
        compute_capped_targets(sources["size"], weights)
    )
    assert (sources.target - sources.taken).between(0, 1, "left").all()
    assert usage.taken.between(0, 2 * usage["size"]).all()
