"""Tests that the Jaccard join finds the same groups as a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from millrace.llm import jaccard_join, jobs, partenum
from millrace.llm.batches import Lists, lengths_to_offsets
from millrace.llm.components import connected_components
from millrace.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    find_near_duplicates,
    similar_pairs,
)
from millrace.llm.partenum import Similarity
from tests.llm import plain
from tests.support import assert_rows


def make_near_threshold_texts() -> list[str]:
    """Build variants on both sides of the threshold, a chain, and texts that share a passage."""
    texts = []
    for seed, length in enumerate([3, 7, 8, 12, 19, 20, 35, 36, 66, 70, 130, 260, 600]):
        original = plain.prose(seed, length)
        texts += [plain.perturb_text(original, i, i * length // 150) for i in range(12)]
        texts += [
            f"{original} {plain.prose(99, extra)}" for extra in (1, (length - 4) // 3)
        ]
    chain = plain.prose(50, 300).split()
    texts += [" ".join(chain[start : start + 74]) for start in range(0, 220, 10)]
    texts += [
        f"{plain.prose(60, 64)} {plain.prose(100 + i, 8 + i % 9, 3)}" for i in range(60)
    ]
    random.Random(0).shuffle(texts)
    return texts


def expected_rows(
    ids: list, texts: list, similarity: Similarity = Similarity()
) -> list[tuple]:
    sets = [plain.shingles(text, similarity.words) for text in texts]
    labels = plain.components(
        len(sets), plain.find_similar_pairs(sets, similarity.percent)
    )
    members = {
        label: [doc_id for doc_id, doc_label in zip(ids, labels) if doc_label == label]
        for label in labels
    }
    return [
        (
            doc_id,
            len(shingles),
            min(set(members[label]) - {None}, default=None),
            len(members[label]),
        )
        for doc_id, shingles, label in zip(ids, sets, labels)
    ]


def expected_link_counts(ids: list, texts: list) -> list[tuple]:
    pairs = plain.find_similar_pairs(list(map(plain.shingles, texts)))
    degrees = Counter(node for pair in pairs for node in pair)
    return [(doc_id, degrees[i]) for i, doc_id in enumerate(ids)]


@pytest.mark.parametrize("spare_parts", [partenum.SPARE_PARTS, 1])
@pytest.mark.parametrize(
    "words, percent", [(5, 75), (1, 75), (1, 30), (2, 90), (3, 100)]
)
def test_similar_sets_share_a_signature(monkeypatch, words, percent, spare_parts):
    monkeypatch.setattr(partenum, "SPARE_PARTS", spare_parts)
    similarity = Similarity(words, percent)
    texts = make_near_threshold_texts() + [
        plain.prose(seed, 1 + seed % 9, 9) for seed in range(300)
    ]
    sets = similarity.shingles(pa.array(texts))
    assert sets.lengths.tolist() == [len(plain.shingles(text, words)) for text in texts]
    _, codes, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    shared = Lists(
        sets.values[is_shared],
        lengths_to_offsets(Lists(is_shared, sets.offsets).sums()),
    )
    signatures = similarity.signatures(sets.lengths, shared, counts[codes][is_shared])
    pairs = plain.find_similar_pairs(
        [plain.shingles(text, words) for text in texts], percent
    )
    assert len(pairs) > 100
    assert all(
        set(signatures.row(left)) & set(signatures.row(right)) for left, right in pairs
    )


def test_near_threshold_groups_match_brute_force(documents):
    texts = make_near_threshold_texts()
    result_df = find_near_duplicates(documents(texts), block_shingles=1500)
    assert_rows(result_df, expected_rows(list(range(len(texts))), texts))


def test_tiled_join_finds_all_links_without_pivots(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PIVOTS_TRIED", 0)
    texts = make_near_threshold_texts()
    similarity = Similarity(3, 80)
    result_df = find_near_duplicates(documents(texts), similarity, block_shingles=1500)
    assert_rows(result_df, expected_rows(list(range(len(texts))), texts, similarity))


def test_similar_pairs_lists_each_link_between_distinct_sets_once(
    documents, no_documents
):
    texts = [*make_near_threshold_texts(), None]
    sets = list(map(plain.shingles, texts))
    canonical_ids = [sets.index(shingles) if shingles else None for shingles in sets]
    links_df, members_df = similar_pairs(documents(texts), block_shingles=1500)
    assert_rows(members_df, enumerate(canonical_ids))
    assert_rows(
        links_df,
        [
            pair
            for pair in plain.find_similar_pairs(sets)
            if set(pair) <= set(canonical_ids)
        ],
    )
    assert similar_pairs(no_documents).links.collect() == []


def test_count_links_includes_exact_duplicates(documents):
    texts = make_near_threshold_texts()
    texts += texts[::3] + texts[::7]
    counts_df = count_links(documents(texts), block_shingles=1500)
    assert_rows(counts_df, expected_link_counts(list(range(len(texts))), texts))


def test_count_links_handles_edge_cases(odd_documents, no_documents):
    ids, texts, *_ = zip(*plain.EDGE_CASE_DOCUMENTS)
    assert_rows(count_links(odd_documents), expected_link_counts(ids, texts))
    assert count_links(no_documents).collect() == []


def test_large_near_duplicate_group_skips_tiled_join(
    documents, monkeypatch, as_if_large
):
    monkeypatch.delattr(jaccard_join, "_remaining_links")
    original = plain.prose(0, 120)
    texts = [original] * 500 + [
        plain.perturb_text(original, seed, 2) for seed in range(2000)
    ]
    groups_df = find_near_duplicates(documents(texts)).select(
        "component_id", "component_size"
    )
    assert Counter(groups_df.collect()) == {(0, 2500): 2500}


def test_find_near_duplicates_handles_edge_cases(odd_documents, no_documents):
    ids, texts, *_ = zip(*plain.EDGE_CASE_DOCUMENTS)
    assert_rows(find_near_duplicates(odd_documents), expected_rows(ids, texts))
    assert find_near_duplicates(no_documents).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(odd_documents):
    expected = [
        row for i, row in enumerate(plain.EDGE_CASE_DOCUMENTS) if i not in (4, 6, 9)
    ]
    assert_rows(
        drop_near_duplicates(odd_documents),
        [(*row, *plain.CONFLICTING_COLUMNS) for row in expected],
    )


def test_connected_components_on_chain_and_star_graphs(frame):
    edges = [(node, node + 1) for node in range(300)] + [
        (500, node) for node in range(400, 600)
    ]
    labels = dict(
        connected_components(frame("one bigint, other bigint", edges)).collect()
    )
    assert sorted(Counter(labels.values()).values()) == [200, 301]
    assert all(labels[src] == labels[dst] for src, dst in edges)


def test_job_matches_brute_force(spark, data):
    docs = pd.read_parquet(f"{data}/documents.parquet")
    expected = expected_rows(docs.doc_id.tolist(), docs.text.tolist())
    assert_rows(jobs.near_duplicate_groups(spark, data), expected)
