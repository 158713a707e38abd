"""Tests that the FM-index matches a naive search and exactly the repeated n-grams are removed."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import jobs, sql
from millrace.llm.batches import Lists, lengths_to_offsets
from millrace.llm.fm_index import FmIndex, WaveletTree
from millrace.llm.repeated_passages import SHARD_BYTES, remove_repeated_passages
from tests.llm import plain
from tests.support import assert_matches_sql, assert_rows

PASSAGES = st.lists(st.lists(st.integers(1, 3), max_size=20), min_size=1, max_size=6)


def as_lists(passages: list[list[int]]) -> Lists:
    return Lists(
        np.array(sum(passages, []), int),
        lengths_to_offsets(np.array(list(map(len, passages)))),
    )


def test_wavelet_tree_rank_and_compression():
    rng = np.random.default_rng(0)
    _, symbols, counts = np.unique(rng.zipf(1.5, 20_000), False, True, True)
    tree = WaveletTree(symbols)
    queries = rng.integers(0, len(counts), 300)
    positions = rng.integers(0, 20_001, (2, 300))
    expected = [
        [(symbols[:pos] == symbol).sum() for symbol, pos in zip(queries, row)]
        for row in positions
    ]
    assert tree.rank(queries, positions).tolist() == expected
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert tree.n_bits < entropy + len(symbols) < len(symbols) * np.log2(len(counts))


@given(PASSAGES, PASSAGES, st.integers(1, 3))
@settings(deadline=None, database=None)
def test_matching_statistics_return_longest_match_lengths(corpus, queries, min_count):
    corpus = [*corpus, [1, 2, 3]]

    def longest_match_length(suffix: list[int]) -> int:
        def count_matches(length: int) -> int:
            return sum(
                plain.windows(passage, length).count(tuple(suffix[:length]))
                for passage in corpus
            )

        return sum(
            count_matches(length) >= min_count for length in range(1, len(suffix) + 1)
        )

    queries = queries + corpus
    index = FmIndex(as_lists(corpus))
    actual = index.matching_statistics(
        as_lists(queries), np.full(len(queries), min_count)
    )
    assert actual.tolist() == [
        longest_match_length(query[i:]) for query in queries for i in range(len(query))
    ]


@pytest.mark.parametrize(
    "width, shard_bytes", [(35, SHARD_BYTES), (35, 20_000), (4, SHARD_BYTES)]
)
def test_removes_exactly_the_repeated_ngrams(documents, width, shard_bytes):
    rng = random.Random(width)
    shared_words = plain.prose(0, 3 * width).split()
    texts = [
        plain.prose(1, 200, 2),
        "a b c " * width,
        " ".join([plain.prose(2, width)] * 2),
    ]
    texts += [f"{plain.prose(3, width - 1)} end{i}" for i in range(2)]
    for seed in range(10, 130):
        start = rng.randrange(width)
        excerpt = shared_words[start : start + width + rng.randrange(-2, width)]
        padding = [
            plain.prose(seed + offset, rng.randrange(width), 4) for offset in (0, 500)
        ]
        texts.append(rng.choice([" ", "\n\t"]).join([padding[0], *excerpt, padding[1]]))
    rows = sorted(
        remove_repeated_passages(documents(texts), width, shard_bytes).collect()
    )
    assert [plain.words(row.text) for row in rows] == plain.remove_repeated_ngrams(
        texts, width
    )


def test_preserves_whitespace_in_remaining_text(documents):
    cleaned_df = remove_repeated_passages(
        documents(["\ta  b\nc d\n", "b B", "x  y"]), width=1
    )
    assert_rows(
        cleaned_df.drop("removed_spans"),
        [(0, "\ta  c d\n", 1), (1, "B", 1), (2, "x  y", 0)],
    )


def test_returns_all_edge_case_rows(odd_documents, no_documents, as_if_large):
    rows = remove_repeated_passages(odd_documents).collect()
    ids, texts, *_ = zip(*plain.EDGE_CASE_DOCUMENTS)
    expected_words = plain.remove_repeated_ngrams(texts, 35)
    removed_counts = [
        len(plain.words(text)) - len(words)
        for text, words in zip(texts, expected_words)
    ]
    actual = [(row.doc_id, plain.words(row.text), row.n_removed) for row in rows]
    assert_rows(actual, zip(ids, expected_words, removed_counts))
    assert all(row.text in texts for row in rows if not row.n_removed)
    plain.assert_conflicting_columns_preserved(rows)
    assert remove_repeated_passages(no_documents).collect() == []


def test_job_matches_reference_sql(spark, data):
    result_df = jobs.repeated_passage_removal(spark, data)
    assert_matches_sql(result_df, sql.REPEATED_PASSAGE_REMOVAL, data)
