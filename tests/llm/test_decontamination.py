"""Test that benchmark passages are detected at any position and other text is left unchanged."""

import pytest

from millrace.llm import jobs, sql
from millrace.llm.decontamination import decontaminate, find_contamination
from tests.llm import plain
from tests.support import assert_matches_sql, assert_rows

# Synthetic benchmark items for these tests.
BENCHMARK_ITEMS = [
    (10, plain.prose(1, 25).upper().replace(" ", ", ")),
    (9, plain.prose(1, 12)),
    (9, plain.prose(1, 12)),
    (3, "ONE!"),
    (4, "again again again"),
    (None, plain.prose(3, 10)),
    (5, " ".join(plain.prose(4, 40_000).split()[-10:])),
    (6, plain.prose(2, 9) + " other"),
    (7, None),
    (8, "?!"),
    (11, "ünï\u00a0cödé"),
    (12, "語 😀"),
]


@pytest.fixture(scope="module")
def items(frame):
    return frame("item_id bigint, text string", BENCHMARK_ITEMS)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 2000])
def test_hits_match_brute_force_search(odd_documents, items, broadcast_bytes):
    rows = find_contamination(
        odd_documents, items, broadcast_bytes=broadcast_bytes
    ).collect()
    assert len(rows) == len(plain.EDGE_CASE_DOCUMENTS)
    for row in rows:
        positions, item_ids = plain.benchmark_hits(row.text, BENCHMARK_ITEMS)
        assert (row.n_words, row.n_hit) == (
            len(plain.normalize_words(row.text)),
            len(positions),
        )
        assert [i for span in row.hit_spans for i in range(*span)] == sorted(positions)
        assert row.item_ids == sorted(item_ids)
    plain.assert_conflicting_columns_preserved(rows)


def test_removes_only_contaminated_documents(odd_documents, items, as_if_large):
    clean = [
        row
        for row in plain.EDGE_CASE_DOCUMENTS
        if not plain.benchmark_hits(row[1], BENCHMARK_ITEMS)[0]
    ]
    assert_rows(
        decontaminate(odd_documents, items),
        [(*row, *plain.CONFLICTING_COLUMNS) for row in clean],
    )


def test_span_removal_preserves_remaining_text(documents, frame):
    benchmark_df = frame("item_id bigint, text string", [(1, "a b c d")])
    docs_df = documents(["» Keep, A-b c!\nThis: b c D", "a b c", "a b  x", None])
    cleaned_df = decontaminate(docs_df, benchmark_df, "spans", width=3)
    assert_rows(cleaned_df, [(0, "» Keep, This: "), (1, ""), (2, "a b  x"), (3, None)])


def test_handles_empty_tables(documents, no_documents, items):
    assert find_contamination(no_documents, items).collect() == []
    assert_rows(decontaminate(documents(["one"]), items.limit(0)), [(0, "one")])


def test_job_matches_reference_sql(spark, small_data):
    result_df = jobs.benchmark_contamination(spark, small_data)
    assert_matches_sql(result_df, sql.BENCHMARK_CONTAMINATION, small_data)
    assert not result_df.where("contaminated").isEmpty()
