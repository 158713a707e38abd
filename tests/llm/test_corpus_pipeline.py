"""Test that each pipeline stage is applied to the full output of the previous stage."""

from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from millrace.llm.jobs import read_table
from millrace.workspace import materialize
from tests.jobs.test_lost_executors import losing_executors
from tests.llm import plain
from tests.support import assert_rows


def outputs(spark, docs_df, data_dir: str) -> list[list]:
    """Run the pipeline and collect the input rows, followed by each stage's output rows."""
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    return [df.collect() for df in stage_dfs]


@pytest.fixture(scope="module")
def usual(spark, small_data):
    return outputs(spark, read_table(spark, small_data, "documents"), small_data)


def test_each_stage_produces_expected_output(usual, small_data):
    raw, filtered, deduped, clean, mixed, encoded = (sorted(rows) for rows in usual)
    assert all(
        rows[0].__fields__ == raw[0].__fields__
        for rows in (filtered, deduped, clean, mixed)
    )
    assert set(clean) < set(deduped) < set(filtered) < set(raw)

    labels = pd.read_parquet(f"{small_data}/labels.parquet")
    assert (
        labels.doc_id.isin([row.doc_id for row in filtered]) == labels.quality
    ).mean() >= 0.95
    edges = plain.find_similar_pairs([plain.shingles(row.text) for row in filtered])
    assert deduped == [
        filtered[i] for i in sorted(set(plain.components(len(filtered), edges)))
    ]
    items = pd.read_parquet(f"{small_data}/benchmark.parquet").to_numpy().tolist()
    assert clean == [
        row for row in deduped if not plain.benchmark_hits(row.text, items)[0]
    ]

    before, after = (
        sum(len(plain.words(row.text)) for row in rows) for rows in (clean, mixed)
    )
    assert after == pytest.approx(1.5 * before, abs=len({row.source for row in clean}))
    doc_counts = Counter(row.doc_id for row in mixed)
    assert max(doc_counts.values()) == 2 and doc_counts.keys() <= {
        row.doc_id for row in clean
    }
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in encoded) == doc_counts


def test_output_is_unaffected_by_executor_loss(spark, small_data, usual):
    with losing_executors(spark) as simulate_executor_loss:
        result_df = corpus_pipeline.run(spark, small_data)
        simulate_executor_loss()
        assert_rows(result_df, usual[-1])


def test_handles_edge_case_and_empty_tables(
    spark, frame, odd_documents, no_documents, tmp_path
):
    frame("doc_id bigint, quality int", []).write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = frame("item_id bigint, text string", [(1, "again"), (None, None)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    *stage_rows, encoded = outputs(spark, odd_documents, str(tmp_path))
    assert [len(rows) for rows in stage_rows[:4]] == [13, 13, 10, 9]
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in stage_rows[-1]
    )
    plain.assert_conflicting_columns_preserved(stage_rows[-1])
    assert outputs(spark, no_documents, str(tmp_path)) == [[]] * 6
