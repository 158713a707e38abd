"""Tests that quality rule counts are exact and thresholds adapt to each language and source."""

import re

import pandas as pd

from millrace.llm import jobs, sql
from millrace.llm.quality_rules import COUNT_COLUMNS, QualityRules
from tests.llm import plain
from tests.support import assert_matches_sql, assert_rows


def counts(text: str | None) -> tuple:
    words = plain.words(text)
    lines = [line for line in (text or "").split("\n") if plain.words(line)]
    n_repeated = len(words) - len(plain.remove_repeated_ngrams([text], 3)[0])
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_edge_case_counts_are_exact(odd_documents, frame):
    texts = ["a\n \na\n \na \n\na", "a a a a", "a b c x a b c", "<#> 5% | a&b", "a b c"]
    extra_rows = [(20 + i, text, "en", "a") for i, text in enumerate(texts)]
    docs_df = odd_documents.unionByName(
        frame(plain.EDGE_CASE_SCHEMA, extra_rows), allowMissingColumns=True
    )
    verdicts_df = QualityRules().judge(docs_df)
    expected = [
        (row[0], *counts(row[1])) for row in plain.EDGE_CASE_DOCUMENTS + extra_rows
    ]
    assert_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert verdicts_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_thresholds_are_per_group_with_fallback_for_small_groups(frame):
    def make_symbol_text(seed: int) -> str:
        return plain.prose(seed, 80).replace("w", "$")

    baseline_rows = [(seed, plain.prose(seed, 80), "en", "news") for seed in range(300)]
    baseline_rows += [
        (seed, make_symbol_text(seed), "xx", None) for seed in range(300, 360)
    ]
    test_rows = [
        (1000, make_symbol_text(0), "en", "news"),
        (1001, make_symbol_text(0), "xx", None),
        (1002, make_symbol_text(0), "xx", "rare"),
        (1003, make_symbol_text(0), None, "rare"),
        (1004, plain.prose(0, 80).upper(), "en", "news"),
        (1005, plain.prose(0, 80).replace("w", "longword"), "en", "news"),
    ]
    verdicts_df = QualityRules().judge(
        frame(plain.EDGE_CASE_SCHEMA, baseline_rows + test_rows)
    )
    assert_rows(
        verdicts_df.where("NOT kept").select("doc_id", "outliers"),
        [
            (1000, ["symbols"]),
            (1003, ["symbols"]),
            (1004, ["capitals"]),
            (1005, ["word_length"]),
        ],
    )


def test_keep_good_returns_passing_rows_unchanged(
    odd_documents, no_documents, as_if_large
):
    expected = [
        (*row, *plain.CONFLICTING_COLUMNS)
        for row in plain.EDGE_CASE_DOCUMENTS
        if not counts(row[1])[-1]
    ]
    assert_rows(QualityRules().keep_good(odd_documents), expected)
    assert QualityRules().judge(no_documents).collect() == []


def test_job_matches_reference_sql_and_labels(spark, data):
    verdicts_df = jobs.quality_rule_verdicts(spark, data)
    assert_matches_sql(
        verdicts_df.drop("kept", "outliers"), sql.BASE_QUALITY_COUNTS, data
    )
    labelled = verdicts_df.toPandas().merge(pd.read_parquet(f"{data}/labels.parquet"))
    pass_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.1
