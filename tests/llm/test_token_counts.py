"""Tests that the automaton's token counts match greedy longest-match tokenization."""

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from millrace.llm import jobs
from millrace.llm.token_counts import (
    COUNT_COLUMNS,
    PieceAutomaton,
    count_tokens,
    read_word_pieces,
)
from millrace.plans.explain import count_plan_operators
from tests.llm import plain
from tests.support import assert_rows

PIECES = [
    "w",
    "w1",
    "again",
    "x",
    "##xx",
    "##x",
    *(f"##{digit}" for digit in range(10)),
]


def count_greedy_tokens(word: str, pieces: set[str]) -> int:
    count, prefix, max_length = 0, "", max(map(len, pieces), default=0)
    while word:
        match_ends = [
            end for end in range(1, max_length + 1) if prefix + word[:end] in pieces
        ]
        if not match_ends:
            return 0
        word, count, prefix = word[match_ends[-1] :], count + 1, "##"
    return count


@given(
    st.sets(st.text("ab#", min_size=1, max_size=5), max_size=12),
    st.sets(st.text("ab#", min_size=1, max_size=4), max_size=12),
    st.lists(st.text("ab#", min_size=1, max_size=14), max_size=20),
)
@settings(deadline=None, database=None, max_examples=200)
def test_counts_match_greedy_tokenization(initial_pieces, continuations, words):
    pieces = (
        {"a", "##a", "##b"} | initial_pieces | {"##" + piece for piece in continuations}
    )
    automaton = PieceAutomaton(pieces)
    assert list(map(automaton.count, words)) == [
        count_greedy_tokens(word, pieces) for word in words
    ]


def test_count_tokens_handles_edge_cases_in_one_pass(odd_documents, no_documents):
    counts_df = count_tokens(odd_documents.withColumn("n_tokens", F.lit("old")), PIECES)
    rows = counts_df.collect()
    assert len(rows) == len(plain.EDGE_CASE_DOCUMENTS)
    for row in rows:
        tokens_per_word = [
            count_greedy_tokens(word, set(PIECES)) for word in plain.words(row.text)
        ]
        n_unknown = tokens_per_word.count(0)
        assert [row[name] for name in COUNT_COLUMNS] == [
            len(tokens_per_word),
            sum(tokens_per_word) + n_unknown,
            n_unknown,
        ]
    plain.assert_conflicting_columns_preserved(rows)
    assert (
        count_plan_operators(counts_df)["ArrowEvalPython"],
        count_plan_operators(counts_df)["Exchange"],
    ) == (1, 0)
    assert count_tokens(no_documents, PIECES).collect() == []


def test_reads_vocabulary_from_text_and_tokenizer_files(tmp_path, tokenizer_dir):
    (tmp_path / "vocab.txt").write_text("a\n##b\n")
    Tokenizer(models.WordPiece({"a": 0, "##b": 1})).save(str(tmp_path / "pieces.json"))
    for name in ("vocab.txt", "pieces.json"):
        assert read_word_pieces(str(tmp_path / name)) == ["a", "##b"]
    with pytest.raises(ValueError, match="not a WordPiece"):
        read_word_pieces(f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}")


def test_job_matches_word_piece_tokenizer(spark, small_data, tokenizer_dir):
    pieces = ["[UNK]", *read_word_pieces(f"{tokenizer_dir}/{jobs.WORD_PIECE_FILE}")]
    vocab = {piece: token_id for token_id, piece in enumerate(pieces)}
    model = models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=10**6)
    expected = []
    for doc in pd.read_parquet(f"{small_data}/documents.parquet").itertuples():
        ids = [
            token.id for word in plain.words(doc.text) for token in model.tokenize(word)
        ]
        expected.append(
            (doc.doc_id, len(plain.words(doc.text)), len(ids), ids.count(0))
        )
    assert_rows(jobs.token_counts(spark, small_data), expected)
