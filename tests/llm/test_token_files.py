"""Tests that token files round-trip the tokenizer's output exactly."""

import json
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import jobs
from millrace.llm.token_encoder import TokenEncoder
from millrace.llm.token_files import read_token_files, write_token_files
from tests.llm import plain
from tests.support import assert_rows

EDGE_CASE_STRINGS = [
    "'s",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u0301",
    "ΑΣ",
    "İ",
    "<|endoftext|>",
]
EDGE_CASE_STRINGS += ["a", "Z", ".", ",", "1", "\x01"]


def encode_token_bytes(tokenizer: Tokenizer, text: str | None, end_id: int) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    encoder = TokenEncoder(tokenizer.to_str(), 70_000)

    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map(
                "".join
            )
        )
    )
    @settings(deadline=None, database=None, max_examples=300)
    def assert_matches_tokenizer(texts):
        expected = [encode_token_bytes(tokenizer, text, 70_000) for text in texts]
        assert encoder.serialize(pa.array(texts, pa.string())) == expected

    assert_matches_tokenizer()


def test_edge_case_rows_round_trip_in_order(
    spark, odd_documents, tokenizer_dir, tmp_path
):
    tokenizer_path = f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}"
    output_dir = str(tmp_path / "token files")
    write_token_files(odd_documents, output_dir, tokenizer_path, 2)
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, encode_token_bytes(tokenizer, text, 2))
        for doc_id, text, *_ in plain.EDGE_CASE_DOCUMENTS
    ]
    assert_rows([(row.doc_id, bytes(row.ids)) for row in rows], expected)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    filtered_rows = read_token_files(
        spark, output_dir, F.col("doc_id").isin(1, 5, 7)
    ).collect()
    assert sorted(filtered_rows) == [row for row in rows if row.doc_id in (1, 5, 7)]
    with pytest.raises(FileExistsError):
        write_token_files(odd_documents, output_dir, tokenizer_path, 2)


def test_empty_input_writes_readable_output(no_documents):
    assert jobs.token_file_report(no_documents).collect() == []


def test_rejects_dictionary_checksum_mismatch(spark, tmp_path):
    (tmp_path / "dictionary").write_bytes(b"made up")
    (tmp_path / "manifest.json").write_text(json.dumps({"dictionary_sha256": "0" * 64}))
    with pytest.raises(ValueError, match="another dictionary"):
        read_token_files(spark, str(tmp_path))


def test_job_output_is_readable_without_spark(
    spark, small_data, tokenizer_dir, tmp_path: Path
):
    report_df = jobs.token_id_files(spark, small_data, str(tmp_path))
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}")
    docs = pd.read_parquet(f"{small_data}/documents.parquet").sort_values("doc_id")
    encoded_docs = {
        doc.doc_id: encode_token_bytes(tokenizer, doc.text, 2)
        for doc in docs.itertuples()
    }
    token_counts = [len(token_bytes) // 4 for token_bytes in encoded_docs.values()]
    expected = zip(
        encoded_docs,
        accumulate(token_counts, initial=0),
        token_counts,
        map(crc32, encoded_docs.values()),
    )
    assert_rows(report_df.drop("n_bytes"), expected)

    manifest = json.loads((tmp_path / "manifest.json").read_text())
    dictionary = (tmp_path / "dictionary").read_bytes()
    assert sha256(dictionary).hexdigest() == manifest["dictionary_sha256"]
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    index = pd.read_parquet(tmp_path / "index")
    size_without_dictionary = 0
    for entry in index.itertuples():
        with open(tmp_path / "shards" / entry.file, "rb") as shard:
            shard.seek(entry.offset)
            decompressed = decompressor.decompress(shard.read(entry.n_bytes))
        token_ids = np.frombuffer(decompressed, manifest["id_type"])
        assert token_ids.astype("<u4").tobytes() == encoded_docs[entry.doc_id]
        size_without_dictionary += len(zstandard.compress(decompressed))
    assert index.n_bytes.sum() < 0.9 * size_without_dictionary
