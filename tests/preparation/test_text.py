"""Tests for feature hashing and TF-IDF against a local reference implementation."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from millrace.preparation.stages import StagePipeline, kept
from millrace.preparation.text import ValueHasher, TfIdf
from millrace.preparation.vectors import FeatureAssembler, StandardizeBlocks
from tests.support import assert_sample_fraction

TRAINING_TEXTS = [
    "The cat, a CAT!\nThe end_1",
    "Élan élan 😀 Привет мир x y the cat",
    "filler " * 20_000 + "the end_1",
    "",
    None,
]
INFERENCE_TEXTS = ["the cat the cat", "unseen words", None]


def terms_of(text: str | None) -> Counter:
    words = re.findall(r"\w{2,}", (text or "").lower())
    return Counter(words + [" ".join(bigram) for bigram in pairwise(words)])


def dense(entries, width: int) -> np.ndarray:
    vector = np.zeros(width)
    for index, value in entries:
        vector[index] = value
    return vector


@pytest.mark.parametrize("width", [7, 1024])
def test_tf_idf(spark, frame, width):
    term_counts = sum(map(terms_of, TRAINING_TEXTS), Counter())
    terms = sorted(
        sorted(term_counts, key=lambda term: (-term_counts[term], term))[:width]
    )
    doc_freqs = [
        sum(term in terms_of(text) for text in TRAINING_TEXTS) for term in terms
    ]
    idf = np.array(
        [math.log((1 + len(TRAINING_TEXTS)) / (1 + count)) + 1 for count in doc_freqs]
    )

    model = kept(
        spark, TfIdf.fit(frame("text string", zip(TRAINING_TEXTS)), "text", width)
    )
    assert model.terms == terms and model.occurrences == [
        term_counts[term] for term in terms
    ]
    vectors = model.transform(
        frame("text string", zip(TRAINING_TEXTS + INFERENCE_TEXTS))
    ).collect()
    for text, row in zip(TRAINING_TEXTS + INFERENCE_TEXTS, vectors, strict=True):
        weights = idf * [terms_of(text)[term] for term in terms]
        norm = np.linalg.norm(weights) or 1
        assert dense(row.text, len(terms)) == pytest.approx(weights / norm)


def test_texts_without_tokens_produce_empty_vectors(frame):
    df = frame("text string", [("a ?",), (None,)])
    assert [row.text for row in TfIdf.fit(df, "text").transform(df).collect()] == [
        [],
        [],
    ]


def test_full_values_are_hashed_uniformly(frame):
    values = [None, "", *("same start " * 200 + str(i) for i in range(3000))]
    hashed = ValueHasher(["text"]).transform(frame("text string", zip(values)))
    actual = hashed.selectExpr("inline(text)").toPandas()
    buckets = actual["index"].value_counts()
    assert len(actual) == len(values) and actual.iloc[0].equals(actual.iloc[1])
    assert (
        len(buckets) > 900
        and buckets.max() <= 14
        and set(buckets.index) <= set(range(1024))
    )
    assert set(actual.value) == {1, -1}
    assert_sample_fraction(actual.value == 1, 0.5)


def test_assembled_entries_match_standardized_dense_matrix(frame):
    df = frame(
        "n double, a string, b string",
        [(0.5, text, text) for text in TRAINING_TEXTS + INFERENCE_TEXTS],
    )
    encoded = StagePipeline([ValueHasher(["a"], 4), TfIdf.fit(df, "b", 5)]).transform(
        df
    )
    assembler = FeatureAssembler(["n"], {"a": 4, "b": 5})
    matrix = np.array(
        [dense(row.features, 10) for row in assembler.transform(encoded).collect()]
    )
    blocks = matrix[:, 1:]
    blocks[:] = np.where(
        blocks, (blocks - blocks.mean(0)) / blocks.std(0).clip(1e-9), 0
    )

    scaled = assembler.transform(
        StandardizeBlocks.fit(encoded, assembler.widths).transform(encoded)
    )
    assert np.array(
        [dense(row.features, 10) for row in scaled.collect()]
    ) == pytest.approx(matrix)
