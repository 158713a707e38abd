"""Tests that the quality classifier learns from labels, uses the full text and scores every row."""

from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from millrace.llm import byte_network, jobs
from millrace.llm.batches import Lists
from millrace.llm.quality_classifier import QualityClassifier
from millrace.llm.steps import fit_on_sample
from millrace.operators.sampling import bottom_k_sample
from millrace.plans.explain import count_plan_operators
from tests.llm import plain
from tests.support import pairwise_auc

LABEL_SCHEMA = "doc_id bigint, quality int"


def as_bytes(texts: list[str]) -> Lists:
    return Lists.of_bytes(pa.array(texts, pa.string()))


def junk(seed: int, length: int) -> str:
    """Generate deliberately corrupted text."""
    return plain.prose(seed, length).replace(" ", "$$$ ")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in byte_network.init_weights(rng).items()
    }
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    texts = as_bytes(["", "short", plain.prose(0, 900), junk(1, 60)])
    labels = np.array([1, 0, 1, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probs = byte_network.probabilities(
            {**weights, name: weights[name] + delta}, texts
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in byte_network.compute_gradients(
        weights, texts, labels
    ).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        finite_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(finite_difference, rel=1e-4)


@pytest.mark.parametrize("length", [1, 255, 256, 257, 496, 497, 700])
def test_every_byte_affects_score(length):
    weights = byte_network.init_weights(np.random.default_rng(0))
    weights["output"] += 1
    weights["filters"][:, ord("b")] += 1
    texts = ["a" * pos + "b" + "a" * (length - pos - 1) for pos in range(length)]
    baseline, *perturbed = byte_network.probabilities(
        weights, as_bytes(["a" * length, *texts])
    )
    assert np.abs(np.array(perturbed) - baseline).min() > 1e-9


def test_edge_case_scores_depend_only_on_text(
    spark, documents, frame, odd_documents, tmp_path
):
    texts = [(plain.prose if i % 2 else junk)(i, 20 + i) for i in range(60)]
    labels = [(i, i % 2) for i in range(60)] + [
        (0, 1),
        (1, 1),
        (None, 0),
        (2, None),
        (99, 0),
    ]
    fitted = QualityClassifier.fit(
        documents([*texts, None]), frame(LABEL_SCHEMA, labels), steps=60
    )
    fitted.save(spark, str(tmp_path / "model"))
    classifier = QualityClassifier.load(spark, str(tmp_path / "model"))

    rows = odd_documents.withColumn("score", classifier.score()).collect()
    assert len(rows) == len(plain.EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    score_by_text = {row.text or "": row.score for row in rows}
    assert all(row.score == score_by_text[row.text or ""] for row in rows)
    plain.assert_conflicting_columns_preserved(
        classifier.keep_good(odd_documents).collect()
    )
    text_with_junk_suffix = plain.prose(7, 100) + " " + junk(8, 5000)
    filtered_df = classifier.keep_good(
        documents([plain.prose(7, 5000), text_with_junk_suffix])
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]
    assert (
        count_plan_operators(filtered_df)["ArrowEvalPython"],
        count_plan_operators(filtered_df)["Exchange"],
    ) == (1, 0)


def test_held_out_labels_are_excluded_from_training(documents, frame, no_documents):
    held_out = [
        (doc_id, 0) for doc_id in range(30) if crc32(str(doc_id).encode()) % 5 == 0
    ]
    docs_df = documents(["text"] * 30)
    for train_df in (docs_df, no_documents):
        classifier = jobs.fit_quality_classifier(
            train_df, frame(LABEL_SCHEMA, held_out)
        )
        assert held_out and set(docs_df.select(classifier.score()).collect()) == {
            (0.5,)
        }
    assert classifier.keep_good(no_documents).collect() == []


def test_training_sample_respects_row_and_byte_limits_without_truncation(documents):
    docs_df = documents(["x" * (10 if i % 2 else 10_000) for i in range(1000)])
    sample_df = bottom_k_sample(docs_df, ["doc_id"], 50, seed=0)
    assert (
        sample_df.collect()
        == bottom_k_sample(docs_df.repartition(5), ["doc_id"], 50, 0).collect()
    )
    assert sample_df.count() == 50
    text_lengths = fit_on_sample(
        sample_df, 105, lambda rows: {"all": bytes(map(len, map(str, rows["text"])))}
    )
    assert list(text_lengths["all"]) == [10] * 10


def test_job_is_accurate_on_held_out_documents(spark, data):
    scored = jobs.quality_scores(spark, data).toPandas()
    assert len(scored) == len(pd.read_parquet(f"{data}/documents.parquet"))
    assert scored.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    test_set = scored[scored.held_out].merge(pd.read_parquet(f"{data}/labels.parquet"))
    assert (test_set.predicted == test_set.quality).mean() >= 0.95
    assert pairwise_auc(test_set.quality, test_set.score) >= 0.9
