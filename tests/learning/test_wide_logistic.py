"""Test that the wide (high-cardinality) solver matches Spark ML at any category frequency."""

import numpy as np
import pytest

from millrace.learning import logistic
from millrace.learning.logistic import SparseLogistic
from millrace.learning.passes import CachedBlocks
from millrace.preparation.categories import OneHot
from millrace.workspace import materialize


def test_matches_spark_ml_for_frequent_rare_and_unseen_categories(spark, monkeypatch):
    df = spark.range(0, 1200, 1, 2).selectExpr(
        "id",
        "3 + 2 * sin(id) AS size",
        "if(id % 2 = 0, NULL, id % 80) AS player",
        "string(int(2 + sin(id) + 0.6 * cos(7 * id) + 0.3 * sin(id % 80))) AS label",
    )
    one_hot = OneHot.fit(df.where("id % 80 != 1"), ["player"])
    encoded = materialize(one_hot.transform(df))

    def fit_and_predict() -> np.ndarray:
        model = SparseLogistic.fit(
            encoded, "label", ["size"], one_hot.widths, 0.05, 1e-7
        )
        return np.array(
            [row.probabilities for row in sorted(model.transform(encoded).collect())]
        )

    expected = fit_and_predict()
    monkeypatch.setattr(logistic, "WIDE_COEFFICIENTS", 100)
    monkeypatch.delattr(logistic, "LogisticRegression")
    assert fit_and_predict() == pytest.approx(expected, abs=0.002)


def test_coefficients_zeroed_by_l1_penalty_are_not_collected(spark, monkeypatch):
    df = spark.range(0, 1800, 1, 2).selectExpr(
        "id % 600 AS player", "string(if(player < 20, 1 + player % 2, 0)) AS label"
    )
    one_hot = OneHot.fit(df, ["player"])
    encoded = materialize(one_hot.transform(df))
    original_each = CachedBlocks.each
    byte_sizes = []

    def spy_each(*args):
        result = original_each(*args)
        byte_sizes.extend(array.nbytes for arrays in result for array in arrays)
        return result

    monkeypatch.setattr(CachedBlocks, "each", spy_each)
    monkeypatch.setattr(logistic, "WIDE_COEFFICIENTS", 100)
    model = SparseLogistic.fit(
        encoded, "label", [], one_hot.widths, 0.1, tolerance=1e-2
    )
    assert 0 < sum(byte_sizes) < model.weights.nbytes / 10
    predictions = model.transform(encoded).collect()
    assert all(np.argmax(row.probabilities) == int(row.label) for row in predictions)
