"""Test that L1 logistic regression converges to the same minimum as proximal gradient descent."""

import numpy as np
import pandas as pd
import pytest

from millrace.learning import logistic
from millrace.learning.logistic import SparseLogistic
from millrace.learning.passes import CachedBlocks
from millrace.preparation.categories import OneHot
from millrace.preparation.stages import kept
from millrace.workspace import materialize
from tests.support import l1_minimum, l1_objective

NUMERIC_COLUMNS = ["useful", "twin", "noise", "constant"]
REG_STRENGTH = 0.05


@pytest.fixture(scope="module")
def known() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    signal, jitter, noise, label_noise = rng.normal(size=(4, 900))
    team = rng.integers(0, 6, 900)
    features = pd.DataFrame(
        {"useful": signal, "twin": signal + jitter / 20, "noise": noise}
    )
    label = np.digitize(signal + 2.5 * (team == 0) + label_noise / 2, [-0.5, 1.0])
    standardized = (features - features.mean()) / features.std(ddof=0)
    return standardized.assign(
        constant=0.0, team=team.astype(str), label=label.astype(str)
    )


def test_fit_converges_to_reference_minimum(spark, known):
    df = spark.createDataFrame(known)
    weights = SparseLogistic.fit(df, "label", NUMERIC_COLUMNS, {}, REG_STRENGTH).weights
    problem = (
        known[NUMERIC_COLUMNS].to_numpy(),
        known.label.astype(int).to_numpy(),
        REG_STRENGTH,
    )
    assert l1_objective(weights, *problem) == pytest.approx(
        l1_minimum(*problem), rel=1e-4
    )
    assert not weights[:, 2:4].any() and weights[:, -1].sum() == pytest.approx(
        0, abs=1e-12
    )


def test_hundreds_of_categories_are_fitted_jointly_with_the_numbers(spark, known):
    known = known.assign(player=(known.index % 400).astype(str), id=known.index)
    df = spark.createDataFrame(known)
    one_hot = OneHot.fit(df, ["team", "player"])
    encoded_df = materialize(one_hot.transform(df))
    model = kept(
        spark,
        SparseLogistic.fit(encoded_df, "label", NUMERIC_COLUMNS, one_hot.widths, 0.25),
    )
    predictions = model.transform(encoded_df).orderBy("id").collect()
    indicators = [
        np.eye(width)[[row[name][0]["index"] for row in predictions]]
        for name, width in one_hot.widths.items()
    ]
    features = np.hstack([known[NUMERIC_COLUMNS], *indicators])
    labels = known.label.astype(int).to_numpy()
    scale = np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    loss = -np.log(
        [row.probabilities[label] for row, label in zip(predictions, labels)]
    ).sum()
    objective = 0.25 * loss + np.abs(model.weights[:, :-1] * scale).sum()
    reference_minimum = l1_minimum(
        (features - features.mean(axis=0)) / scale, labels, 0.25
    )
    assert objective == pytest.approx(reference_minimum, rel=0.005)


def test_high_cardinality_fit_converges_without_collecting_full_gradient(
    spark, known, monkeypatch
):
    original_total = CachedBlocks.total
    collected_sizes = []

    def spy_total(*args):
        collected_sizes.append((result := original_total(*args)).size)
        return result

    monkeypatch.setattr(CachedBlocks, "total", spy_total)
    monkeypatch.setattr(logistic, "WIDE_COEFFICIENTS", 1000)
    monkeypatch.setattr("millrace.learning.wide_logistic.BLOCK_ROWS", 300)
    test_hundreds_of_categories_are_fitted_jointly_with_the_numbers(spark, known)
    assert collected_sizes and max(collected_sizes) < 500


def test_fit_raises_when_iteration_or_coefficient_limit_is_exceeded(spark, known):
    df = spark.createDataFrame(known)
    with pytest.raises(RuntimeError, match="did not converge"):
        SparseLogistic.fit(
            df, "label", NUMERIC_COLUMNS, {}, REG_STRENGTH, max_iterations=3
        )
    with pytest.raises(ValueError, match="needs 15 coefficients"):
        SparseLogistic.fit(
            df, "label", NUMERIC_COLUMNS, {}, REG_STRENGTH, max_coefficients=14
        )


def test_single_class_is_predicted_with_probability_one(spark, known):
    df = spark.createDataFrame(known).where("label = '1'")
    model = SparseLogistic.fit(df, "label", NUMERIC_COLUMNS, {}, REG_STRENGTH)
    assert model.transform(df).first().probabilities == [1.0]
    assert model.coefficients(spark).isEmpty()
