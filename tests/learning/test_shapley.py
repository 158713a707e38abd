"""Test Shapley values against the mean marginal contribution over all feature permutations."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.learning import shapley
from tests.support import assert_rows

INPUTS = ["a", "b", "c", "ignored"]
SCHEMA = "id int, a double, b double, c double, ignored double"
POINTS = np.random.default_rng(0).normal(size=(12, len(INPUTS)))
NUM_EXPLAINED_ROWS = 2


def predict_probability(a, b, c, ignored):
    return 1 / (1 + math.e ** -(a * b + c + 0 * ignored))


def with_probabilities(rows):
    positive_prob = predict_probability(*map(F.col, INPUTS))
    return rows.withColumn("probabilities", F.array(1 - positive_prob, positive_prob))


def brute_force_shapley(row_id: int) -> list[tuple]:
    def evaluate(coalition) -> float:
        samples = POINTS[NUM_EXPLAINED_ROWS:].copy()
        samples[:, list(coalition)] = POINTS[row_id, list(coalition)]
        mean = predict_probability(*samples.T).mean()
        return math.log(mean / (1 - mean))

    orders = list(permutations(range(len(INPUTS))))
    values = [0.0] * len(INPUTS)
    for order in orders:
        for i, feature in enumerate(order):
            values[feature] += (evaluate(order[: i + 1]) - evaluate(order[:i])) / len(
                orders
            )
    return [(row_id, name, value, evaluate(())) for name, value in zip(INPUTS, values)]


EXPECTED = [
    entry
    for row_id in range(NUM_EXPLAINED_ROWS)
    for entry in brute_force_shapley(row_id)
]


@pytest.fixture(scope="module")
def parts(frame):
    rows = [(row_id, *point) for row_id, point in enumerate(POINTS.tolist())]
    return frame(SCHEMA, rows[:NUM_EXPLAINED_ROWS]), frame(
        SCHEMA, rows[NUM_EXPLAINED_ROWS:]
    )


def test_explain_function_matches_brute_force(parts):
    def predict(a, b, c, ignored):
        return 1 / (1 + np.exp(-(a * b + c)))

    assert_rows(shapley.explain_function(predict, *parts, "id", INPUTS), EXPECTED)


def test_explain_model_matches_brute_force_for_each_class(parts):
    result_df = shapley.explain_model(
        with_probabilities, *parts, "id", INPUTS, ["no", "yes"]
    )
    expected = [
        (row_id, class_name, name, sign * value, sign * base_value)
        for row_id, name, value, base_value in EXPECTED
        for class_name, sign in (("no", -1), ("yes", 1))
    ]
    assert_rows(result_df.drop("output_value"), expected)


def test_estimated_values_are_close_and_satisfy_additivity(parts, monkeypatch):
    monkeypatch.setattr(shapley, "MAX_EXACT_INPUTS", 3)
    result_df = shapley.explain_model(
        with_probabilities, *parts, "id", INPUTS, ["no", "yes"]
    )
    result_df = result_df.where("class_name = 'yes'").drop("class_name").toPandas()
    assert_rows(result_df.iloc[:, :4].itertuples(index=False), EXPECTED, tolerance=0.1)
    assert result_df.query("feature == 'ignored'").shapley_value.abs().max() < 1e-12
    for _, group in result_df.groupby("id"):
        total = group.shapley_value.sum() + group.base_value.iloc[0]
        assert total == pytest.approx(group.output_value.iloc[0])
