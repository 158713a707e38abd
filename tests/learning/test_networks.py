"""Test gradients against finite differences, and distributed training against held-out data."""

import math

import numpy as np
import pytest

from millrace.learning import layers
from millrace.learning.datasets import assign_shards
from millrace.learning.networks import (
    NetworkSettings,
    evaluate_networks,
    train_networks,
)
from millrace.plans.scopes import session_options
from millrace.workspace import materialize

SCHEMA = "id bigint, features array<double>, target double"
POINTS = np.random.default_rng(0).uniform(-1, 1, (3000, 2))


def examples(frame, targets: np.ndarray, shards: int):
    df = frame(
        SCHEMA, zip(range(len(POINTS)), POINTS.tolist(), targets.astype(float).tolist())
    )
    return materialize(assign_shards(df.where("id >= 500"), "id", shards, 0)), df.where(
        "id < 500"
    )


@pytest.mark.parametrize(
    "loss, outputs", [(layers.squared_error, 1), (layers.cross_entropy, 3)]
)
def test_gradient_matches_finite_differences(loss, outputs):
    sizes = [2, 4, 3, outputs]
    targets = np.arange(20) % 3
    num_weights = len(layers.init_weights(sizes, 0.0, 0))
    weights = np.random.default_rng(1).normal(size=num_weights)

    def backprop(params: np.ndarray):
        return layers.backpropagate(
            layers.get_layer_views(params, sizes), POINTS[:20], targets, loss
        )

    steps = np.eye(num_weights) * 1e-6
    expected = [
        (backprop(weights + step)[0] - backprop(weights - step)[0]) / 2e-6
        for step in steps
    ]
    assert backprop(weights)[1] == pytest.approx(expected, abs=1e-6)


def test_every_optimizer_learns_nonlinear_function(frame):
    targets = np.abs(POINTS[:, 0] - POINTS[:, 1])
    train_df, test_df = examples(frame, targets, shards=2)
    rates = {"Adam": 0.02, "Adadelta": 10.0, "Momentum": 0.05}
    trials = [
        NetworkSettings((16, 16), name, rate, epochs=8) for name, rate in rates.items()
    ]
    networks = [result.network for result in train_networks(train_df, trials, inputs=2)]
    for network, metrics in zip(
        networks, evaluate_networks(networks, test_df), strict=True
    ):
        scored = network.transform(test_df).toPandas()
        assert metrics.loss == pytest.approx(
            ((scored.prediction - scored.target) ** 2).mean()
        )
        assert metrics.loss < 0.1 * targets.var()


def test_worker_assignment_depends_only_on_shards(spark):
    df = spark.range(150_001).selectExpr("id", "array(0d) AS features", "0 AS target")
    train_df = materialize(assign_shards(df, "id", 2, 0))
    learning_rate = 1e-9
    settings = [NetworkSettings((), "Momentum", learning_rate, epochs=1)]
    (result,) = train_networks(train_df, settings, inputs=1, classes=2)
    # The gradient magnitude stays at 0.5, so the bias shows how many steps each worker took.
    steps = math.ceil(75_001 / 32)
    expected_bias = (
        learning_rate * 0.5 * sum(10 * (1 - 0.9**step) for step in range(1, steps + 1))
    )
    assert result.network.weights[2] == pytest.approx(expected_bias, rel=1e-4)

    with session_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "777"}
    ):
        (rerun,) = train_networks(
            train_df.repartition(13), settings, inputs=1, classes=2
        )
    assert np.array_equal(rerun.network.weights, result.network.weights)


def test_softmax_layer_separates_classes(frame):
    train_df, test_df = examples(frame, POINTS[:, 0] > POINTS[:, 1], shards=3)
    (result,) = train_networks(
        train_df, [NetworkSettings((), "Momentum", 0.1, 3)], 2, classes=2
    )
    assert evaluate_networks([result.network], test_df)[0].accuracy > 0.97
    input_df = frame("features array<double>", [(None,), ([1.0, -1.0],)])
    missing, valid = result.network.transform(input_df).collect()
    assert missing.probabilities is None and valid.probabilities == pytest.approx(
        [0, 1], abs=0.01
    )


def test_training_stops_early_when_loss_stalls_or_diverges(frame):
    train_df, test_df = examples(frame, np.ones(len(POINTS)), shards=1)
    stalling_settings = NetworkSettings((), "Momentum", 0.0, epochs=30, patience=3)
    diverging_settings = NetworkSettings((4,), "Momentum", 1e200, epochs=30)
    stalled, diverged = train_networks(
        train_df, [stalling_settings, diverging_settings], inputs=2
    )
    assert (len(stalled.losses), len(diverged.losses)) == (4, 1)
    assert evaluate_networks([diverged.network], test_df)[0].loss is None
