"""Test evaluation metrics against their definitions."""

from math import inf, log, nan

import numpy as np
import pytest

from millrace.learning import metrics
from tests.support import assert_rows, pairwise_auc

_rng = np.random.default_rng(0)
LABELS = _rng.integers(0, 2, 3000)
SIGNAL = LABELS + _rng.normal(size=len(LABELS))
SCORES = {
    "smooth": SIGNAL,
    "tied": SIGNAL.round(),
    "bunched": 0.5 + SIGNAL * 1e-12,
    "constant": 0 * SIGNAL,
    None: -SIGNAL,
}
INVALID_ROWS = [
    ("smooth", 2.0, 0.5),
    ("smooth", None, 0.5),
    ("smooth", 1.0, nan),
    ("tied", 0.0, inf),
]


@pytest.fixture(scope="module")
def scored(frame):
    rows = [
        (name, *pair) for name in SCORES for pair in zip(1.0 * LABELS, SCORES[name])
    ]
    return frame(
        "model string, y double, score double",
        [*rows, *INVALID_ROWS, ("lone", 1.0, 0.3)],
    )


@pytest.mark.parametrize(
    "measure, tolerance", [(metrics.roc_auc, 1e-12), (metrics.estimate_roc_auc, 0.005)]
)
def test_roc_auc_matches_pairwise_auc(scored, as_if_large, measure, tolerance):
    counts = int(LABELS.sum()), int((1 - LABELS).sum())
    expected = [
        (name, *counts, pairwise_auc(LABELS, scores)) for name, scores in SCORES.items()
    ]
    result_df = measure(scored, "y", "score", ["model"])
    assert_rows(result_df, [*expected, ("lone", 1, 0, None)], tolerance)


def test_roc_curve_integrates_to_auc(scored):
    tied_df = scored.where("model = 'tied'")
    curve = (
        metrics.roc_curve(tied_df, "y", "score", ["model"])
        .toPandas()
        .sort_values("threshold")
    )
    rates = [
        [*curve[name], 0] for name in ("true_positive_rate", "false_positive_rate")
    ]
    assert -np.trapezoid(*rates) == pytest.approx(pairwise_auc(LABELS, SCORES["tied"]))


def test_class_metrics_are_weighted_by_support(frame):
    valid = [
        (0.0, [0.5, 0.5, 0.0]),
        (0.0, [0.1, 0.2, 0.7]),
        (1.0, [1.0, 0.0]),
        (0.0, [0.9, 0.1]),
    ]
    invalid = [
        (0.5, [1.0, 0.0]),
        (2.0, [1.0, 0.0]),
        (nan, [1.0]),
        (0.0, [nan]),
        (0.0, [1.0, None]),
    ]
    result_df = metrics.class_metrics(
        frame("y double, p array<double>", valid + invalid), "y", "p"
    )
    assert_rows(result_df, [(4, 0.5, 0.5, 0.5, 0.5, -log(0.5 * 0.1 * 1e-15 * 0.9) / 4)])


def test_regression_error_counts_skipped_rows(frame):
    df = frame(
        "y double, guess double", [(1.0, 2.0), (0.0, 7.0), (nan, 1.0), (1.0, None)]
    )
    assert_rows(metrics.regression_error(df, "y", "guess"), [(2, 2, 25.0, 5.0)])


def test_compares_each_version_with_previous_version_only(frame):
    predictions = {1: {1: 0.1, 2: 0.2, 3: 0.3}, 4: {1: 0.1, 2: 0.7}, 5: {3: 0.9}}
    rows = [
        ("m", version, *pair)
        for version in predictions
        for pair in predictions[version].items()
    ]
    rows.append(("lone", 2, 1, 0.0))
    df = frame("model string, version int, example int, answer double", rows)
    result_df = metrics.compare_versions(df, *df.columns)
    assert_rows(
        result_df, [("m", 4, 1, 2, 1, 0, 1, 0.5), ("m", 5, 4, 0, 2, 1, 0, None)]
    )
