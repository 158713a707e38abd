"""Tests for column statistics, using NumPy as the reference."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import statistics
from tests.support import assert_rows

NON_FINITE_VALUES = [None, nan, inf, -inf]
_rng = np.random.default_rng(0)
VALUES = np.concatenate([_rng.standard_t(2, 3000).round(2), np.zeros(1500), [-0.0]])


@pytest.fixture(scope="module")
def rows(frame):
    data = [
        (x, 0.1, None, i % 2)
        for i, x in enumerate([*VALUES.tolist(), *NON_FINITE_VALUES])
    ]
    return frame("x double, constant double, empty double, side int", data)


def assert_near_rank(value: float, quantile: float, tolerance: float) -> None:
    assert (
        (VALUES < value).mean() - tolerance
        <= quantile
        <= (VALUES <= value).mean() + tolerance
    )


def test_describe(rows):
    x, empty = statistics.describe(rows, ["x", "empty"], quartiles=True).collect()
    assert (x.value_count, x.min_value, x.max_value) == (
        len(VALUES),
        VALUES.min(),
        VALUES.max(),
    )
    assert (x.mean, x.stddev) == pytest.approx((VALUES.mean(), VALUES.std(ddof=1)))
    for value, quantile in zip((x.q25, x.q50, x.q75), statistics.QUARTILES):
        assert_near_rank(value, quantile, 0.001)
    assert tuple(empty) == ("empty", 0, *[None] * 7)


def test_count_missing_counts_null_and_nan(rows):
    expected = [
        ("x", True, 2),
        ("empty", True, len(VALUES) + len(NON_FINITE_VALUES)),
        ("side", False, 0),
    ]
    assert_rows(statistics.count_missing(rows.drop("constant")), expected)


def test_estimated_profile_approximates_exact_profile(rows):
    exact = {row.column_name: row for row in statistics.profile(rows).collect()}
    estimated = {
        row.column_name: row for row in statistics.estimate_profile(rows).collect()
    }
    assert exact["x"].distinct_count == len(set(VALUES))
    assert exact["x"].zero_count == (VALUES == 0).sum()
    for name, row in exact.items():
        assert estimated[name].distinct_estimate == pytest.approx(
            row.distinct_count, rel=0.05
        )
        for field in ("missing_count", "zero_count", "min_value", "max_value", "mean"):
            assert estimated[name][field] == pytest.approx(row[field])
    assert_near_rank(estimated["x"].median_estimate, 0.5, 0.01)


def test_frequent_values_break_ties_by_smallest_value(frame):
    df = frame(
        "n double, t string", [(10.0, "b"), (9.0, "a"), (nan, None), (nan, None)]
    )
    expected = [("n", 9.0, None, 1, 1), ("t", None, "a", 1, 1)]
    assert_rows(statistics.frequent_values(df, 1), expected)


def test_histograms_include_empty_bins_and_last_bin_upper_edge(frame):
    df = frame("x int, same int, empty int", [(x, 5, None) for x in (0, 1, 1, 9, None)])
    assert_rows(
        statistics.histograms(df, df.columns, 3),
        [("x", 0, 0.0, 3.0, 3), ("x", 1, 3.0, 6.0, 0), ("x", 2, 6.0, 9.0, 1)]
        + [("same", bin_no, 5.0, 5.0, count) for bin_no, count in enumerate((5, 0, 0))],
    )


def test_exact_quantiles_are_interpolated(rows, as_if_large):
    probabilities = {"least": 0.0, "low": 0.013, "high": 0.9871, "greatest": 1.0}
    expected = (
        "x",
        len(VALUES),
        *np.quantile(VALUES, list(probabilities.values())).tolist(),
    )
    assert_rows(
        statistics.exact_quantiles(rows, ["x", "empty"], probabilities), [expected]
    )


def test_box_statistics(rows, as_if_large):
    expected = []
    for side in (0, 1):
        values = VALUES[side::2]
        q1, median, q3 = np.quantile(values, statistics.QUARTILES).tolist()
        iqr_margin = 1.5 * (q3 - q1) + 1e-9
        inliers = values[
            (values >= q1 - iqr_margin) & (values <= q3 + iqr_margin)
        ].tolist()
        box_stats = q1, median, q3, min(inliers), max(inliers)
        expected.append(
            ("x", side, len(values), *box_stats, len(values) - len(inliers))
        )
    assert_rows(statistics.box_statistics(rows, ["x", "empty"], "side"), expected)


def test_column_maxima_span_all_partitions(rows):
    subsets = {"all": F.lit(True), "none": F.col("side") > 1}
    actual = statistics.column_maxima(rows.repartition(7), ["x"], subsets)
    assert_rows(actual, [("all", float(VALUES.max())), ("none", None)])


def test_null_key_excludes_row_only_from_groupings_using_that_key(frame):
    values = [(1, 1, 2.0), (1, None, 6.0), (2, 1, -2.0), (3, 1, nan)]
    df = frame("a int, b int, x double", values)
    assert_rows(
        statistics.group_sums(df, {"a": ["a"], "ab": ["a", "b"]}, ["x"], share_of="x"),
        [
            ("a", 1, None, 8.0, 8 / 6),
            ("a", 2, None, -2.0, -2 / 6),
            ("a", 3, None, 0.0, 0.0),
        ]
        + [("ab", 1, 1, 2.0, None), ("ab", 2, 1, -2.0, None), ("ab", 3, 1, 0.0, None)],
    )
