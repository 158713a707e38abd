"""Test that boosting on large tables re-aggregates few rows without losing precision."""

import pytest

from millrace.learning import ensembles
from millrace.learning.ensembles import EnsembleSettings, GradientBoosting
from millrace.learning.passes import CachedBlocks


@pytest.fixture(autouse=True)
def as_if_long(monkeypatch):
    monkeypatch.setattr(ensembles, "LONG_TABLE_ROWS", 100)


def test_aggregates_only_smaller_child_of_each_split(spark, monkeypatch):
    original_total = CachedBlocks.total
    row_counts = []

    def spy_total(*args):
        row_counts.append((result := original_total(*args)).imag.sum())
        return result

    monkeypatch.setattr(CachedBlocks, "total", spy_total)
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "id % 50 AS a", "pow(a, 3) + sin(id) AS y"
    )
    tree = GradientBoosting.fit(df, ["a"], "y", EnsembleSettings(1, max_depth=3))
    assert (
        len(row_counts) == 3 and row_counts[0] == 2000 and max(row_counts[1:]) <= 1000
    )
    leaves = tree.transform(df).toPandas().groupby("prediction").y.mean()
    assert len(leaves) == 8 and list(leaves) == pytest.approx(
        list(leaves.index), rel=1e-12
    )


def test_extreme_target_does_not_reduce_sibling_node_precision(spark):
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "id % 2 AS a", "int(id < 10) AS b", "if(b = 1, 1e30, 3 + 4 * a) AS y"
    )
    tree = GradientBoosting.fit(df, ["a", "b"], "y", EnsembleSettings(1, max_depth=2))
    predictions = tree.transform(df).toPandas()
    assert list(predictions.prediction) == pytest.approx(list(predictions.y), rel=1e-12)
