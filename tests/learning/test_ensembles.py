"""Test that Spark ML gradient boosting trains on all rows, regardless of partitioning."""

import pytest
from pyspark.sql import functions as F

from millrace.learning import ensembles, passes
from millrace.learning.ensembles import EnsembleSettings, GradientBoosting
from millrace.learning.summed_trees import AdditiveTreeEnsemble
from millrace.preparation.stages import kept
from tests.learning.rules import TRAINING_ROWS, make_rule_based_data
from tests.support import assert_rows

KNOWN = make_rule_based_data()
INPUTS = ["a", "b", "c"]


def test_regressor_learns_target_function(spark):
    train_df, test_df = map(
        spark.createDataFrame, (KNOWN[:TRAINING_ROWS], KNOWN[TRAINING_ROWS:])
    )
    model = GradientBoosting.fit(
        train_df, INPUTS, "target", EnsembleSettings(20, 5, 0.15, 20)
    )
    predictions = kept(spark, model).transform(test_df).toPandas()
    assert (
        (predictions.prediction - predictions.rule) ** 2
    ).mean() < 0.03 * KNOWN.rule.var()


def test_leaf_predicts_mean_target_including_duplicates(spark):
    df = spark.createDataFrame(KNOWN.iloc[[*range(2000), *[7] * 1000]])
    tree = GradientBoosting.fit(
        df, INPUTS, "target", EnsembleSettings(1, 3, min_leaf_rows=100)
    )
    leaves = tree.transform(df).toPandas().groupby("prediction").target
    assert list(leaves.mean()) == pytest.approx(list(leaves.mean().index))
    assert len(leaves) > 4 and leaves.size().min() >= 100


def test_learns_from_rare_feature_value(spark):
    df = spark.range(40_000).selectExpr(
        "id", "int(id % 1000 = 0) AS sign", "100 * sign AS y"
    )
    settings = EnsembleSettings(n_estimators=3, max_depth=5, min_leaf_rows=20, bins=255)
    predictions = GradientBoosting.fit(df, ["id", "sign"], "y", settings).transform(df)
    assert (
        predictions.agg(F.max(F.abs(predictions.prediction - predictions.y))).first()[0]
        < 1e-6
    )


def test_fit_is_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id", "sin(id) AS a", "cos(7 * id) AS b", "a * b AS y"
    )
    baseline_df, result_df = (
        GradientBoosting.fit(
            train_df, ["a", "b"], "y", EnsembleSettings(3, 4)
        ).transform(df)
        for train_df in (df, df.repartition(11))
    )
    assert_rows(
        baseline_df.select("id", "prediction"), result_df.select("id", "prediction")
    )


def test_insufficient_training_data_gives_constant_prediction(frame):
    df = frame("a double, y int", [(None, 1), (2.0, 3)])
    settings = EnsembleSettings(2, 3, 0.1, 5)
    for train_df, expected in ((df.limit(0), 0.0), (df, 2.0)):
        predictions = GradientBoosting.fit(train_df, ["a"], "y", settings).transform(df)
        assert_rows(predictions.select("prediction"), [(expected,)] * 2)


def assert_same_model_for_large_tables(spark, monkeypatch, *fit_args) -> None:
    df = spark.createDataFrame(KNOWN.iloc[[*range(len(KNOWN)), *[7] * 500]])
    train_df = df.where(df.id < TRAINING_ROWS)
    expected_df = GradientBoosting.fit(train_df, INPUTS, *fit_args).transform(df)
    monkeypatch.setattr(ensembles, "LONG_TABLE_ROWS", 1000)
    monkeypatch.setattr(passes, "CHANGES_BETWEEN_SAVES", 2)
    monkeypatch.setattr(passes, "COLLECTED_BYTES", 100_000)
    ensemble = kept(
        spark, GradientBoosting.fit(train_df.repartition(3), INPUTS, *fit_args)
    )
    assert isinstance(ensemble.model, AdditiveTreeEnsemble)
    assert_rows(ensemble.transform(df), expected_df)


def test_large_table_path_fits_same_regressor(spark, monkeypatch):
    settings = EnsembleSettings(5, max_depth=5, min_leaf_rows=20, bins=255)
    assert_same_model_for_large_tables(spark, monkeypatch, "target", settings)


def test_large_table_path_fits_same_classifier(spark, monkeypatch):
    assert_same_model_for_large_tables(
        spark, monkeypatch, "label", EnsembleSettings(5), True
    )
