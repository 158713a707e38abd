"""Tests for position model explanations when the player gradient stays on the executors."""

import numpy as np
from pyspark.sql import functions as F

from millrace.jobs.classifiers import FittedClassifier
from millrace.jobs.players import positions, preparation
from millrace.learning import logistic
from millrace.preparation.categories import OneHot
from millrace.preparation.vectors import FeatureAssembler
from tests.jobs.test_classifiers import assert_valid_explanations


def test_shapley_values_are_valid_with_high_player_cardinality(spark, monkeypatch):
    monkeypatch.setattr(logistic, "WIDE_COEFFICIENTS", 100)
    monkeypatch.delattr(logistic, "LogisticRegression")
    # Synthetic seasons in which age is the only statistic that varies.
    column_exprs = {
        "player": "string(id % 97)",
        "age": "string(20 + id % 3 * 5 + id % 7)",
    }
    seasons_df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS row_id",
        "string(id % 3) AS player_position",
        *(
            f"{column_exprs.get(name, 'string(1)')} AS {name}"
            for name in preparation.INPUTS
        ),
    )
    result = positions.fit_position_model(seasons_df).explain(1, 20, seed=0).toPandas()
    assert_valid_explanations(result, preparation.INPUTS)
    assert set(result.feature[result.shapley_value.abs() > 1e-9]) <= set(column_exprs)
    assert result.feature[result.shapley_value.abs().idxmax()] == "age"


def test_explain_does_not_broadcast_all_players(spark, monkeypatch):
    df = spark.range(0, 400, 1, 1).selectExpr(
        "id",
        "string(id % 200) AS player",
        "if(id < 300, 'train', 'validation') AS split",
    )
    one_hot = OneHot.fit(df.where("split = 'train'"), ["player"])
    classes = ["a", "b"]
    weights = np.random.default_rng(0).normal(size=(2, 201))
    model = logistic.SparseLogistic(
        classes, FeatureAssembler([], one_hot.widths), weights
    )
    fitted = FittedClassifier(
        "id", "label", ["player"], classes, one_hot, model, df, one_hot.transform(df)
    )
    original_broadcast = F.broadcast
    broadcast_sizes = []

    def broadcast_spy(table):
        broadcast_sizes.append(table.count())
        return original_broadcast(table)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    result = fitted.explain(1, 20, seed=0).orderBy("class_name").toPandas()
    assert max(broadcast_sizes) == 20
    scored_row = (
        model.transform(fitted.encoded).where(F.col("id") == int(result.id[0])).first()
    )
    assert np.allclose(1 / (1 + np.exp(-result.output_value)), scored_row.probabilities)
