"""Tests that a fare model fitted on packed rows can be registered and used for scoring."""

from dataclasses import replace

import pytest

from millrace.jobs.inputs import read_input
from millrace.jobs.taxi import fares
from millrace.jobs.taxi.features import FEBRUARY, JANUARY, create_features
from millrace.learning import ensembles
from millrace.learning.metrics import regression_error
from millrace.tracking.registry import Registry


def test_registered_large_table_model_reproduces_logged_rmse(
    spark, small_data, store, monkeypatch
):
    monkeypatch.setattr(ensembles, "LONG_TABLE_ROWS", 100)
    monkeypatch.delattr(ensembles, "GBTRegressor")
    trips_df = read_input(spark, small_data, "taxi_trips")
    registry = Registry.temporary(spark)
    create_features(store, trips_df, JANUARY, FEBRUARY)
    settings = replace(fares.SETTINGS, n_estimators=3)
    training = fares.train_fare_model(store, registry, trips_df, settings=settings)
    test_df = registry.load(fares.MODEL_NAME).score(
        training.examples.where("split = 'test'")
    )
    rmse = regression_error(test_df, fares.LABEL, "prediction").first().rmse
    assert training.test_rmse == pytest.approx(rmse)
    scored_df = fares.score_trips(store, registry, trips_df).dropna(
        subset="predicted_fare_amount"
    )
    assert scored_df.count() == trips_df.count()
