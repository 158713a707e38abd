"""Tests for the taxi jobs: model training, sampling, approximate profiling and resumable backfills."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from millrace.jobs.inputs import read_input
from millrace.jobs.taxi import fares, features, green, prices, sql, trips
from millrace.jobs.taxi.features import PICKUP
from millrace.sources.ranges import Period, within
from millrace.tracking.registry import Registry
from tests.support import (
    assert_function_of,
    assert_matches_sql,
    assert_rows,
    assert_sample_fraction,
    only,
)


def test_fare_model_halves_mean_baseline_error(folder):
    result = folder.run(fares.taxi_fare_model_train)
    source = folder.table("taxi_trips")
    assert sorted(result.trip_id) == sorted(
        source.trip_id[np.isfinite(source.fare_amount)]
    )
    assert np.isfinite(result.prediction).all()
    assert_function_of(result.prediction, result[["trip_id"]])
    assert_function_of(result.split, result[["trip_id"]])
    assert_sample_fraction(result.drop_duplicates("trip_id").split == "test", 0.25)

    test_rows = result[result.split == "test"]
    train_mean = result.fare_amount[result.split == "train"].mean()
    errors = (test_rows.prediction - test_rows.fare_amount).abs()
    assert only(result.test_rmse) == pytest.approx((errors**2).mean() ** 0.5)
    assert (
        errors.mean() <= (test_rows.fare_amount - train_mean).abs().mean() / 2
        or not folder.is_usual
    )


def test_batch_scoring_looks_up_same_features_as_training(spark, folder):
    scored_df = fares.taxi_fare_batch_score(spark, folder.path)
    raw_cols = ["trip_id", "trip_distance", "fare_amount", "pickup_zip", "dropoff_zip"]
    assert_matches_sql(
        scored_df.select(*raw_cols, *fares.LOOKUP_FEATURES),
        sql.TAXI_TRAINING_SET,
        folder.path,
    )
    result = scored_df.toPandas()
    assert np.allclose(
        result.predicted_fare_amount, result.predicted_fare_amount.round(2), 0, 1e-9
    )
    if folder.is_usual:
        fare = result.fare_amount[np.isfinite(result.fare_amount)]
        mae = (result.predicted_fare_amount - fare).abs().mean()
        assert mae <= (fare - fare.mean()).abs().mean() / 2


def test_scoring_rejects_missing_lookup_key_or_input_column(spark, store, small_data):
    trips_df = read_input(spark, small_data, "taxi_trips")
    registry = Registry.temporary(spark)
    features.create_features(store, trips_df)
    fares.train_fare_model(
        store, registry, trips_df, settings=replace(fares.SETTINGS, n_estimators=2)
    )
    for missing_col in ("dropoff_zip", features.PICKUP_TIME, "trip_distance"):
        with pytest.raises(ValueError, match="missing"):
            fares.score_trips(store, registry, trips_df.drop(missing_col))


def test_out_of_order_period_merges_match_full_recompute(spark, store, data):
    start = datetime(2016, 1, 20)
    boundary = datetime(2016, 2, 2, 18, 7)
    end = datetime(2016, 2, 9)
    trips_df = within(
        read_input(spark, data, "taxi_trips"), features.PICKUP_TIME, Period(start, end)
    )
    for period in (
        Period(boundary, end),
        Period(start, boundary),
        Period(boundary, end),
    ):
        features.merge_pickup_period(store, trips_df, period)
    expected = PICKUP.compute(trips_df).drop(*PICKUP.hidden)
    assert_rows(store.read(PICKUP.table), expected, tolerance=1e-6)


def test_resumed_backfill_skips_completed_months(spark, store, small_data):
    trips_df = read_input(spark, small_data, "taxi_trips")
    quarter = features.FIRST_QUARTER
    january, *remaining_months = quarter.calendar_months()
    features.merge_pickup_period(
        store, within(trips_df, features.PICKUP_TIME, quarter), january
    )
    initial_version = store.table(PICKUP.table).version
    for _ in range(2):
        features.backfill_pickup_features(store, trips_df, quarter)
        assert store.table(PICKUP.table).version == initial_version + len(
            remaining_months
        )
    assert_matches_sql(
        store.read(PICKUP.table), sql.TAXI_PICKUP_FEATURES_BACKFILL, small_data
    )


def test_trip_table_is_created_only_with_valid_primary_key(spark, store, small_data):
    trips_df = read_input(spark, small_data, "taxi_trips")
    keys = ["pickup_zip", features.PICKUP_TIME]
    assert (
        not trips.create_trip_table_if_valid(store, trips_df).isEmpty()
        and not store.names()
    )
    valid_df = trips_df.dropna(subset=keys).dropDuplicates(keys)
    assert trips.create_trip_table_if_valid(store, valid_df).isEmpty()
    assert store.read("trips").count() == valid_df.count()


def test_range_sample_returns_about_ten_percent_of_trips(spark, folder):
    trips_df = read_input(spark, folder.path, "taxi_trips").drop("received_at")
    eligible_df = within(trips_df, features.PICKUP_TIME, trips.SAMPLED_MONTHS)
    sample_df = trips.taxi_range_sample(spark, folder.path)
    eligible_count = eligible_df.count()
    assert sample_df.exceptAll(eligible_df).isEmpty()
    assert abs(sample_df.count() - eligible_count / 10) <= 1.5 * eligible_count**0.5


def test_deploys_price_model_with_lowest_validation_error(spark, folder):
    result = folder.run(prices.green_taxi_train_and_deploy)
    trips_df = read_input(spark, folder.path, "green_trips")
    cleaned = green.clean_trips(green.load_months(trips_df)).toPandas()
    assert sorted(result.total_amount) == sorted(
        cleaned.total_amount[cleaned.total_amount < np.inf]
    )
    assert_function_of(result.split, result[list(cleaned)])
    errors = result.filter(like="prediction").sub(result.total_amount, axis=0)
    assert np.isfinite(errors).all(axis=None)
    best_model_col = (
        (errors[result.split == "validation"] ** 2).mean().drop("prediction").idxmin()
    )
    assert result.prediction.equals(result[best_model_col])

    is_test = result.split == "test"
    train_mean = result.total_amount[result.split == "train"].mean()
    assert only(result.test_rmse) == pytest.approx(
        (errors.prediction[is_test] ** 2).mean() ** 0.5
    )
    assert only(result.test_mae) == pytest.approx(
        errors.prediction[is_test].abs().mean()
    )
    baseline_mae = (result.total_amount[is_test] - train_mean).abs().mean()
    assert only(result.test_mae) <= 0.6 * baseline_mae or not folder.is_usual


def test_green_taxi_approximate_profile_is_within_tolerance(folder):
    result = folder.run(green.green_taxi_profile_approx, "column_name")
    numeric_data = folder.table("green_trips").select_dtypes("number")
    assert list(result.index) == sorted(numeric_data)
    for name, row in result.iterrows():
        values = numeric_data[name][np.isfinite(numeric_data[name])]
        assert (row.value_count, row.missing_count) == (
            len(values),
            len(numeric_data) - len(values),
        )
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05)
        tail_counts = (values < row.median_estimate).sum(), (
            values > row.median_estimate
        ).sum()
        assert max(tail_counts) <= 0.51 * len(values)
