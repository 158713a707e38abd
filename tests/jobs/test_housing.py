"""Tests for the house value neural networks, evaluated on held-out blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.jobs.housing import values
from millrace.jobs.inputs import read_input
from millrace.tracking.runs import Tracker
from tests.support import assert_sample_fraction, only


def test_network_outperforms_mean_baseline(folder):
    result = folder.run(values.housing_network_fit, "block_id")
    labels = folder.table("housing_blocks", "block_id").med_house_val
    assert result.med_house_val.equals(labels) and np.isfinite(result.prediction).all()
    assert ((result.split != "unlabelled") == np.isfinite(labels)).all()
    for split, fraction in values.SPLIT_FRACTIONS.items():
        assert_sample_fraction(result.split[np.isfinite(labels)] == split, fraction)

    test_labels = labels[result.split == "test"]
    errors = (result.prediction[test_labels.index] - test_labels).abs()
    assert only(result.test_mse) == pytest.approx((errors**2).mean())
    baseline_mae = (test_labels - labels[result.split == "train"].mean()).abs().mean()
    assert errors.mean() <= 0.8 * baseline_mae or not folder.is_usual


def test_sweep_refits_best_trial(folder):
    result = folder.run(values.housing_network_sweep, "trial_no")
    assert list(result.index) == [*range(1, 31)] and set(result.optimizer) == {
        "Adadelta",
        "Adam",
    }
    assert (
        result.dense_l1.between(10, 30).all() and result.dense_l2.between(10, 30).all()
    )
    assert np.log(result.learning_rate).between(-5, 0).all()
    assert list(result.index[result.is_best]) == [result.test_mse.idxmin()]
    assert (result.final_mse.notna() == result.is_best).all()
    if folder.is_usual:
        labels = folder.table("housing_blocks").med_house_val
        variance = labels[np.isfinite(labels)].var()
        assert max(result.test_mse.min(), result.final_mse.min()) <= 0.7 * variance


def test_training_uses_eight_balanced_partitions_at_any_size(spark, small_data, data):
    for data_dir in (small_data, data):
        housing = values.HousingData(read_input(spark, data_dir, "housing_blocks"))
        with housing.workers("train") as workers:
            sizes = (
                workers.shards.groupBy(F.spark_partition_id())
                .count()
                .toPandas()["count"]
            )
        assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
        assert sizes.sum() == housing.examples("train").count()


def test_checkpoint_stores_best_epoch_weights(spark, small_data):
    tracker = Tracker.temporary(spark)
    blocks_df = read_input(spark, small_data, "housing_blocks")
    splits_df = values.fit_network(tracker, blocks_df).select("block_id", "split")
    (run,) = tracker.runs().collect()
    train_losses, val_losses = (
        [metric.metric_value for metric in run.metrics if metric.metric_name == name]
        for name in ("loss", "val_loss")
    )
    assert 4 <= len(train_losses) == len(val_losses) <= 35

    validation_df = blocks_df.join(splits_df, "block_id").where("split = 'validation'")
    predictions = (
        tracker.load_model(run.run_id, "best_checkpoint")
        .score(validation_df)
        .toPandas()
    )
    errors = predictions.prediction - predictions.med_house_val
    assert (errors**2).mean() == pytest.approx(min(val_losses))
