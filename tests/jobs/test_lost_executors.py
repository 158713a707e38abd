"""Tests that job results are unchanged by repeated loss of shuffle output and cached blocks."""

import threading
from contextlib import contextmanager

import pytest

from millrace.jobs.catalog import discover_jobs
from tests.support import assert_rows

JOBS = discover_jobs()
EXECUTOR_LOSS_INTERVAL_SECONDS = 1.0


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by repeatedly dropping shuffle output and cached RDD blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_executor_state() -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, False)

    def drop_state_periodically() -> None:
        interval = EXECUTOR_LOSS_INTERVAL_SECONDS
        while not stop_event.wait(interval):
            drop_executor_state()
            interval *= 1.3

    thread = threading.Thread(target=drop_state_periodically)
    thread.start()
    try:
        yield drop_executor_state
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "frame_running_sums",
        "frame_sort_and_index",
        "prediction_roc_auc",
        "news_one_hot",
        "taxi_training_set",
        "taxi_pickup_features_stream",
        "housing_network_fit",
    ],
)
def test_job_recovers_from_executor_loss(spark, data, as_if_large, name):
    expected = JOBS[name](spark, data).collect()
    with losing_executors(spark) as drop_executor_state:
        result = JOBS[name](spark, data)
        drop_executor_state()
        assert_rows(result, expected)
