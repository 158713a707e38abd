"""Tests that job query plans have the optimizations needed for large inputs."""

import re

import pytest
from pyspark.util import PythonEvalType

from millrace.jobs.catalog import discover_jobs
from millrace.jobs.inputs import read_input
from millrace.operators.sampling import sample_fraction
from millrace.plans.explain import count_plan_operators, get_plan_text

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name, condition",
    [
        ("weather_range_extract", "LessThanOrEqual(observed_at,2019-03-31T00:00)"),
        (
            "green_taxi_monthly_load",
            "LessThanOrEqual(lpep_pickup_datetime,2015-02-28T00:00)",
        ),
        ("green_taxi_clean", "GreaterThanOrEqual(pickup_latitude,40.53)"),
        ("diamonds_price_by_color", "StringStartsWith(file_path,datasets/diamonds/)"),
        ("prediction_roc_auc", "EqualTo(task,binary)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, small_data, name, condition):
    pushed_filters = re.findall(
        "PushedFilters: .*", get_plan_text(JOBS[name](spark, small_data))
    )
    assert condition in "".join(pushed_filters)


def test_payment_lookup_is_always_broadcast(spark, small_data, as_if_large):
    assert (
        count_plan_operators(JOBS["frame_sql_join"](spark, small_data))[
            "BroadcastHashJoin"
        ]
        == 1
    )


def test_one_hot_encoding_uses_single_join_for_all_columns(
    spark, small_data, as_if_large
):
    operator_counts = count_plan_operators(JOBS["news_one_hot"](spark, small_data))
    assert (operator_counts["SortMergeJoin"], operator_counts["Exchange"]) == (1, 2)


def test_sampling_trips_does_not_shuffle(spark, small_data, as_if_large):
    sample_df = sample_fraction(read_input(spark, small_data, "taxi_trips"), 0.1, 42)
    assert count_plan_operators(sample_df)["Exchange"] == 0


def test_user_time_function_runs_as_pandas_udf(spark, small_data):
    plan = get_plan_text(JOBS["taxi_user_time_keys"](spark, small_data), "simple")
    assert re.findall(r"EvalPython .*, (\d+)", plan) == [
        str(PythonEvalType.SQL_SCALAR_PANDAS_UDF)
    ]


def test_window_features_prune_unused_columns(spark, small_data):
    schema = "struct<tpep_pickup_datetime:timestamp_ntz,fare_amount:double,pickup_zip:bigint>"
    assert f"ReadSchema: {schema}" in get_plan_text(
        JOBS["taxi_pickup_features"](spark, small_data)
    )


def test_month_filter_prunes_partitions(spark, small_data):
    result = JOBS["taxi_features_late_upsert"](spark, small_data).where(
        "yyyy_mm = '2016-02'"
    )
    assert re.search(
        r"PartitionFilters: .*yyyy_mm#\d+ = 2016-02", get_plan_text(result)
    )


@pytest.mark.parametrize("name", ["runs_top_by_auc", "upload_file_heads"])
def test_top_n_limit_is_applied_before_and_after_shuffle(spark, small_data, name):
    assert count_plan_operators(JOBS[name](spark, small_data))["WindowGroupLimit"] == 2
