"""Lookup joins return the same rows with the broadcast and salted shuffle strategies."""

import pytest
from pyspark.sql import functions as F

from millrace.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join, measure_bytes
from millrace.plans.explain import count_plan_operators
from millrace.plans.scopes import session_options
from tests.support import assert_rows, largest_partition_fraction


def test_measure_bytes_includes_nested_values(frame):
    schema = "text string, parts array<struct<name:string>>, notes map<string,string>"
    null_bytes = measure_bytes(frame(schema, [(None, None, None)]))
    populated_bytes = measure_bytes(
        frame(schema, [("é" * 500, [("x" * 2000,)], [("key", "y" * 4000)])])
    )
    assert 7000 < populated_bytes - null_bytes < 7100
    assert measure_bytes(frame(schema, [])) == 0


@pytest.mark.parametrize("limit, broadcasts", [(10_000, 1), (10, 0)])
def test_broadcasts_only_within_size_limit(
    spark, frame, as_if_large, limit, broadcasts
):
    df = frame("n int, key int", [(1, 1), (1, 1), (2, 9), (3, None)])
    lookup_df = frame(
        "key bigint, name string", [(1, "one"), (2, "two"), (None, "none")]
    )
    with session_options(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        actual = lookup_join(df, lookup_df, ["key"])
    assert count_plan_operators(actual)["BroadcastHashJoin"] == broadcasts
    assert_rows(actual, [(1, 1, "one"), (1, 1, "one"), (2, 9, None), (3, None, None)])


@pytest.mark.parametrize("hot_key", [5, None])
def test_hot_key_is_spread_across_partitions(spark, as_if_large, hot_key):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id") % 1000)
    df = spark.range(0, 800_000, numPartitions=8).select(key.cast("int").alias("key"))
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), (2 * F.col("id")).alias("twice")
    )
    actual = lookup_join(df, lookup_df, ["key"])
    assert actual.where(F.col("twice").eqNullSafe(2 * F.col("key"))).count() == 800_000
    assert largest_partition_fraction(actual) < 0.2
    assert count_plan_operators(actual)["Exchange"] == 2


def test_lookup_join_rejects_full_outer_join(frame):
    df = frame("key int", [])
    with pytest.raises(ValueError, match="left or inner"):
        lookup_join(df, df, ["key"], "full")
