"""Tests for upserts and selecting the latest row per key."""

import pytest
from pyspark.sql import functions as F

from millrace.features.keys import get_latest_per_key, upsert
from millrace.plans.explain import count_plan_operators
from tests.support import assert_rows

SCHEMA = "id int, at int, value string"
STORED_ROWS = [(1, 5, "stays"), (2, 5, "newer"), (3, None, "undated"), (4, 5, "a")]
NEW_ROWS = [(2, 4, "older"), (3, 0, None), (4, 5, "b"), (5, 1, "added")]


@pytest.mark.parametrize("is_large", [False, True])
def test_upsert_replaces_existing_rows_or_keeps_latest(frame, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    target_df = frame(SCHEMA, STORED_ROWS)
    updates_df = frame(SCHEMA, NEW_ROWS)
    assert_rows(upsert(target_df, updates_df, ["id"]), STORED_ROWS[:1] + NEW_ROWS)
    latest_df = upsert(
        target_df, updates_df, ["id"], lambda df: get_latest_per_key(df, ["id"], ["at"])
    )
    assert_rows(latest_df, STORED_ROWS[:2] + NEW_ROWS[1:])


def test_small_upsert_does_not_shuffle_large_table(spark):
    target_df, updates_df = (
        spark.range(n).withColumn("value", F.lit(n)) for n in (10**12, 10**6)
    )
    assert not count_plan_operators(upsert(target_df, updates_df, ["id"]))["Exchange"]
