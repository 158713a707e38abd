"""Tests for feature lookups by key."""

import pytest
from pyspark.sql import functions as F

from millrace.features.lookups import (
    FeatureLookup,
    attach_features,
    create_training_set,
)
from millrace.features.store import FeatureStore
from millrace.operators import joins
from millrace.plans.explain import count_plan_operators
from millrace.plans.scopes import session_options
from tests.support import assert_rows

KEY = ["area", "at"]
LOOKUPS = [FeatureLookup("counts", ["a"], KEY), FeatureLookup("counts", ["b"], KEY)]


@pytest.fixture(scope="module")
def counts(spark, frame):
    store = FeatureStore.temporary(spark)
    features_df = frame(
        "zip int, ts int, a int, b int", [(1, 10, 5, None), (1, 20, 6, 7)]
    )
    store.create("counts", ["zip", "ts"], features_df)
    return store


@pytest.fixture(scope="module")
def raw(frame):
    rows = [(1, 10, 1.0), (1, 10, 1.0), (1, 20, None), (2, 10, 3.0), (None, 10, 4.0)]
    return frame("area int, at int, fare double", rows)


def test_training_set_preserves_rows_and_joins_each_table_once(counts, raw):
    result_df = create_training_set(counts, raw, LOOKUPS, "fare", exclude=KEY)
    assert result_df.columns == ["fare", "a", "b"]
    assert count_plan_operators(result_df)["BroadcastHashJoin"] == 1
    assert_rows(
        result_df,
        [(1.0, 5, None)] * 2 + [(None, 6, 7), (3.0, None, None), (4.0, None, None)],
    )


def test_broadcasts_small_table_without_recomputing_size(counts, raw, monkeypatch):
    monkeypatch.delattr(joins, "measure_bytes")
    assert (
        count_plan_operators(attach_features(counts, raw, LOOKUPS))["BroadcastHashJoin"]
        == 1
    )


def test_recorded_table_size_is_upper_bound(store, frame):
    def make_notes(*rows):
        return frame("id int, note string", rows)

    def measure_size() -> int:
        return joins.measure_bytes(store.read("notes"))

    def repeat_notes(df):
        return df.groupBy("id").agg(F.repeat(F.max("note"), 1000).alias("note"))

    assert (
        store.create("notes", ["id"], make_notes((1, "a" * 500), (2, None))).most_bytes
        == measure_size()
    )
    assert (
        store.merge("notes", make_notes((2, "b" * 900), (3, "c"))).most_bytes
        >= measure_size()
    )
    assert store.merge("notes", make_notes((3, "d")), repeat_notes).most_bytes is None
    assert store.merge("notes", make_notes((4, "e"))).most_bytes is None
    assert store.overwrite("notes", make_notes((5, "f"))).most_bytes == measure_size()


@pytest.mark.parametrize("feature, broadcasts", [("short", 1), ("long", 0)])
def test_broadcast_depends_on_size_of_selected_features(
    spark, store, frame, feature, broadcasts
):
    store.create(
        "notes", ["id"], frame("id int, short int, long string", [(1, 2, "a" * 5000)])
    )
    options = {
        joins.BROADCAST_LIMIT_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    lookups = [FeatureLookup("notes", [feature], ["id"])]
    with session_options(spark, options):
        result_df = attach_features(store, frame("id int", [(1,)]), lookups)
        assert count_plan_operators(result_df)["BroadcastHashJoin"] == broadcasts


@pytest.mark.parametrize(
    "lookup, message",
    [
        (FeatureLookup("other", ["a"], KEY), "unknown feature table"),
        (FeatureLookup("counts", ["c"], KEY), "missing feature"),
        (FeatureLookup("counts", ["a"], ["area", "when"]), "missing lookup key"),
        (FeatureLookup("counts", ["a"], ["area"]), "cannot match"),
        (FeatureLookup("counts", ["a"], KEY[::-1]), "already have"),
    ],
)
def test_rejects_invalid_lookup(counts, raw, lookup, message):
    with pytest.raises(ValueError, match=message):
        attach_features(counts, raw, [*LOOKUPS, lookup])


def test_rejects_missing_or_excluded_label(counts, raw):
    with pytest.raises(ValueError, match="missing label"):
        create_training_set(counts, raw, LOOKUPS, "tip")
    with pytest.raises(ValueError, match="cannot be excluded"):
        create_training_set(counts, raw, LOOKUPS, "fare", exclude=["fare"])
