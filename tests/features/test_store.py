"""Tests for feature table validation, write semantics and recovery from failed writes."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from millrace import storage
from millrace.features.keys import PrimaryKeyViolationError
from millrace.features.store import FeatureStore
from tests.support import assert_rows

SCHEMA = "id int, month string, value double"
INITIAL_ROWS = [(1, "01", 1.0), (2, "02", 2.0), (3, "02", 3.0)]
UPDATE_ROWS = [(3, "02", None), (4, "02", 40.0), (5, "a b/c%'é", 50.0)]
MERGED_ROWS = INITIAL_ROWS[:2] + UPDATE_ROWS


@pytest.fixture
def filled(store, frame):
    store.create("items", ["id"], frame(SCHEMA, INITIAL_ROWS), "month", "It's a test")
    return store


def reopen_store(store: FeatureStore) -> FeatureStore:
    return FeatureStore(store.spark, store.database.location, store.database.name)


def assert_stored_rows(store: FeatureStore, expected: list[tuple]) -> None:
    assert_rows(store.read("items"), expected)
    assert_rows(store.database.read("items").select("id", "month", "value"), expected)


def test_table_persists_across_sessions(filled):
    reopened_store = reopen_store(filled)
    table = reopened_store.table("items")
    assert reopened_store.names() == ["items"]
    assert (table.keys, table.partition_column) == (["id"], "month")
    assert table.description == "It's a test"
    assert_stored_rows(reopened_store, INITIAL_ROWS)


def test_merge_upserts_and_is_idempotent(filled, frame):
    unchanged_partition = filled.table("items").folders["01"]
    for store in (filled, reopen_store(filled)):
        store.merge("items", frame(SCHEMA, UPDATE_ROWS).select("value", "month", "id"))
        assert_stored_rows(store, MERGED_ROWS)
        assert store.table("items").folders["01"] == unchanged_partition


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    filled, frame, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "write_json", fail_write)
        filled.merge("items", frame(SCHEMA, UPDATE_ROWS))
    reopened_store = reopen_store(filled)
    assert_stored_rows(reopened_store, INITIAL_ROWS)
    assert reopened_store.unused_folders()
    reopened_store.merge("items", frame(SCHEMA, UPDATE_ROWS))
    assert_stored_rows(reopened_store, MERGED_ROWS)


def test_overwrite_replaces_rows_and_preserves_metadata(filled, frame):
    snapshot_df = filled.read("items")
    table = filled.overwrite("items", frame(SCHEMA, UPDATE_ROWS))
    assert (table.keys, table.description) == (["id"], "It's a test")
    assert_stored_rows(filled, UPDATE_ROWS)
    assert_rows(snapshot_df, INITIAL_ROWS)


def test_table_can_be_created_empty_and_unpartitioned(store, frame):
    store.create("items", ["id"], frame(SCHEMA, []).schema)
    assert_stored_rows(store, [])
    for rows in (INITIAL_ROWS, [], UPDATE_ROWS):
        store.merge("items", frame(SCHEMA, rows))
    store.describe_as("items", "Another text")
    assert_stored_rows(store, MERGED_ROWS)
    assert (
        store.spark.catalog.getTable(store.sql_name("items")).description
        == "Another text"
    )


@pytest.mark.parametrize("broken", [(None, "01", 0.0), (1, "01", 1.0), (1, "02", 0.0)])
def test_rejects_null_or_duplicate_keys_without_leaving_files(
    store, frame, tmp_path, broken
):
    with pytest.raises(PrimaryKeyViolationError):
        store.create("items", ["id"], frame(SCHEMA, [*INITIAL_ROWS, broken]), "month")
    assert not store.exists("items")
    assert not any(map(Path.is_file, tmp_path.rglob("*")))


def test_rejects_invalid_updates(filled, frame):
    invalid_updates = {
        "is broken": frame(SCHEMA, UPDATE_ROWS + UPDATE_ROWS),
        "null or empty": frame(SCHEMA, [(9, None, 0.0)]),
        "has the columns": frame(SCHEMA, UPDATE_ROWS).drop("value"),
    }
    for message, df in invalid_updates.items():
        for write in (filled.merge, filled.overwrite):
            with pytest.raises(ValueError, match=message):
                write("items", df)
    assert_stored_rows(filled, INITIAL_ROWS)


@pytest.mark.parametrize("rule", [None, "if(id = 1, '01', '02')"])
def test_rejects_moving_key_to_another_partition(store, frame, rule):
    store.create(
        "items", ["id"], frame(SCHEMA, INITIAL_ROWS), "month", partition_rule=rule
    )
    with pytest.raises(PrimaryKeyViolationError, match="another partition"):
        store.merge("items", frame(SCHEMA, [(1, "02", 9.0)]))
    assert_stored_rows(store, INITIAL_ROWS)


def test_rejects_partition_rule_on_non_key_column(store, frame):
    with pytest.raises(AnalysisException):
        store.create(
            "items",
            ["id"],
            frame(SCHEMA, INITIAL_ROWS),
            "month",
            partition_rule="month",
        )


def test_hidden_columns_are_visible_only_to_writers(store, frame):
    items_df = frame(SCHEMA, INITIAL_ROWS).selectExpr("*", "id AS total")
    store.create("items", ["id"], items_df, "month", hidden=["total"])
    aggs = [
        F.sum("total").cast("int").alias("total"),
        F.sum("total").cast("double").alias("value"),
    ]
    store.merge("items", items_df, lambda df: df.groupBy("id", "month").agg(*aggs))
    assert sorted(store.database.read("items").columns) == store.read("items").columns
    assert_stored_rows(store, [(1, "01", 2.0), (2, "02", 4.0), (3, "02", 6.0)])


def test_snapshot_remains_readable_after_multiple_overwrites(filled, frame):
    snapshot_df = filled.read("items")
    for _ in range(3):
        filled.overwrite("items", frame(SCHEMA, UPDATE_ROWS))
    assert_rows(snapshot_df, INITIAL_ROWS)


def test_rejects_invalid_table_definitions(filled, frame):
    for message, (name, keys, partition_column) in {
        "already exists": ("items", ["id"], None),
        "lower-case identifier": ("../up", ["id"], None),
        "at least one key": ("other", [], None),
        "missing key column": ("other", ["no"], None),
        "missing partition column": ("other", ["id"], "no"),
    }.items():
        with pytest.raises(ValueError, match=message):
            filled.create(name, keys, frame(SCHEMA, INITIAL_ROWS), partition_column)


def test_unused_folders_from_previous_sessions_are_listed_but_not_deleted(
    filled, frame, tmp_path
):
    (first_write_dir,) = (tmp_path / "store" / "data").glob("write=*")
    reopened_store = reopen_store(filled)
    reopened_store.retention_seconds = 0
    for _ in range(3):
        reopened_store.overwrite("items", frame(SCHEMA, UPDATE_ROWS))
    assert f"file:{first_write_dir}" in reopened_store.unused_folders()
    assert len(reopened_store.unused_folders()) == 2
