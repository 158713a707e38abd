"""Tests for intermediate storage, JSON files, context managers and concurrent jobs."""

from types import SimpleNamespace

import pytest

from millrace import storage
from millrace.plans.concurrency import map_concurrently
from millrace.plans.scopes import cached, session_options
from millrace.workspace import checkpoint, materialize, get_shared_root
from tests.support import assert_rows


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    df = materialize(spark.range(2))
    assert df.inputFiles() and all(shared_dir in path for path in df.inputFiles())
    assert_rows(checkpoint(df), [(0,), (1,)])
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/notes/one.json"
    storage.write_json(spark, path, {"é": 1})
    with pytest.raises(FileExistsError):
        storage.write_json(spark, path, {})
    assert storage.read_json(spark, path) == {"é": 1}
    assert storage.list_names(spark, f"{tmp_path}/notes") == ["one.json"]


def test_context_managers_unpersist_and_restore_config_on_error(spark):
    df = spark.range(3)
    options = {"spark.sql.shuffle.partitions": "5", "spark.millrace.x": "y"}
    with pytest.raises(KeyError), session_options(spark, options), cached(df):
        assert df.storageLevel.useMemory and spark.conf.get("spark.millrace.x") == "y"
        raise KeyError
    assert not df.storageLevel.useMemory
    assert [spark.conf.get(key, None) for key in options] == ["8", None]


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [9, 1, 5], 2) == [
        9,
        1,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2], 2)
