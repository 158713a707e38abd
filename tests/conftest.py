"""Shared fixtures for the Spark session and test datasets."""

import os
import uuid

import pytest

from millrace.features.store import FeatureStore
from millrace.plans.scopes import session_options
from millrace.session import build_session
from millrace.sources.tables import create_local_df
from tests.odd_tables import write_edge_case_tables
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a daylight saving time zone, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    return write_edge_case_tables(small_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session", params=["data", "odd_data"])
def folder(spark, request) -> DataFolder:
    """Parametrize a test over the standard and edge-case datasets."""
    return DataFolder(
        spark, request.getfixturevalue(request.param), request.param == "data"
    )


@pytest.fixture
def store(spark, tmp_path) -> FeatureStore:
    return FeatureStore(spark, str(tmp_path / "store"), f"features_{uuid.uuid4().hex}")


@pytest.fixture
def as_if_large(spark):
    """Simulate large-data query plans by disabling partition coalescing and auto broadcast."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_options(spark, options):
        yield
