"""Tests for writing, registering and collecting tables."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from millrace.sources.tables import (
    Database,
    create_local_df,
    preview,
    to_pandas,
    write_table,
)
from tests.support import assert_rows


def test_write_table_rejects_existing_path_by_default(spark, tmp_path):
    path = str(tmp_path / "table")
    stored_df = write_table(spark.range(2), path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(5), path)
    assert_rows(stored_df, [(0,), (1,)])


@pytest.mark.parametrize("infers, row", [("false", ("7", "a;b")), ("true", (7, "a;b"))])
def test_registers_csv_files_as_external_table(spark, tmp_path, infers, row):
    (tmp_path / "it's.csv").write_text('n;text\n7;"a;b"\n')
    database = Database.temporary(spark)
    options = {"header": "true", "sep": ";"}
    for _ in range(2):
        database.register(
            "raw", str(tmp_path), None, "csv", {**options, "inferSchema": infers}
        )
    assert_rows(spark.sql(f"SELECT n, text FROM {database.sql_name('raw')}"), [row])


def test_replacing_table_does_not_affect_existing_readers(spark):
    database = Database.temporary(spark)
    original_df = database.replace("numbers", spark.range(1))
    database.replace("numbers", spark.range(5, 7))
    assert_rows(database.read("numbers"), [(5,), (6,)])
    assert_rows(original_df, [(0,)])


def test_replace_does_not_drop_managed_table(spark):
    database = Database.temporary(spark)
    database.replace("other", spark.range(1))
    spark.range(3).write.saveAsTable(database.sql_name("managed"))
    with pytest.raises(ValueError, match="not an external table"):
        database.replace("managed", spark.range(1))
    assert database.read("managed").count() == 3


def test_create_local_df_applies_declared_schema(spark):
    day = datetime(2013, 1, 2)
    columns = {"a": 1.0, "b": day, "c": np.array([3, 4]), "d": "text"}
    actual = create_local_df(
        spark, columns, "a float, b timestamp_ntz, c int, d string"
    )
    assert dict(actual.dtypes) == {
        "a": "float",
        "b": "timestamp_ntz",
        "c": "int",
        "d": "string",
    }
    assert_rows(actual, [(1.0, day, 3, "text"), (1.0, day, 4, "text")])


def test_large_dataframe_can_be_previewed_but_not_collected(spark):
    assert len(to_pandas(spark.range(1000))) == 1000
    assert len(preview(spark.range(1001))) == 10
    with pytest.raises(ValueError, match="max_rows=1000"):
        to_pandas(spark.range(1001))
