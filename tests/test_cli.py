"""End-to-end CLI tests, from argument parsing to persisted output."""

from datetime import datetime

import numpy as np
import pytest

from millrace.cli import main
from millrace.features.store import FeatureStore
from millrace.jobs.catalog import discover_jobs
from millrace.jobs.inputs import read_input
from millrace.jobs.taxi.features import DROPOFF, FEBRUARY, JANUARY
from millrace.jobs.weather.reports import weather_range_extract
from tests.support import assert_rows, encode_bitmap


def command(line: str) -> None:
    main(line.split())


def test_list_prints_every_job_with_description(capsys):
    command("list")
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(discover_jobs())


def test_run_accepts_only_options_of_selected_job(spark, small_data, tmp_path):
    common_args = f"--data {small_data} --output {tmp_path}/out"
    command(f"run weather_range_extract {common_args} --start 2019-03-01")
    expected_df = weather_range_extract(spark, small_data, start=datetime(2019, 3, 1))
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected_df)
    with pytest.raises(SystemExit):
        command(f"run wine_missing_check {common_args} --start 2019-03-01")


def test_imports_csv_and_image_files(spark, tmp_path, capsys):
    (tmp_path / "files" / "roses").mkdir(parents=True)
    (tmp_path / "files" / "a.csv").write_text("n;x\n1;2.5\ntoo short\n")
    command(f"import-csv {tmp_path}/files {tmp_path}/records --separator ;")
    valid_df = spark.read.parquet(f"{tmp_path}/records").where("NOT is_damaged_line")
    assert_rows(valid_df.select("line_no", "n", "x"), [(2, 1, 2.5)])
    assert "field_count" in capsys.readouterr().out

    content = encode_bitmap(np.zeros((1, 1, 3), np.uint8))
    (tmp_path / "files" / "roses" / "one.bmp").write_bytes(content)
    command(f"import-pictures {tmp_path}/files/roses {tmp_path}/pictures")
    images_df = spark.read.parquet(f"{tmp_path}/pictures")
    assert_rows(images_df.select("label", "content"), [("roses", content)])


def test_features_and_models_persist_across_commands(spark, small_data, tmp_path):
    common_args = f"--data {small_data} --store {tmp_path}/store --database commands"
    command(f"create-features {common_args} --start 2016-01-01 --end 2016-01-31")
    command(f"update-features {common_args} --start 2016-02-01 --end 2016-02-29")
    command(f"train-fares {common_args} --models {tmp_path}/models")
    command(f"move taxi_fare 1 Production --models {tmp_path}/models")
    command(
        f"score-fares {common_args} --models {tmp_path}/models --output {tmp_path}/scored"
    )

    trips_df = read_input(spark, small_data, "taxi_trips")
    features_df = FeatureStore(spark, f"{tmp_path}/store", "commands").read(
        DROPOFF.table
    )
    assert_rows(features_df, DROPOFF.compute(trips_df, JANUARY, FEBRUARY))
    scored_df = spark.read.parquet(f"{tmp_path}/scored")
    assert (
        scored_df.dropna(subset=["predicted_fare_amount"]).count() == trips_df.count()
    )
