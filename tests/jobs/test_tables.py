"""Tests for import, weather and frame job behaviour not covered by the reference SQL queries."""

from datetime import datetime

import numpy as np
import pytest

from millrace.jobs.frames import operations
from millrace.jobs.inputs import read_input
from millrace.jobs.uploads import imports
from millrace.jobs.weather import reports
from millrace.plans.scopes import frame_options
from millrace.sources.tables import Database
from tests.support import assert_rows


def test_import_is_idempotent_and_accounts_for_every_line(spark, odd_data):
    lines_df = read_input(spark, odd_data, "upload_lines")
    database = Database.temporary(spark)
    first_run = imports.import_diamonds(lines_df, database)
    imports.import_diamonds(lines_df, database)
    assert_rows(database.read("diamonds"), first_run.records)

    source_df = lines_df.where(
        "startswith(file_path, 'datasets/diamonds/') AND line_text != ''"
    )
    header_count = source_df.select("file_path").distinct().count()
    assert (
        0
        < first_run.damaged_lines.count()
        == source_df.count() - header_count - first_run.records.count()
    )


def test_sql_and_dataframe_api_return_same_prices_and_order(spark, odd_data):
    sql_rows = imports.diamonds_price_by_color(spark, odd_data).collect()
    assert (
        imports.avg_price_by_color(spark.table("diamond_files")).collect() == sql_rows
    )
    null_color, *colors = [row.color for row in sql_rows]
    assert null_color is None and colors == sorted(colors)


def test_schema_inference_preserves_values(spark, folder):
    inferred_df = imports.diamonds_inferred_table(spark, folder.path)
    declared_df = imports.diamonds_csv_to_table(spark, folder.path)
    shared_cols = ["file_path", "line_no", "cut", "color"]
    unnamed_cols = ", ".join(
        name for name in inferred_df.columns if name.startswith("_c")
    )
    numeric_exprs = (
        f"try_cast(coalesce({unnamed_cols}) AS int)",
        "try_cast(carat AS double)",
    )
    assert_rows(
        inferred_df.selectExpr(*shared_cols, *numeric_exprs),
        declared_df.select(*shared_cols, "row_no", "carat"),
    )


def test_weather_summary_statistics_match_pandas(folder):
    result = folder.run(reports.weather_describe)
    readings = folder.table("weather_readings")
    filtered = readings[
        readings.observed_at.between(reports.FIRST_DAY, reports.LAST_DAY)
    ]
    assert list(result.column_name) == list(filtered.select_dtypes("number"))
    for row in result.itertuples():
        values = filtered[row.column_name][np.isfinite(filtered[row.column_name])]
        exact_stats = [
            row.value_count,
            row.mean,
            row.stddev,
            row.min_value,
            row.max_value,
        ]
        assert exact_stats == pytest.approx(
            list(values.agg(["count", "mean", "std", "min", "max"]))
        )
        for fraction, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            lower_rank = (values < quartile).mean()
            upper_rank = (values <= quartile).mean()
            assert lower_rank - 0.001 <= fraction <= upper_rank + 0.001


def test_preview_returns_ten_reports_within_date_range(spark, data):
    start = datetime(2019, 2, 1)
    end = datetime(2019, 2, 10)
    preview = reports.preview_reports(
        read_input(spark, data, "weather_readings"), start, end
    )
    assert preview.observed_at.between(start, end).sum() == len(preview) == 10


def test_random_column_assigns_two_uniform_dice_rolls_per_trip(folder):
    result = folder.run(operations.frame_random_column, "row_index")
    pair_counts = result.groupby(
        ["first_roll", result.roll_sum - result.first_roll]
    ).size()
    assert list(result.index) == list(range(len(folder.table("taxi_trips"))))
    assert (
        len(pair_counts) == 36
        and (pair_counts - len(result) / 36).abs().max() <= len(result) ** 0.5
    )


def test_collected_results_preserve_sort_order(folder, as_if_large):
    assert folder.run(operations.frame_sort_and_index).row_index.is_monotonic_increasing
    joined = folder.run(operations.frame_sql_join)
    assert joined.set_index(
        ["total_amount", "payment_name"]
    ).index.is_monotonic_increasing


def test_hourly_movements_are_cached_only_within_context(spark, small_data):
    trips_df = read_input(spark, small_data, "taxi_trips")
    with frame_options(combine_frames=True), operations.hourly_movements(
        trips_df
    ) as movements_df:
        assert movements_df.storageLevel.useMemory
    assert not movements_df.storageLevel.useMemory
