"""Extract and summarize station reports, and upsert the latest version of each."""

from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.features.keys import get_latest_per_key
from millrace.features.store import FeatureStore
from millrace.functions.numbers import finite
from millrace.jobs.inputs import read_input, read_input_stream
from millrace.operators.statistics import describe
from millrace.sources.ranges import Period, within
from millrace.sources.tables import preview
from millrace.streaming.sinks import await_all, merge_stream
from millrace.workspace import create_scratch_folder

FIRST_DAY = datetime(2019, 1, 1)
LAST_DAY = datetime(2019, 3, 31)
TABLE = "station_reports"
KEYS = ["station_id", "observed_at"]
MONTH_PARTITION_EXPR = "date_format(observed_at, 'yyyy-MM')"
MEASURES = ["temperature", "wind_speed", "precip_depth"]


def filter_reports_by_time(
    readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the reports observed between ``start`` and ``end``, inclusive."""
    return within(readings, "observed_at", Period(start, end, includes_end=True))


def preview_reports(
    readings: DataFrame, start: datetime, end: datetime
) -> pd.DataFrame:
    """Return a preview of up to ten reports in the time range."""
    return preview(filter_reports_by_time(readings, start, end))


def _newest(reports: DataFrame) -> DataFrame:
    return get_latest_per_key(reports, KEYS, ["received_at", *MEASURES])


def stream_reports(
    readings: DataFrame,
    store: FeatureStore,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert streamed reports into a table, keeping the latest version of each by ``received_at``.

    Stored and incoming rows are deduplicated together, so an out-of-order report never overwrites
    a newer version.
    """
    reports = readings.select(
        *KEYS,
        F.expr(MONTH_PARTITION_EXPR).alias("yyyy_mm"),
        "received_at",
        *(finite(name).alias(name) for name in MEASURES),
    )
    if not store.exists(TABLE):
        description = "The newest version of each report"
        store.create(
            TABLE, KEYS, reports.schema, "yyyy_mm", description, MONTH_PARTITION_EXPR
        )
    return merge_stream(
        reports, store, TABLE, checkpoint, _newest, _newest, trigger_interval
    )


def weather_range_extract(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FIRST_DAY,
    end: datetime = LAST_DAY,
) -> DataFrame:
    """Load the raw reports in a date range."""
    return filter_reports_by_time(
        read_input(spark, data_dir, "weather_readings"), start, end
    )


def weather_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every numeric column of the first quarter's reports, with approximate quartiles."""
    return describe(weather_range_extract(spark, data_dir), quartiles=True)


def weather_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and their corrections into a keyed table and return the table."""
    readings = read_input_stream(spark, data_dir, "weather_readings")
    store = FeatureStore.temporary(spark)
    await_all(
        stream_reports(readings, store, create_scratch_folder(spark, "stream").path)
    )
    return store.read(TABLE)
