"""Pandas-style sorting, slicing, aggregation and alignment of Spark DataFrames."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, time

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import finite, is_finite, nan_to_null
from millrace.functions.times import floor_time, utc_literal
from millrace.functions.user import filter_batches, map_series
from millrace.jobs.inputs import HOUSING_FEATURES, read_input
from millrace.operators import frames
from millrace.operators.ordering import RunningSum, with_position, with_running_sums
from millrace.operators.statistics import column_maxima, group_sums
from millrace.plans.scopes import cached, frame_options
from millrace.sources.ranges import Period
from millrace.sources.tables import create_local_df
from millrace.workspace import materialize

ROW_COLUMNS = HOUSING_FEATURES[:6]
SPAN_START, SPAN_END = time(0, 15), time(0, 16)
SERIES_COLUMNS = ["station_id", "observed_at", "temperature", "wind_speed"]
WEATHER_MEASURES = [
    "wind_angle",
    "wind_speed",
    "temperature",
    "sea_lvl_pressure",
    "precip_depth",
    "snow_depth",
]
COMPARED_MONTHS = Period(datetime(2019, 1, 1), datetime(2019, 4, 1))
PAYMENT_TYPE_NAMES = [(1, "card"), (2, "cash"), (3, "no charge"), (4, "dispute")]
DIE_ROLL_RANGE = (1, 6)


def _read_housing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks = read_input(spark, data_dir, "housing_blocks").select(
        "block_id", *ROW_COLUMNS
    )
    return frames.map_columns(blocks, finite, ROW_COLUMNS)


def frame_row_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square and double six housing columns, and compute their row-wise cumulative sum.

    For functions with no equivalent column expression, see ``frame_series_function``.
    """
    column_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) * F.col(name)).alias("squared"),
            (F.col(name) + F.col(name)).alias("doubled"),
            running_sum.alias("running_across"),
        )
        for name, running_sum in zip(ROW_COLUMNS, frames.running_across(ROW_COLUMNS))
    )
    return _read_housing_blocks(spark, data_dir).select(
        "block_id", F.inline(F.array(*column_structs))
    )


def frame_series_function(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[pd.Series], pd.Series] = np.square,
    result_type: str | None = "double",
) -> DataFrame:
    """Apply a user-defined pandas function (``np.square`` by default) to six housing columns.

    If ``result_type`` is None, the type is inferred from the function's output.
    """
    return map_series(
        _read_housing_blocks(spark, data_dir), function, ROW_COLUMNS, result_type
    )


def frame_between_times(
    spark: SparkSession, data_dir: str, start: time = SPAN_START, end: time = SPAN_END
) -> DataFrame:
    """Filter weather readings to a time-of-day range, regardless of date.

    For the same filter as a user-defined function, see ``frame_between_times_batched``.
    """
    readings = read_input(spark, data_dir, "weather_readings").select(*SERIES_COLUMNS)
    return frames.filter_between_times(readings, "observed_at", start, end)


def frame_between_times_batched(
    spark: SparkSession, data_dir: str, start: time = SPAN_START, end: time = SPAN_END
) -> DataFrame:
    """Apply the same filter as ``frame_between_times`` using a pandas function on each batch."""

    def filter_by_time(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.iloc[
            pd.DatetimeIndex(batch["observed_at"]).indexer_between_time(start, end)
        ]

    readings = read_input(spark, data_dir, "weather_readings").select(*SERIES_COLUMNS)
    return filter_batches(readings, filter_by_time)


def frame_label_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice weather readings by timestamp label, including both endpoints."""
    readings = read_input(spark, data_dir, "weather_readings").select(*SERIES_COLUMNS)
    start = utc_literal(datetime(2019, 2, 1))
    end = utc_literal(datetime(2019, 3, 1))
    return frames.slice_labels(readings, "observed_at", start, end).orderBy(
        "observed_at"
    )


def frame_random_column(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Simulate reproducible rolls of two dice, generating one row per taxi trip."""
    row_count = read_input(spark, data_dir, "taxi_trips").count()
    column_ranges = {"first_roll": DIE_ROLL_RANGE, "second_roll": DIE_ROLL_RANGE}
    return frames.random_frame(
        spark, row_count, "row_index", column_ranges, seed
    ).select(
        "row_index",
        "first_roll",
        (F.col("first_roll") + F.col("second_roll")).alias("roll_sum"),
    )


def frame_sort_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort trips by fare (descending), distance and ID, and add a zero-based row index."""
    measures = ["fare_amount", "trip_distance"]
    trips = read_input(spark, data_dir, "taxi_trips").select("trip_id", *measures)
    order = [
        F.desc_nulls_last("fare_amount"),
        F.asc_nulls_last("trip_distance"),
        "trip_id",
    ]
    indexed = with_position(
        frames.map_columns(trips, nan_to_null, measures), order, "row_index"
    )
    return indexed.select("row_index", *trips.columns)


def frame_position_slice(
    spark: SparkSession,
    data_dir: str,
    rows: slice | None = None,
    columns: slice = slice(1, 3),
) -> DataFrame:
    """Slice housing blocks by position (default: middle half of rows, second and third columns)."""
    blocks = read_input(spark, data_dir, "housing_blocks")
    if rows is None:
        row_count = blocks.count()
        rows = slice(row_count // 4, 3 * row_count // 4)
    return frames.slice_positions(blocks, "block_id", rows, columns)


def frame_running_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of fare, distance and fare per pickup zip, ordered by trip ID."""
    specs = {
        "running_fare": ("fare_amount", ()),
        "running_distance": ("trip_distance", ()),
        "running_zip_fare": ("fare_amount", ("pickup_zip",)),
    }
    trips = read_input(spark, data_dir, "taxi_trips").select(
        "trip_id", "pickup_zip", "fare_amount", "trip_distance"
    )
    sums = [
        RunningSum(name, finite(source), group_by)
        for name, (source, group_by) in specs.items()
    ]
    totals = with_running_sums(
        trips, ["trip_id"], [RunningSum("rows_so_far", F.lit(1)), *sums]
    )
    return totals.select(
        (F.col("rows_so_far") - 1).alias("row_index"),
        "trip_id",
        "pickup_zip",
        *(F.when(is_finite(specs[name][0]), F.col(name)).alias(name) for name in specs),
    )


def frame_group_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute green trip totals and amount shares by payment type and by payment and trip type."""
    return group_sums(
        read_input(spark, data_dir, "green_trips"),
        {
            "payment": ["payment_type"],
            "payment_and_trip": ["payment_type", "trip_type"],
        },
        ["passenger_count", "trip_distance", "total_amount"],
        share_of="total_amount",
    ).withColumnRenamed("share", "amount_share")


def frame_transposed_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per weather measure with its maximum overall and in each of three months."""
    subsets = {"max_all": F.lit(True)}
    for month in COMPARED_MONTHS.calendar_months():
        subsets[f"max_{month.start:%Y_%m}"] = month.holds("observed_at")
    readings = read_input(spark, data_dir, "weather_readings")
    maxima = column_maxima(readings, WEATHER_MEASURES, subsets)
    return frames.transpose(maxima, "subset", "measure").select("measure", *subsets)


def frame_aligned_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``quality`` label to each document, aligning on ``doc_id``."""
    documents = read_input(spark, data_dir, "documents").select(
        "doc_id", "lang", "n_chars"
    )
    labels = read_input(spark, data_dir, "labels")
    with frame_options(combine_frames=True):
        return frames.assign_aligned(documents, labels, ["doc_id"], ["quality"])


@contextmanager
def hourly_movements(trips: DataFrame) -> Iterator[DataFrame]:
    """Yield pickups plus drop-offs per zip and hour, cached until the context exits.

    The total is null if either count is missing. The caller must enable ``combine_frames``.
    """

    def count_hourly(event_type: str) -> DataFrame:
        events = trips.select(
            F.col(f"{event_type}_zip").alias("zip"),
            floor_time(f"tpep_{event_type}_datetime", 60).alias("hour_start"),
        )
        return (
            events.dropna()
            .groupBy(*events.columns)
            .agg(F.count("*").alias(f"{event_type}s"))
        )

    counts = frames.align(
        count_hourly("pickup"), count_hourly("dropoff"), ["zip", "hour_start"]
    )
    with cached(
        counts.withColumn("movements", F.col("pickups") + F.col("dropoffs"))
    ) as movements:
        yield movements


def frame_aligned_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hourly pickup and drop-off counts using a full outer join on zip and hour."""
    trips = read_input(spark, data_dir, "taxi_trips")
    with frame_options(combine_frames=True), hourly_movements(trips) as movements:
        return materialize(movements, "movements")


def frame_sql_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join green trips with a total above 20 to a broadcast payment type lookup using SQL."""
    return spark.sql(
        """
        SELECT /*+ BROADCAST(payments) */
               trips.total_amount, payments.payment_name, trips.lpep_pickup_datetime
        FROM {trips} AS trips JOIN {payments} AS payments USING (payment_type)
        WHERE trips.total_amount > 20 AND trips.total_amount < double('infinity')
        ORDER BY trips.total_amount, payments.payment_name, trips.lpep_pickup_datetime
        """,
        trips=read_input(spark, data_dir, "green_trips"),
        payments=create_local_df(
            spark, PAYMENT_TYPE_NAMES, "payment_type int, payment_name string"
        ),
    )
