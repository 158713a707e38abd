"""Trip-level jobs: feature lookup keys, sampling and primary key validation."""

from datetime import datetime
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.features.keys import find_key_violations
from millrace.features.store import FeatureStore
from millrace.functions.times import ceil_to_epoch_seconds, is_weekend, month_id
from millrace.functions.user import scalar_function
from millrace.jobs.inputs import read_input
from millrace.jobs.taxi.features import (
    CITY_TIMEZONE,
    DROPOFF_TIME,
    DROPOFF_WINDOW_MINUTES,
    MONTH,
    PICKUP_SLIDE_MINUTES,
    PICKUP_TIME,
)
from millrace.operators.sampling import sample_fraction
from millrace.sources.ranges import Period, within
from millrace.sources.tables import write_table
from millrace.workspace import materialize, create_scratch_folder

ROUNDED_PICKUP = "rounded_pickup_datetime"
ROUNDED_DROPOFF = "rounded_dropoff_datetime"
SAMPLED_MONTHS = Period(datetime(2016, 1, 1), datetime(2016, 3, 1))


def with_lookup_times(
    trips: DataFrame,
    lag_windows: int = 0,
    pickup_minutes: int = PICKUP_SLIDE_MINUTES,
    dropoff_minutes: int = DROPOFF_WINDOW_MINUTES,
) -> DataFrame:
    """Add feature lookup keys by rounding pickup and drop-off times up to the window end.

    The matching window includes the trip itself, and therefore its fare. Set ``lag_windows`` to
    1 or more to avoid label leakage.
    """
    if lag_windows < 0:
        raise ValueError(f"windows_back must not be negative, got {lag_windows}")
    return trips.withColumns(
        {
            name: ceil_to_epoch_seconds(time_column, minutes)
            - lag_windows * minutes * 60
            for name, time_column, minutes in (
                (ROUNDED_PICKUP, PICKUP_TIME, pickup_minutes),
                (ROUNDED_DROPOFF, DROPOFF_TIME, dropoff_minutes),
            )
        }
    )


def write_sample(
    trips: DataFrame, period: Period, fraction: float, seed: int, path: str
) -> DataFrame:
    """Write a reproducible random sample of the trips picked up in ``period`` to a table."""
    eligible_trips = within(trips, PICKUP_TIME, period).drop("received_at")
    return write_table(sample_fraction(eligible_trips, fraction, seed), path)


def create_trip_table_if_valid(
    store: FeatureStore, trips: DataFrame, name: str = "trips"
) -> DataFrame:
    """Create a trip feature table keyed by pickup zip and time, if the key is unique and non-null.

    Returns the key violations; ``trip_count`` is 1 when the rows are duplicates of the same trip.
    """
    keys = ["pickup_zip", PICKUP_TIME]
    distinct_trips = F.count_distinct("trip_id").alias("trip_count")
    violations = materialize(
        find_key_violations(trips, keys, distinct_trips), "violations"
    )
    if violations.isEmpty():
        store.create(name, keys, trips.withColumn(MONTH, month_id(PICKUP_TIME)), MONTH)
    return violations


def create_time_keys_view(
    trips: DataFrame,
    view: str,
    pickup_minutes: int = PICKUP_SLIDE_MINUTES,
    dropoff_minutes: int = DROPOFF_WINDOW_MINUTES,
    **extra_columns: Column,
) -> DataFrame:
    """Create and return a temporary view of each trip's lookup times, month and weekend flag.

    Keyword arguments add or replace columns, for example with a user-defined ``ScalarFunction``.
    """
    default_columns = {
        "pickup_yyyy_mm": month_id(PICKUP_TIME),
        "dropoff_is_weekend": is_weekend(DROPOFF_TIME, CITY_TIMEZONE),
    }
    keyed_trips = with_lookup_times(trips, 0, pickup_minutes, dropoff_minutes)
    column_names = dict.fromkeys(
        ["trip_id", ROUNDED_PICKUP, ROUNDED_DROPOFF, *default_columns, *extra_columns]
    )
    time_keys = keyed_trips.withColumns(default_columns | extra_columns).select(
        *column_names
    )
    time_keys.createOrReplaceTempView(view)
    return time_keys


def taxi_time_keys(
    spark: SparkSession,
    data_dir: str,
    pickup_minutes: int = PICKUP_SLIDE_MINUTES,
    dropoff_minutes: int = DROPOFF_WINDOW_MINUTES,
) -> DataFrame:
    """Return each trip's lookup times, month and weekend flag, and register a temporary view."""
    trips = read_input(spark, data_dir, "taxi_trips")
    return create_time_keys_view(
        trips, "trip_time_keys", pickup_minutes, dropoff_minutes
    )


def taxi_user_time_keys(
    spark: SparkSession, data_dir: str, zone: str = CITY_TIMEZONE
) -> DataFrame:
    """Add the local pickup hour to the time keys using a pandas UDF."""

    @scalar_function("int", batched=True)
    def local_hour(timestamps: pd.Series, zone_name: str) -> pd.Series:
        return (
            timestamps.dt.tz_localize("UTC").dt.tz_convert(ZoneInfo(zone_name)).dt.hour
        )

    trips = read_input(spark, data_dir, "taxi_trips")
    hour = local_hour(F.col(PICKUP_TIME), zone_name=zone)
    return create_time_keys_view(trips, "trip_user_time_keys", pickup_local_hour=hour)


def taxi_range_sample(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = SAMPLED_MONTHS.start,
    end: datetime | None = SAMPLED_MONTHS.end,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible sample of trips, by default 10% of January and February."""
    trips = read_input(spark, data_dir, "taxi_trips")
    folder = create_scratch_folder(spark, "sample")
    return write_sample(trips, Period(start, end), fraction, seed, folder.path)


def feature_table_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null or duplicate keys that prevent storing the trips as a feature table."""
    trips = read_input(spark, data_dir, "taxi_trips")
    return create_trip_table_if_valid(FeatureStore.temporary(spark), trips)
