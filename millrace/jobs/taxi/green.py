"""Green taxi trips: monthly loading, cleaning, profiling and zip code tagging."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import finite, nan_to_null
from millrace.jobs.inputs import read_input
from millrace.jobs.taxi import features
from millrace.operators.geometry import parse_polygons, tag_areas
from millrace.operators.statistics import estimate_profile
from millrace.sources.ranges import Period, load_periods
from millrace.sources.tables import Database, create_local_df

PICKUP_TIME = "lpep_pickup_datetime"
DROPOFF_TIME = "lpep_dropoff_datetime"
FIRST_MONTH = Period(datetime(2015, 1, 1), datetime(2015, 1, 31), includes_end=True)
ZIP_BOUNDARIES_FILE = "geo/zip_areas.csv"

# City bounding box in degrees, and the plausible trip distance range in miles.
CITY_LATITUDE_RANGE = (40.53, 40.88)
CITY_LONGITUDE_RANGE = (-74.09, -73.72)
SHORTEST_TRIP, TOO_LONG_TRIP = 0.25, 31


def _get_monthly_periods(first_period: Period, num_months: int) -> list[Period]:
    return [first_period.months_later(offset) for offset in range(num_months)]


def load_months(
    trips: DataFrame, first_period: Period = FIRST_MONTH, num_months: int = 12
) -> DataFrame:
    """Load trips for consecutive monthly periods, with the period index in ``sample_month``."""
    return load_periods(
        trips,
        PICKUP_TIME,
        _get_monthly_periods(first_period, num_months),
        "sample_month",
    )


def summarize_months(
    trips: DataFrame, first_period: Period = FIRST_MONTH, num_months: int = 12
) -> DataFrame:
    """Return one summary row per period loaded by ``load_months``, including empty periods."""
    periods_df = create_local_df(
        trips.sparkSession,
        [
            (i, month.start, month.end)
            for i, month in enumerate(_get_monthly_periods(first_period, num_months))
        ],
        "sample_month int, range_start timestamp_ntz, range_end timestamp_ntz",
    )
    monthly_stats = (
        load_months(trips, first_period, num_months)
        .groupBy("sample_month")
        .agg(
            F.count("*").alias("trips"),
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
            F.sum(finite("total_amount")).alias("total_amount"),
        )
    )
    return periods_df.join(monthly_stats, "sample_month", "left").fillna({"trips": 0})


def clean_trips(trips: DataFrame) -> DataFrame:
    """Select the regression columns for paid trips of plausible distance that start in the city."""
    return trips.where(
        F.col("pickup_latitude").between(*CITY_LATITUDE_RANGE)
        & F.col("pickup_longitude").between(*CITY_LONGITUDE_RANGE)
        & (F.col("trip_distance") >= SHORTEST_TRIP)
        & (F.col("trip_distance") < TOO_LONG_TRIP)
        & (F.col("passenger_count") > 0)
        & (nan_to_null("total_amount") > 0)
    ).select(
        "vendor_code", PICKUP_TIME, "passenger_count", "trip_distance", "total_amount"
    )


def with_zip_codes(trips: DataFrame, boundary_lines: DataFrame) -> DataFrame:
    """Map trip coordinates to zip codes and project to the schema the feature jobs expect."""
    coordinate_columns = {
        "pickup_zip": ("pickup_longitude", "pickup_latitude"),
        "dropoff_zip": ("dropoff_longitude", "dropoff_latitude"),
    }
    return tag_areas(trips, parse_polygons(boundary_lines), coordinate_columns).select(
        F.col(PICKUP_TIME).alias(features.PICKUP_TIME),
        F.col(DROPOFF_TIME).alias(features.DROPOFF_TIME),
        "trip_distance",
        "fare_amount",
        *coordinate_columns,
    )


def green_taxi_monthly_load(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FIRST_MONTH.start,
    end: datetime = FIRST_MONTH.end,
    months: int = 12,
) -> DataFrame:
    """Load the 2015 trips as twelve monthly periods and summarize each period."""
    first_period = Period(start, end, includes_end=True)
    return summarize_months(
        read_input(spark, data_dir, "green_trips"), first_period, months
    )


def green_taxi_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove anomalous trips and unneeded columns to prepare a regression dataset."""
    return clean_trips(read_input(spark, data_dir, "green_trips"))


def green_taxi_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns in one pass, with approximate distinct counts and medians."""
    return estimate_profile(read_input(spark, data_dir, "green_trips"))


def taxi_zip_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag green taxi trips with pickup and drop-off zip codes and save them as a named table."""
    boundary_lines = read_input(spark, data_dir, "upload_lines").where(
        F.col("file_path") == ZIP_BOUNDARIES_FILE
    )
    tagged_df = with_zip_codes(
        read_input(spark, data_dir, "green_trips"), boundary_lines
    )
    return Database.temporary(spark).replace("trips_with_zips", tagged_df)
