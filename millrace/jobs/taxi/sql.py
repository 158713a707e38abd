"""DuckDB reference queries for the taxi jobs."""

from millrace.jobs.sql_parts import DECIMAL_PATTERN, finite

_JANUARY = "t >= '2016-01-01' AND t < '2016-01-31'"
_FEBRUARY = "t >= '2016-02-01' AND t < '2016-02-29'"
_BOTH_MONTHS = f"({_JANUARY}) OR ({_FEBRUARY})"


def _floor_time_sql(time_expr: str, minutes: int) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {time_expr})"


def _epoch_seconds_sql(time_expr: str) -> str:
    return f"(epoch_us({time_expr}) // 1000000)"


def _ceil_to_epoch_seconds_sql(time_expr: str, minutes: int) -> str:
    start = _floor_time_sql(f"{time_expr} - INTERVAL 1 MICROSECOND", minutes)
    return _epoch_seconds_sql(f"{start} + INTERVAL {minutes} MINUTE")


def _local_time_sql(time_expr: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {time_expr}))"


def _is_weekend_sql(time_expr: str) -> str:
    return f"(isodow({_local_time_sql(time_expr)}) >= 6)::INTEGER"


def _pickup_features_sql(predicate: str = "true") -> str:
    return f"""
    SELECT pickup_zip AS zip, {_epoch_seconds_sql("window_end")} AS ts,
           strftime(window_end, '%Y-%m') AS yyyy_mm,
           avg({finite("fare_amount")})::FLOAT AS mean_fare_window_1h_pickup_zip,
           count(*)::INTEGER AS count_trips_window_1h_pickup_zip
    FROM (SELECT *, tpep_pickup_datetime AS t,
                 {_floor_time_sql("t", 15)} + to_minutes(unnest([15, 30, 45, 60])) AS window_end
          FROM taxi_trips)
    WHERE pickup_zip IS NOT NULL AND t IS NOT NULL AND ({predicate})
    GROUP BY pickup_zip, window_end
    """


def _dropoff_features_sql(predicate: str = "true") -> str:
    return f"""
    SELECT dropoff_zip AS zip, {_epoch_seconds_sql("window_end")} AS ts,
           strftime(window_end, '%Y-%m') AS yyyy_mm,
           count(*)::INTEGER AS count_trips_window_30m_dropoff_zip,
           {_is_weekend_sql("window_end")} AS dropoff_is_weekend
    FROM (SELECT *, tpep_dropoff_datetime AS t, {_floor_time_sql("t", 30)} + INTERVAL 30 MINUTE AS window_end
          FROM taxi_trips)
    WHERE dropoff_zip IS NOT NULL AND t IS NOT NULL AND ({predicate})
    GROUP BY dropoff_zip, window_end
    """


def _training_set_sql(predicate: str, lag_windows: int) -> str:
    return f"""
    SELECT trip_id, trip_distance, fare_amount, pickup_zip, dropoff_zip,
           mean_fare_window_1h_pickup_zip, count_trips_window_1h_pickup_zip,
           count_trips_window_30m_dropoff_zip, dropoff_is_weekend
    FROM taxi_trips
    LEFT JOIN ({_pickup_features_sql(predicate)}) AS p ON p.zip = pickup_zip
         AND p.ts = {_ceil_to_epoch_seconds_sql("tpep_pickup_datetime", 15)} - {900 * lag_windows}
    LEFT JOIN ({_dropoff_features_sql(predicate)}) AS d ON d.zip = dropoff_zip
         AND d.ts = {_ceil_to_epoch_seconds_sql("tpep_dropoff_datetime", 30)} - {1800 * lag_windows}
    """


TAXI_PICKUP_FEATURES = _pickup_features_sql()
TAXI_PICKUP_FEATURES_CREATE = _pickup_features_sql(_JANUARY)
TAXI_PICKUP_FEATURES_STREAM = _pickup_features_sql()
TAXI_PICKUP_FEATURES_BACKFILL = _pickup_features_sql(
    "t >= '2016-01-01' AND t < '2016-04-01'"
)
TAXI_FEATURES_OVERWRITE = _pickup_features_sql(_FEBRUARY)
TAXI_DROPOFF_FEATURES = _dropoff_features_sql()
TAXI_DROPOFF_FEATURES_CREATE = _dropoff_features_sql(_JANUARY)
TAXI_DROPOFF_FEATURES_STREAM = _dropoff_features_sql()
TAXI_FEATURES_STREAM_CUTOFF = _dropoff_features_sql(
    "received_at <= window_end + INTERVAL 1 HOUR"
)
TAXI_TRAINING_SET = _training_set_sql(_BOTH_MONTHS, 0)
TAXI_TRAINING_SET_LAGGED = _training_set_sql("true", 1)

TAXI_FEATURES_MONTHLY_MERGE = f"""
SELECT 'pickup' AS feature_table, zip, ts, yyyy_mm, count_trips_window_1h_pickup_zip AS trip_count,
       mean_fare_window_1h_pickup_zip AS mean_fare, NULL::INTEGER AS is_weekend
FROM ({_pickup_features_sql(_BOTH_MONTHS)})
UNION ALL
SELECT 'dropoff', zip, ts, yyyy_mm, count_trips_window_30m_dropoff_zip, NULL, dropoff_is_weekend
FROM ({_dropoff_features_sql(_BOTH_MONTHS)})
"""

TAXI_FEATURES_BATCH_THEN_STREAM = f"""
SELECT whole.*, coalesce(early.count_trips_window_1h_pickup_zip, 0) AS batch_count
FROM ({_pickup_features_sql()}) whole
LEFT JOIN ({_pickup_features_sql("received_at < '2016-02-01'")}) early USING (zip, ts)
"""

TAXI_WEEKEND_RIDES = f"""
SELECT dropoff_is_weekend, sum(count_trips_window_30m_dropoff_zip)::BIGINT AS num_rides
FROM ({_dropoff_features_sql(_BOTH_MONTHS)}) GROUP BY ALL
"""

TAXI_FEATURES_LATE_UPSERT = f"""
SELECT * FROM (
    SELECT *, 1 AS revision FROM ({_dropoff_features_sql("received_at < '2016-02-01'")})
    UNION ALL
    SELECT *, 2 FROM ({_dropoff_features_sql("t >= '2016-01-25' AND t < '2016-02-08'")})
) QUALIFY revision = max(revision) OVER (PARTITION BY zip, ts)
"""

TAXI_FEATURE_LOOKUP_STREAM = f"""
SELECT trip_id, pickup_zip, rounded_pickup_datetime,
       mean_fare_window_1h_pickup_zip, count_trips_window_1h_pickup_zip
FROM (SELECT *, {_ceil_to_epoch_seconds_sql("tpep_pickup_datetime", 15)} AS rounded_pickup_datetime FROM taxi_trips)
LEFT JOIN ({_pickup_features_sql(_BOTH_MONTHS)}) ON zip = pickup_zip AND ts = rounded_pickup_datetime
"""

_TIME_KEYS = f"""
trip_id, {_ceil_to_epoch_seconds_sql("tpep_pickup_datetime", 15)} AS rounded_pickup_datetime,
{_ceil_to_epoch_seconds_sql("tpep_dropoff_datetime", 30)} AS rounded_dropoff_datetime,
strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_yyyy_mm,
{_is_weekend_sql("tpep_dropoff_datetime")} AS dropoff_is_weekend
"""

TAXI_TIME_KEYS = f"SELECT {_TIME_KEYS} FROM taxi_trips"

TAXI_USER_TIME_KEYS = f"""
SELECT {_TIME_KEYS}, hour({_local_time_sql("tpep_pickup_datetime")})::INTEGER AS pickup_local_hour
FROM taxi_trips
"""

FEATURE_TABLE_KEY_CHECK = """
SELECT pickup_zip, tpep_pickup_datetime,
       CASE WHEN pickup_zip IS NULL OR tpep_pickup_datetime IS NULL THEN 'null_key'
            ELSE 'repeated_key' END AS problem,
       count(*) AS row_count, count(DISTINCT trip_id) AS trip_count
FROM taxi_trips GROUP BY pickup_zip, tpep_pickup_datetime
HAVING pickup_zip IS NULL OR tpep_pickup_datetime IS NULL OR count(*) > 1
"""

GREEN_TAXI_CLEAN = """
SELECT vendor_code, lpep_pickup_datetime, passenger_count, trip_distance, total_amount
FROM green_trips
WHERE pickup_latitude BETWEEN 40.53::DOUBLE AND 40.88::DOUBLE
  AND pickup_longitude BETWEEN -74.09::DOUBLE AND -73.72::DOUBLE
  AND trip_distance >= 0.25 AND trip_distance < 31
  AND passenger_count > 0 AND total_amount > 0 AND NOT isnan(total_amount)
"""

GREEN_TAXI_MONTHLY_LOAD = f"""
SELECT k::INTEGER AS sample_month, range_start, range_end, count(lpep_pickup_datetime) AS trips,
       min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup,
       sum({finite("total_amount")}) AS total_amount
FROM (SELECT k, TIMESTAMP '2015-01-01' + to_months(k::INTEGER) AS range_start,
             TIMESTAMP '2015-01-31' + to_months(k::INTEGER) AS range_end
      FROM range(12) AS months(k))
LEFT JOIN green_trips ON lpep_pickup_datetime BETWEEN range_start AND range_end
GROUP BY k, range_start, range_end
"""

TAXI_ZIP_TAGGING = f"""
WITH rings AS (
    SELECT line_no, try_cast(split_part(line_text, ';', 1) AS BIGINT) AS zip,
           [try_cast(string_split(pair, ' ') AS DOUBLE[])
            FOR pair IN string_split(split_part(line_text, ';', 2), ',')] AS ring
    FROM upload_lines
    WHERE file_path = 'geo/zip_areas.csv' AND regexp_full_match(
        line_text, '[+-]?[0-9]+;{DECIMAL_PATTERN} {DECIMAL_PATTERN}(,{DECIMAL_PATTERN} {DECIMAL_PATTERN}){{3,}}')
), edges AS (
    SELECT line_no, zip, ring[i][1] AS x0, ring[i][2] AS y0,
           ring[i + 1][1] AS x1, ring[i + 1][2] AS y1
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM rings) WHERE ring[1] = ring[-1]
), points AS (
    SELECT pickup_longitude AS x, pickup_latitude AS y FROM green_trips
    UNION SELECT dropoff_longitude, dropoff_latitude FROM green_trips
), inside AS (
    SELECT x, y, zip FROM points JOIN edges ON y >= least(y0, y1) AND y < greatest(y0, y1)
    WHERE isfinite(x) AND x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
    GROUP BY x, y, line_no, zip HAVING count(*) % 2 = 1
), tags AS (SELECT x, y, min(zip) AS zip FROM inside GROUP BY x, y)
SELECT lpep_pickup_datetime AS tpep_pickup_datetime, lpep_dropoff_datetime AS tpep_dropoff_datetime,
       trip_distance, fare_amount, p.zip AS pickup_zip, d.zip AS dropoff_zip
FROM green_trips
LEFT JOIN tags AS p ON p.x = pickup_longitude AND p.y = pickup_latitude
LEFT JOIN tags AS d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
"""
