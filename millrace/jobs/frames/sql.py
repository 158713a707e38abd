"""DuckDB reference queries for the frame jobs."""

from millrace.jobs.inputs import HOUSING_FEATURES
from millrace.jobs.sql_parts import finite, column_names_sql, unpivot_sql

_ROW_COLUMNS = HOUSING_FEATURES[:6]
_MEASURES = (
    "wind_angle wind_speed temperature sea_lvl_pressure precip_depth snow_depth".split()
)
_MONTH = "strftime(observed_at, '%Y-%m') AS ym"

FRAME_ROW_FUNCTIONS = f"""
SELECT block_id, column_name, x * x AS squared, x + x AS doubled,
       CASE WHEN x IS NOT NULL THEN sum(x) OVER (
           PARTITION BY block_id ORDER BY list_position({_ROW_COLUMNS}, column_name)
       ) END AS running_across
FROM ({unpivot_sql("housing_blocks", _ROW_COLUMNS, finite("{}"), "block_id")})
"""

FRAME_SERIES_FUNCTION = f"""
SELECT block_id, {", ".join(f"{finite(name)} * {name} AS {name}" for name in _ROW_COLUMNS)}
FROM housing_blocks
"""

FRAME_BETWEEN_TIMES = """
SELECT station_id, observed_at, temperature, wind_speed FROM weather_readings
WHERE observed_at::TIME BETWEEN TIME '00:15:00' AND TIME '00:16:00'
"""
FRAME_BETWEEN_TIMES_BATCHED = FRAME_BETWEEN_TIMES

FRAME_LABEL_SLICE = """
SELECT station_id, observed_at, temperature, wind_speed FROM weather_readings
WHERE observed_at BETWEEN TIMESTAMP '2019-02-01' AND TIMESTAMP '2019-03-01' ORDER BY observed_at
"""

FRAME_SORT_AND_INDEX = """
SELECT row_number() OVER (
           ORDER BY fare_amount DESC NULLS LAST, trip_distance NULLS LAST, trip_id
       ) - 1 AS row_index, *
FROM (SELECT trip_id, nullif(fare_amount, 'NaN'::DOUBLE) AS fare_amount,
             nullif(trip_distance, 'NaN'::DOUBLE) AS trip_distance
      FROM taxi_trips)
ORDER BY row_index
"""

FRAME_POSITION_SLICE = """
SELECT block_id, row_number() OVER (ORDER BY block_id) - 1 AS row_position, house_age, ave_rooms
FROM housing_blocks
QUALIFY row_position >= count(*) OVER () // 4 AND row_position < 3 * count(*) OVER () // 4
"""

FRAME_RUNNING_SUMS = f"""
SELECT row_index, trip_id, pickup_zip,
       CASE WHEN fare IS NOT NULL THEN sum(fare) OVER (ORDER BY row_index) END AS running_fare,
       CASE WHEN distance IS NOT NULL THEN sum(distance) OVER (ORDER BY row_index) END
       AS running_distance,
       CASE WHEN fare IS NOT NULL THEN sum(fare) OVER (PARTITION BY pickup_zip ORDER BY row_index)
       END AS running_zip_fare
FROM (SELECT row_number() OVER (ORDER BY trip_id) - 1 AS row_index, trip_id, pickup_zip,
             {finite("fare_amount")} AS fare, {finite("trip_distance")} AS distance
      FROM taxi_trips)
"""

FRAME_GROUP_SUMS = f"""
SELECT *, total_amount / nullif(sum(total_amount) OVER (PARTITION BY grouped_by), 0) AS amount_share
FROM (
    SELECT CASE grouping(trip_type) WHEN 1 THEN 'payment' ELSE 'payment_and_trip' END AS grouped_by,
           payment_type, trip_type, coalesce(sum(passenger_count), 0)::BIGINT AS passenger_count,
           coalesce(sum({finite("trip_distance")}), 0) AS trip_distance,
           coalesce(sum({finite("total_amount")}), 0) AS total_amount
    FROM green_trips WHERE payment_type IS NOT NULL
    GROUP BY GROUPING SETS ((payment_type), (payment_type, trip_type))
    HAVING grouping(trip_type) = 1 OR trip_type IS NOT NULL
)
"""

FRAME_TRANSPOSED_MAXIMA = f"""
SELECT column_name AS measure, max(x) AS max_all, max(x) FILTER (ym = '2019-01') AS max_2019_01,
       max(x) FILTER (ym = '2019-02') AS max_2019_02, max(x) FILTER (ym = '2019-03') AS max_2019_03
FROM {column_names_sql(_MEASURES)}
LEFT JOIN ({unpivot_sql("weather_readings", _MEASURES, finite("{}"), _MONTH)}) USING (column_name)
GROUP BY column_name
"""

FRAME_ALIGNED_ASSIGN = """
SELECT doc_id, lang, n_chars, quality FROM documents LEFT JOIN labels USING (doc_id)
"""

FRAME_ALIGNED_ADD = """
SELECT zip, hour_start, pickups, dropoffs, pickups + dropoffs AS movements
FROM (SELECT pickup_zip AS zip, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
             count(*) AS pickups
      FROM taxi_trips GROUP BY ALL)
FULL JOIN (SELECT dropoff_zip AS zip, date_trunc('hour', tpep_dropoff_datetime) AS hour_start,
                  count(*) AS dropoffs
           FROM taxi_trips GROUP BY ALL) USING (zip, hour_start)
WHERE zip IS NOT NULL AND hour_start IS NOT NULL
"""

FRAME_SQL_JOIN = """
SELECT total_amount, payment_name, lpep_pickup_datetime
FROM green_trips
JOIN (VALUES (1, 'card'), (2, 'cash'), (3, 'no charge'), (4, 'dispute'))
     AS payments(payment_type, payment_name) USING (payment_type)
WHERE isfinite(total_amount) AND total_amount > 20
ORDER BY total_amount, payment_name
"""
