"""DuckDB reference queries for the weather jobs."""

from millrace.jobs.sql_parts import finite

WEATHER_RANGE_EXTRACT = """
SELECT * FROM weather_readings
WHERE observed_at BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-03-31'
"""

WEATHER_STREAM_UPSERT = f"""
SELECT * FROM (
    SELECT station_id, observed_at, strftime(observed_at, '%Y-%m') AS yyyy_mm, received_at,
           {finite("temperature")} AS temperature, {finite("wind_speed")} AS wind_speed,
           {finite("precip_depth")} AS precip_depth
    FROM weather_readings
) QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id, observed_at
    ORDER BY received_at DESC, temperature DESC NULLS LAST, wind_speed DESC NULLS LAST,
             precip_depth DESC NULLS LAST)
"""
