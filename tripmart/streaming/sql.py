"""DuckDB reference queries over the input tables, used by tests to verify the streaming jobs' final results."""

from tripmart.sources.sql import CSV_RECORDS
from tripmart.star.sql import (
    DURATION,
    FACT_COLUMNS,
    USER_TYPE,
    WEATHER,
    WEATHER_OR_DEFAULTS,
    first_row_per_key,
    weather_slot_columns,
)

_HAS_RIDE_ID = "ride_id IS NOT NULL"

FIRST_LANDED_FACT = f"SELECT {FACT_COLUMNS} FROM ({first_row_per_key(f'({CSV_RECORDS})', _HAS_RIDE_ID, prefer='landed_at')})"

_WITHIN_HORIZON = f"{_HAS_RIDE_ID} AND landed_at <= started_at + INTERVAL 60 DAY"

FIRST_ARRIVALS = f"""
SELECT ride_id, started_at, ended_at, start_station_id, end_station_id, member_casual, landed_at
FROM ({first_row_per_key(where=_WITHIN_HORIZON, key='ride_id, started_at', prefer='landed_at')})
"""

DAILY_MINUTES_BY_USER_TYPE = f"""
SELECT started_at::DATE AS trip_date, {USER_TYPE} AS user_type, count(*) AS trips,
       avg(try_cast({DURATION} AS INTEGER)) / 60 AS avg_minutes
FROM ({first_row_per_key(where=_HAS_RIDE_ID, prefer='landed_at DESC')}) WHERE started_at IS NOT NULL GROUP BY 1, 2
"""

WEATHER_PER_RIDE = f"""
WITH {WEATHER}
SELECT ride_id AS trip_id, response_id, {WEATHER_OR_DEFAULTS}
FROM (SELECT ride_id, {weather_slot_columns('started_at', 'start_lat', 'start_lng')}
      FROM ({first_row_per_key(where=_HAS_RIDE_ID, prefer='landed_at')}))
LEFT JOIN slots USING (hour_start, cell_lat, cell_lng)
"""

HOURLY_DEPARTURES = f"""
SELECT coalesce(start_station_id, 'Unknown') AS station_id, date_trunc('hour', started_at) AS hour_start,
       count(DISTINCT ride_id) AS departures
FROM trip_records WHERE {_HAS_RIDE_ID} AND started_at IS NOT NULL GROUP BY 1, 2
"""

STATION_STATUS = f"""
WITH moves AS (
    SELECT ride_id, 'departure' AS kind, start_station_id AS station_id, started_at AS moment
    FROM trip_records WHERE started_at <= landed_at
    UNION SELECT ride_id, 'arrival', end_station_id, ended_at FROM trip_records WHERE ended_at <= landed_at)
SELECT station_id, count(*) FILTER (kind = 'departure') AS departures, count(*) FILTER (kind = 'arrival') AS arrivals,
       arrivals - departures AS net_flow, max(moment) AS last_event_at,
       first(kind ORDER BY moment DESC, kind) AS last_event_kind,
       first(ride_id ORDER BY moment DESC, kind, ride_id) AS last_ride_id
FROM moves WHERE {_HAS_RIDE_ID} AND station_id IS NOT NULL GROUP BY 1
"""

DEPARTURE_BURSTS = f"""
WITH starts AS (
    SELECT start_station_id AS station_id, started_at, count(DISTINCT ride_id) AS leaving FROM trip_records
    WHERE {_HAS_RIDE_ID} AND start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2),
marked AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY station_id ORDER BY started_at) + INTERVAL 10 MINUTE
              AS begins
    FROM starts)
SELECT station_id, min(started_at) AS first_start, max(started_at) AS last_start, sum(leaving)::BIGINT AS departures
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY station_id ORDER BY started_at) AS burst FROM marked)
GROUP BY station_id, burst HAVING departures >= 3
"""
