"""DuckDB reference queries over the input tables. Tests compare their results with the batch jobs' output."""

from tripmart.sources.sql import CSV_RECORDS
from tripmart.star.sql import (
    DURATION,
    FACT_COLUMNS,
    RIDES,
    START_STATIONS,
    TRIPS,
    VALID_START,
    first_row_per_key,
    month_of,
)

FACT_FROM_CSV = f"SELECT {FACT_COLUMNS} FROM ({first_row_per_key(f'({CSV_RECORDS})', 'ride_id IS NOT NULL')})"

LOAD_COUNTS = f"""
WITH {TRIPS}, {START_STATIONS},
offered AS (
    SELECT 'stations_dim' AS table_name, station_id AS id, greatest(length(station_id), length(station_name)) AS longest
    FROM start_stations
    UNION ALL SELECT unnest(['users_dim', 'bikes_dim']), ride_id, length(ride_id) FROM trips
    UNION ALL SELECT DISTINCT 'time_dim', started_at::VARCHAR, 0 FROM trips
    UNION ALL SELECT DISTINCT 'weather_dim', started_at::VARCHAR, 0 FROM trips WHERE started_at IS NOT NULL
    UNION ALL SELECT 'trips_fact', ride_id, greatest(length(ride_id), length(start_station_id), length(end_station_id))
    FROM trips WHERE ride_id IS NOT NULL),
tables AS (
    SELECT unnest(['stations_dim', 'users_dim', 'time_dim', 'bikes_dim', 'weather_dim', 'trips_fact']) AS table_name)
SELECT table_name, count(refused) AS rows_offered, count(*) FILTER (refused) AS rows_rejected,
       count(DISTINCT id) FILTER (NOT refused) AS rows_loaded, 0::BIGINT AS rows_added_again
FROM tables LEFT JOIN (SELECT *, id IS NULL OR longest > 255 AS refused FROM offered) USING (table_name) GROUP BY 1
"""

CONSTRAINT_VIOLATIONS = f"""
WITH {TRIPS}
SELECT * FROM (
    SELECT ride_id AS trip_id, unnest([
        if(ride_id IS NULL, 'null_key', NULL),
        if(length(ride_id) > 255, 'long_ride_id', NULL),
        if(length(start_station_id) > 255 OR length(end_station_id) > 255, 'long_station_id', NULL),
        if(length(start_station_name) > 255 OR length(end_station_name) > 255, 'long_station_name', NULL),
        if({DURATION} NOT BETWEEN -2147483648 AND 2147483647, 'duration_overflow', NULL)]) AS reason, source_file
    FROM trips)
WHERE reason IS NOT NULL
"""

FACT_AFTER_MONTHLY_RUNS = f"""
WITH scheduled AS (
    SELECT *, date_trunc('month', landed_at - INTERVAL 12 HOUR - INTERVAL 1 MICROSECOND)::TIMESTAMP
              + INTERVAL 1 MONTH + INTERVAL 12 HOUR AS loaded_at
    FROM trip_records)
SELECT {FACT_COLUMNS}, loaded_at FROM ({first_row_per_key('scheduled', 'ride_id IS NOT NULL', prefer='loaded_at')})
"""

PENDING_RIDES = f"""
WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM job_bookmarks b
        WHERE b.source_file = r.source_file AND b.committed_at IS NOT NULL AND b.landed_at >= r.landed_at) AS done
    FROM trip_records r WHERE ride_id IS NOT NULL)
SELECT {FACT_COLUMNS}, source_file
FROM ({first_row_per_key('marked', 'ride_id NOT IN (SELECT ride_id FROM marked WHERE done)')})
"""

MERGED_STATIONS = f"""
WITH stored AS (
    SELECT * FROM warehouse_stations QUALIFY row_number() OVER (PARTITION BY station_id
        ORDER BY loaded_at DESC, station_name NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) = 1),
incoming AS (
    SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS latitude,
           start_lng AS longitude
    FROM trip_records
    WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL AND start_station_name IS NOT NULL AND {VALID_START}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY started_at DESC, station_name, latitude, longitude) = 1)
SELECT station_id, coalesce(i.station_name, s.station_name) AS station_name,
       coalesce(i.latitude, s.latitude) AS latitude, coalesce(i.longitude, s.longitude) AS longitude,
       CASE WHEN s.loaded_at IS NULL THEN 'inserted' WHEN i.station_name IS NULL THEN 'kept'
            WHEN i.station_name = s.station_name AND i.latitude = s.latitude AND i.longitude = s.longitude
            THEN 'unchanged' ELSE 'updated' END AS action
FROM stored s FULL JOIN incoming i USING (station_id)
"""

CORRECTED_FACT = f"""
SELECT {FACT_COLUMNS}, first_landed_at, landed_at AS last_landed_at
FROM ({first_row_per_key(prefer='landed_at DESC')})
JOIN (SELECT ride_id, min(landed_at) AS first_landed_at FROM trip_records GROUP BY 1) USING (ride_id)
"""

BACKFILLED_FACT = f"""
WITH taken AS (
    SELECT *, {month_of('started_at')} AS start_month FROM trip_records
    WHERE landed_at < TIMESTAMP '2024-03-02' OR start_month = '2024-01')
SELECT {FACT_COLUMNS}, start_month FROM ({first_row_per_key('taken', 'ride_id IS NOT NULL', 'start_month, ride_id')})
"""

STORED_MONTHS = f"""
WITH {RIDES}
SELECT {month_of('started_at')} AS start_month, count(*) AS trips, count(DISTINCT started_at) AS start_times,
       min(started_at) AS first_start, max(started_at) AS last_start,
       count(*) FILTER (isodow(started_at) >= 6) AS weekend_trips
FROM rides GROUP BY 1
"""

_IN_JANUARY = f"{month_of('started_at')} = '2024-01'"

FACT_HEALTH_PER_STEP = f"""
WITH fit AS (
    SELECT *, 1 + (landed_at > '2024-02-01 12:00')::INTEGER + (landed_at > '2024-03-01 12:00')::INTEGER
                + (landed_at > '2024-04-01 12:00')::INTEGER AS run
    FROM trip_records
    WHERE ride_id IS NOT NULL AND greatest(length(ride_id), length(start_station_id), length(end_station_id),
                                           length(start_station_name), length(end_station_name)) <= 255),
loaded AS ({first_row_per_key('fit', 'run <= 3', prefer='run')}),
others AS (SELECT * FROM loaded WHERE NOT {_IN_JANUARY}),
rebuilt AS ({first_row_per_key('fit', f'{_IN_JANUARY} AND ride_id NOT IN (SELECT ride_id FROM others)')}),
steps AS (
    SELECT unnest(range(run, 4)) AS step, * FROM loaded
    UNION ALL SELECT 4, * FROM others
    UNION ALL SELECT 4, * FROM rebuilt
    UNION ALL SELECT unnest([5, 6]), * FROM ({first_row_per_key('fit', prefer='landed_at DESC')}))
SELECT step::INTEGER AS step, {month_of('started_at')} AS start_month, count(*) AS trips,
       coalesce(sum(try_cast({DURATION} AS INTEGER)), 0)::BIGINT AS total_seconds, 0::BIGINT AS orphan_trips
FROM steps GROUP BY ALL
"""
