"""DuckDB reference queries over the input tables, used in tests to verify the exact reports."""

from tripmart.star.sql import (
    DURATION,
    MEASURED_KM,
    RIDES,
    USER_TYPE,
    VALID_END,
    VALID_START,
    WEATHER,
    distance_km,
    month_of,
    weather_slot_columns,
    start_time_slots,
    epoch_seconds,
)

_SUBSCRIBER_TRIPS = "count(*) FILTER (member_casual = 'member') AS subscriber_trips"
_HAS_DEPARTURE = "start_station_id IS NOT NULL AND started_at IS NOT NULL"

BUSIEST_START_STATIONS = f"""
WITH {RIDES}
SELECT *, (row_number() OVER (ORDER BY trips DESC, start_station_id))::INTEGER AS position
FROM (SELECT coalesce(start_station_id, 'Unknown') AS start_station_id, count(*) AS trips FROM rides GROUP BY 1)
ORDER BY 3 LIMIT 10
"""

MINUTES_BY_USER_TYPE = f"""
WITH {RIDES}
SELECT {USER_TYPE} AS user_type, count(*) AS trips, avg(try_cast({DURATION} AS INTEGER)) / 60 AS avg_minutes
FROM rides GROUP BY 1
"""

TRIPS_PER_PERIOD = f"""
WITH {RIDES}
SELECT grain, date_trunc(grain, started_at)::TIMESTAMP AS period_start, count(*) AS trips,
       count(*) FILTER (isodow(started_at) >= 6) AS weekend_trips, {_SUBSCRIBER_TRIPS}
FROM (SELECT *, unnest(['hour', 'day', 'month', 'year']) AS grain FROM rides)
WHERE started_at IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_PROFILE = f"""
WITH {RIDES},
week AS (
    SELECT if(n < 168, 'Subscriber', 'Customer') AS user_type, (n % 168 // 24 + 1)::INTEGER AS day_of_week,
           (n % 24)::INTEGER AS hour
    FROM range(336) slots(n))
SELECT user_type, day_of_week, hour, day_of_week >= 6 AS is_weekend, count(ride_id) AS trips,
       coalesce(count(ride_id) / nullif(sum(count(ride_id)) OVER (PARTITION BY user_type), 0), 0) AS share
FROM week LEFT JOIN rides ON user_type = {USER_TYPE} AND day_of_week = isodow(started_at) AND hour = hour(started_at)
GROUP BY 1, 2, 3
"""

DAILY_TREND = f"""
WITH {RIDES},
daily AS (
    SELECT {USER_TYPE} AS user_type, started_at::DATE AS trip_date, count(*) AS trips
    FROM rides WHERE started_at IS NOT NULL GROUP BY 1, 2)
SELECT user_type, d.trip_date, d.trips, sum(e.trips) FILTER (d.trip_date - e.trip_date < 7) / 7 AS avg_7_days,
       d.trips / sum(e.trips) FILTER (d.trip_date - e.trip_date = 7) - 1 AS week_change,
       (sum(e.trips) FILTER (e.trip_date >= date_trunc('month', d.trip_date)))::BIGINT AS month_to_date
FROM daily d JOIN daily e USING (user_type) WHERE e.trip_date <= d.trip_date GROUP BY 1, 2, 3
"""

CUBE_WITH_SUBTOTALS = f"""
WITH {RIDES}
SELECT grouping(m, u, b)::INTEGER AS level, coalesce(m, 'ALL') AS start_month, coalesce(u, 'ALL') AS user_type,
       coalesce(b, 'ALL') AS rideable_type, count(*) AS trips,
       count(*) FILTER (lasted BETWEEN 0 AND 86400) AS timed_trips,
       coalesce(sum(lasted) FILTER (lasted BETWEEN 0 AND 86400), 0)::BIGINT AS ride_seconds
FROM (SELECT {month_of('started_at')} AS m, {USER_TYPE} AS u, coalesce(rideable_type, 'Unknown') AS b,
             {DURATION} AS lasted FROM rides)
GROUP BY CUBE (m, u, b) HAVING count(*) > 0
"""

FLEET_USAGE = f"""
WITH {RIDES},
spans AS (
    SELECT {epoch_seconds('started_at')} AS began, {epoch_seconds('ended_at')} AS ended
    FROM rides WHERE {DURATION} BETWEEN 1 AND 86400),
pieces AS (
    SELECT h, greatest(began, h) AS began, least(ended, h + 3600) AS ended
    FROM (SELECT *, unnest(range(floor(began / 3600)::BIGINT * 3600, ended, 3600)) AS h FROM spans)),
loads AS (
    SELECT h, count(*) AS under_way FROM (SELECT DISTINCT h, began AS moment FROM pieces) JOIN pieces USING (h)
    WHERE began <= moment AND moment < ended GROUP BY h, moment)
SELECT make_timestamp(h * 1000000) AS hour_start, count(*) AS active_rides, sum(ended - began)::BIGINT AS ride_seconds,
       (SELECT max(under_way) FROM loads WHERE loads.h = pieces.h) AS peak_rides
FROM pieces GROUP BY h
"""

STRATIFIED_SAMPLE = f"""
WITH {RIDES}
SELECT ride_id AS trip_id, {month_of('started_at')} AS start_month, {USER_TYPE} AS user_type,
       (row_number() OVER (PARTITION BY start_month, user_type ORDER BY sha256(ride_id)))::INTEGER AS draw,
       started_at, ended_at, start_station_id, end_station_id
FROM rides QUALIFY draw <= 5
"""

MONTHLY_PERCENTILES = f"""
WITH {RIDES}
SELECT start_month, user_type, trips,
       {', '.join(f'durations[(trips * {p} + 99) // 100] AS p{p}_seconds' for p in (25, 50, 90, 99))}
FROM (SELECT {month_of('started_at')} AS start_month, {USER_TYPE} AS user_type, count(*) AS trips,
             list_sort(list({DURATION})) AS durations
      FROM rides WHERE {DURATION} >= 0 GROUP BY 1, 2)
"""

DISTANCE_BANDS = f"""
WITH {RIDES}
SELECT coalesce(rideable_type, 'Unknown') AS rideable_type,
       if(km IS NULL, -1, least(floor(km), 10))::INTEGER AS band_km,
       count(*) AS trips, avg(lasted) / 60 AS avg_minutes, sum(km) AS total_km,
       sum(km) / (sum(lasted) / 3600) AS speed_kmh
FROM (SELECT *, {DURATION} AS lasted, {MEASURED_KM} AS km FROM rides) WHERE lasted BETWEEN 60 AND 86400 GROUP BY 1, 2
"""

MONTHLY_RANKING = f"""
WITH {RIDES},
ranked AS (
    SELECT date_trunc('month', started_at) AS m, start_station_id AS station_id, count(*) AS trips,
           count(*) / sum(count(*)) OVER (PARTITION BY m) AS share,
           (rank() OVER (PARTITION BY m ORDER BY count(*) DESC))::INTEGER AS station_rank
    FROM rides WHERE {_HAS_DEPARTURE} GROUP BY 1, 2)
SELECT strftime(r.m, '%Y-%m') AS start_month, r.station_id, r.trips, r.share, r.station_rank,
       earlier.station_rank - r.station_rank AS rank_gain
FROM ranked r LEFT JOIN ranked earlier ON earlier.station_id = r.station_id AND earlier.m = r.m - INTERVAL 1 MONTH
"""

REBALANCING_NEED = f"""
WITH {RIDES},
moves AS (
    SELECT start_station_id AS station_id, started_at AS moment, -1 AS step FROM rides
    UNION ALL SELECT end_station_id, ended_at, 1 FROM rides)
SELECT station_id, moment::DATE AS flow_date, count(*) FILTER (step < 0) AS departures,
       count(*) FILTER (step > 0) AS arrivals, sum(step)::BIGINT AS net_flow,
       greatest(0, -min(balance))::BIGINT AS bikes_needed, greatest(0, max(balance))::BIGINT AS docks_needed
FROM (SELECT *, sum(step) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance FROM moves)
WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2
"""

IDLE_GAPS = f"""
WITH {RIDES}
SELECT *, (epoch_us(idle_until) - epoch_us(idle_from)) // 1000000 AS idle_seconds
FROM (SELECT start_station_id AS station_id,
             lag(started_at) OVER (PARTITION BY start_station_id ORDER BY started_at) AS idle_from,
             started_at AS idle_until
      FROM rides WHERE start_station_id IS NOT NULL AND year(started_at) >= 2000)
WHERE idle_seconds >= 48 * 3600
"""

DEMAND_ANOMALIES = f"""
WITH {RIDES},
daily AS (
    SELECT start_station_id AS station_id, started_at::DATE AS trip_date, count(*) AS trips
    FROM rides WHERE {_HAS_DEPARTURE} GROUP BY 1, 2),
compared AS (
    SELECT station_id, d.trip_date, d.trips, sum(e.trips) AS total, 28 * d.trips - sum(e.trips) AS excess,
           28 * sum(e.trips * e.trips) - sum(e.trips) * sum(e.trips) AS spread
    FROM daily d JOIN daily e USING (station_id) WHERE d.trip_date - e.trip_date BETWEEN 1 AND 28
    GROUP BY 1, 2, 3 HAVING count(*) >= 14)
SELECT station_id, trip_date, trips, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_sd,
       excess / sqrt(spread) AS z_score
FROM compared WHERE spread > 0 AND excess * excess > 9 * spread
"""

ORIGIN_DESTINATION_MATRIX = f"""
WITH {RIDES},
routes AS (
    SELECT coalesce(start_station_id, 'Unknown') AS a, coalesce(end_station_id, 'Unknown') AS b, count(*) AS trips,
           {_SUBSCRIBER_TRIPS}, list_sort(list({DURATION}) FILTER ({DURATION} BETWEEN 0 AND 86400)) AS durations
    FROM rides GROUP BY 1, 2)
SELECT r.a AS start_station_id, r.b AS end_station_id, r.trips, r.subscriber_trips,
       coalesce(back.trips, 0) AS reverse_trips, r.durations[(len(r.durations) + 1) // 2] AS median_seconds
FROM routes r LEFT JOIN routes back ON back.a = r.b AND back.b = r.a
"""

TOP_DESTINATIONS = f"""
WITH {RIDES}
SELECT start_station_id,
       (row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, end_station_id))::INTEGER AS position,
       end_station_id, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) AS share
FROM rides WHERE start_station_id <> end_station_id GROUP BY start_station_id, end_station_id QUALIFY "position" <= 3
"""

POSITIONS = f"""placed AS (SELECT * FROM rides WHERE start_station_id IS NOT NULL AND {VALID_START}),
positions AS (
    SELECT start_station_id AS station_id, start_lat AS latitude, start_lng AS longitude FROM placed GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, latitude, longitude) = 1)"""

COORDINATE_DRIFT = f"""
WITH {RIDES}, {POSITIONS}
SELECT station_id, latitude, longitude, count(*) AS starts, count(DISTINCT (start_lat, start_lng)) AS distinct_points,
       count(*) FILTER (drift > 100) AS far_starts, max(drift) AS max_drift_m
FROM (SELECT *, 1000 * {distance_km('latitude', 'longitude', 'start_lat', 'start_lng')} AS drift
      FROM placed JOIN positions ON station_id = start_station_id)
GROUP BY 1, 2, 3
"""

NEAREST_STATIONS = f"""
WITH {RIDES}, {POSITIONS},
dockless AS (SELECT ride_id AS trip_id, end_lat, end_lng FROM rides WHERE end_station_id IS NULL AND {VALID_END}),
nearest AS (
    SELECT trip_id, station_id, 1000 * {distance_km('end_lat', 'end_lng', 'latitude', 'longitude')} AS distance_m
    FROM dockless JOIN positions ON latitude BETWEEN end_lat - 0.005 AND end_lat + 0.005 WHERE distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY distance_m, station_id) = 1)
SELECT trip_id, station_id, distance_m FROM dockless LEFT JOIN nearest USING (trip_id)
"""

DENSITY_GRID = f"""
WITH {RIDES},
points AS (
    SELECT start_lat AS lat, start_lng AS lng, true AS is_start FROM rides WHERE {VALID_START}
    UNION ALL SELECT end_lat, end_lng, false FROM rides WHERE {VALID_END})
SELECT cells_per_degree, floor(lat * cells_per_degree)::BIGINT AS cell_lat,
       floor(lng * cells_per_degree)::BIGINT AS cell_lng,
       count(*) FILTER (is_start) AS starts, count(*) FILTER (NOT is_start) AS ends
FROM (SELECT *, unnest([16, 128, 1024]) AS cells_per_degree FROM points) GROUP BY 1, 2, 3
"""

TRIPS_BY_CONDITION = f"""
WITH {RIDES}, {WEATHER}
SELECT weather_condition, isodow(hour_start) >= 6 AS is_weekend, count(DISTINCT response_id) AS slots,
       count(ride_id) AS trips, {_SUBSCRIBER_TRIPS}, count(ride_id) / count(DISTINCT response_id) AS trips_per_slot
FROM slots LEFT JOIN (SELECT *, {weather_slot_columns('started_at', 'start_lat', 'start_lng')} FROM rides)
USING (hour_start, cell_lat, cell_lng) GROUP BY 1, 2
"""

DAILY_WEATHER = f"""
WITH {RIDES}, {WEATHER}
SELECT started_at::DATE AS trip_date, isodow(started_at) >= 6 AS is_weekend, count(*) AS trips,
       count(response_id) AS trips_with_weather, count(*) FILTER (precipitation_mm > 0) AS wet_trips,
       avg(temperature_c) AS avg_temperature_c
FROM rides JOIN ({start_time_slots('rides')}) USING (started_at)
LEFT JOIN slots USING (hour_start, cell_lat, cell_lng) GROUP BY 1, 2
"""
