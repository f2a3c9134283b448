"""What the star queries return, stated in DuckDB SQL over the input tables. Tests compare the two.

The first part holds the fragments that the other packages' SQL shares.
"""

from tripmart.schema import TRIP_FIELDS

_TIEBREAK_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in (*TRIP_FIELDS, "source_file", "landed_at")
)


def first_row_per_key(
    source: str = "trip_records",
    where: str = "true",
    key: str = "ride_id",
    prefer: str = "",
) -> str:
    """SQL for the least record per key, after an optional preferred order."""
    order = f"{prefer}, {_TIEBREAK_ORDER}" if prefer else _TIEBREAK_ORDER
    return f"SELECT * FROM {source} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def filled(coordinate: str) -> str:
    """SQL for a coordinate with null and NaN as 0."""
    return f"(CASE WHEN NOT isnan({coordinate}) THEN {coordinate} ELSE 0::DOUBLE END)"


def is_valid_point(lat: str, lng: str) -> str:
    """SQL for whether a point is a real position."""
    return f"coalesce({lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180 AND ({lat} <> 0 OR {lng} <> 0), false)"


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    """SQL for the great-circle distance between two points."""
    return f"""(2 * 6371 * asin(sqrt(least(1, greatest(0, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2))))))"""


def epoch_seconds(time: str) -> str:
    """SQL for the seconds since 1970, floored."""
    return f"epoch(date_trunc('second', {time}))::BIGINT"


def month_of(time: str) -> str:
    """SQL for a time's month as text."""
    return f"coalesce(strftime({time}, '%Y-%m'), 'Unknown')"


def weather_slot_columns(time: str, lat: str, lng: str) -> str:
    """SQL for the three columns of a weather slot."""
    return (
        f"date_trunc('hour', {time}) AS hour_start, try_cast(floor({lat} * 10) AS BIGINT) AS cell_lat, "
        f"try_cast(floor({lng} * 10) AS BIGINT) AS cell_lng"
    )


DURATION = f"({epoch_seconds('ended_at')} - {epoch_seconds('started_at')})"
USER_TYPE = "if(member_casual = 'member', 'Subscriber', 'Customer')"
VALID_START = is_valid_point("start_lat", "start_lng")
VALID_END = is_valid_point("end_lat", "end_lng")
FILLED_KM = distance_km(*map(filled, ("start_lat", "start_lng", "end_lat", "end_lng")))
MEASURED_KM = f"(CASE WHEN {VALID_START} AND {VALID_END} THEN {FILLED_KM} END)"

TRIPS = f"trips AS ({first_row_per_key()})"
RIDES = f"rides AS ({first_row_per_key(where='ride_id IS NOT NULL')})"

FACT_COLUMNS = f"""
    ride_id AS trip_id, coalesce(start_station_id, 'Unknown') AS start_station_id,
    coalesce(end_station_id, 'Unknown') AS end_station_id, started_at AS start_time_id, ended_at AS end_time_id,
    ride_id AS user_id, ride_id AS bike_id, try_cast({DURATION} AS INTEGER) AS trip_duration_seconds,
    {FILLED_KM} AS trip_distance_km, {USER_TYPE} AS user_type"""

START_STATIONS = f"""start_stations AS (
    SELECT DISTINCT coalesce(start_station_id, 'Unknown') AS station_id,
           coalesce(start_station_name, 'Unknown') AS station_name,
           {filled('start_lat')} AS latitude, {filled('start_lng')} AS longitude
    FROM trips)"""

UNPIVOTED_STATIONS = """sightings AS (
    SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat, start_lng AS lng,
           started_at FROM rides
    UNION ALL SELECT end_station_id, end_station_name, end_lat, end_lng, started_at FROM rides)"""

_NUMERIC = "('DOUBLE', 'BIGINT', 'UBIGINT')"

WEATHER = f"""parsed AS (
    SELECT response_id, observed_at, {weather_slot_columns('observed_at', 'latitude', 'longitude')},
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                WHEN json_type(body, '$.main.temp') IN {_NUMERIC} THEN 'ok' ELSE 'malformed' END AS outcome,
           try_cast(body ->> '$.main.temp' AS DOUBLE) - 273.15 AS temperature_c,
           if(json_type(body, '$.rain.1h') IN {_NUMERIC}, try_cast(body ->> '$.rain.1h' AS DOUBLE), 0)
               AS precipitation_mm,
           coalesce(body ->> '$.weather[0].main', 'Unknown') AS weather_condition
    FROM (SELECT *, try_cast(payload AS JSON) AS body FROM weather_responses)),
usable AS (SELECT * FROM parsed WHERE outcome = 'ok'),
slots AS (
    SELECT * FROM usable WHERE cell_lat IS NOT NULL AND cell_lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hour_start, cell_lat, cell_lng ORDER BY observed_at, response_id) = 1)"""

WEATHER_OR_DEFAULTS = """coalesce(temperature_c, 0) AS temperature_c, coalesce(precipitation_mm, 0) AS precipitation_mm,
    coalesce(weather_condition, 'Unknown') AS weather_condition"""


def start_time_slots(trips: str) -> str:
    """SQL for each start time with the slot of its least start point."""
    return f"""
    SELECT started_at, {weather_slot_columns('started_at', 'lat', 'lng')}
    FROM (SELECT started_at, {filled('start_lat')} AS lat, {filled('start_lng')} AS lng FROM {trips})
    WHERE started_at IS NOT NULL QUALIFY row_number() OVER (PARTITION BY started_at ORDER BY lat, lng) = 1"""


def _calendar_columns(time: str, prefix: str = "") -> str:
    return ", ".join(
        f'{part}({time})::INTEGER AS "{prefix}{part}"'
        for part in ("year", "month", "day", "hour")
    )


_TIME_COLUMNS = f"""time_id, {_calendar_columns('time_id')}, isodow(time_id)::INTEGER AS day_of_week,
    coalesce(isodow(time_id) >= 6, false) AS is_weekend"""

_CONFORMED_STATIONS = f"""{UNPIVOTED_STATIONS}, stations AS (
    SELECT coalesce(station_id, 'Unknown') AS station_id,
           coalesce(first(station_name ORDER BY started_at NULLS LAST, station_name)
                    FILTER (known AND station_name IS NOT NULL), 'Unknown') AS station_name,
           coalesce(avg(lat) FILTER (known AND placed), 0) AS latitude,
           coalesce(avg(lng) FILTER (known AND placed), 0) AS longitude
    FROM (SELECT *, station_id <> 'Unknown' AS known, {is_valid_point('lat', 'lng')} AS placed FROM sightings) GROUP BY 1)"""

CLEANED_TRIPS = f"""
WITH {TRIPS}
SELECT ride_id, rideable_type, started_at, ended_at,
       coalesce(start_station_name, 'Unknown') AS start_station_name,
       coalesce(start_station_id, 'Unknown') AS start_station_id,
       coalesce(end_station_name, 'Unknown') AS end_station_name, coalesce(end_station_id, 'Unknown') AS end_station_id,
       {filled('start_lat')} AS start_lat, {filled('start_lng')} AS start_lng,
       {filled('end_lat')} AS end_lat, {filled('end_lng')} AS end_lng,
       {USER_TYPE} AS user_type, {DURATION} AS trip_duration_seconds,
       {_calendar_columns('started_at', 'start_')}, {_calendar_columns('ended_at', 'end_')}, {FILLED_KM} AS trip_distance_km
FROM trips
"""

FACT_ROWS = f"WITH {RIDES} SELECT {FACT_COLUMNS} FROM rides"

STATION_DESCRIPTIONS = f"WITH {TRIPS}, {START_STATIONS} SELECT * FROM start_stations"

CONFORMED_STATIONS = f"WITH {RIDES}, {_CONFORMED_STATIONS} SELECT * FROM stations"

START_TIMES = f"WITH {TRIPS} SELECT {_TIME_COLUMNS} FROM (SELECT DISTINCT started_at AS time_id FROM trips)"

CONFORMED_TIMES = f"""
WITH {RIDES}
SELECT {_TIME_COLUMNS} FROM (SELECT started_at AS time_id FROM rides UNION SELECT ended_at FROM rides)
WHERE time_id IS NOT NULL
"""

PLACEHOLDER_USERS = "SELECT DISTINCT ride_id AS user_id, 1990 AS birth_year, 'Unknown' AS gender FROM trip_records"

PLACEHOLDER_BIKES = """
SELECT DISTINCT ride_id AS bike_id, 'classic' AS bike_type, 'Unknown' AS manufacturer,
       DATE '2020-01-01' AS purchase_date
FROM trip_records
"""

WEATHER_PER_START_TIME = f"""
WITH {TRIPS}, {WEATHER}
SELECT started_at AS time_id, {WEATHER_OR_DEFAULTS}
FROM ({start_time_slots('trips')}) LEFT JOIN slots USING (hour_start, cell_lat, cell_lng)
"""

TIMES_WITH_WEATHER = (
    f"SELECT * FROM ({START_TIMES}) JOIN ({WEATHER_PER_START_TIME}) USING (time_id)"
)

FLATTENED_STAR = f"""
WITH {RIDES}, {_CONFORMED_STATIONS}
SELECT ride_id AS trip_id, a.station_id AS start_station_id, a.station_name AS start_station_name,
       b.station_id AS end_station_id, b.station_name AS end_station_name,
       hour(started_at)::INTEGER AS start_hour, isodow(started_at)::INTEGER AS start_day_of_week,
       hour(ended_at)::INTEGER AS end_hour, isodow(ended_at)::INTEGER AS end_day_of_week,
       1990 AS birth_year, 'Unknown' AS gender, 'classic' AS bike_type, {USER_TYPE} AS user_type
FROM rides
JOIN stations a ON a.station_id = coalesce(rides.start_station_id, 'Unknown')
JOIN stations b ON b.station_id = coalesce(rides.end_station_id, 'Unknown')
"""

NAME_VERSIONS = f"""
WITH {RIDES},
daily AS (
    SELECT start_station_id AS station_id, started_at::DATE AS valid_from, start_station_name AS station_name
    FROM rides WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL AND started_at IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY station_id, valid_from ORDER BY count(*) DESC, station_name) = 1),
changes AS (
    SELECT * FROM daily
    QUALIFY station_name IS DISTINCT FROM lag(station_name) OVER (PARTITION BY station_id ORDER BY valid_from))
SELECT station_id, (row_number() OVER dates)::INTEGER AS version, station_name, valid_from,
       lead(valid_from) OVER dates AS valid_to, lead(valid_from) OVER dates IS NULL AS is_current
FROM changes WINDOW dates AS (PARTITION BY station_id ORDER BY valid_from)
"""

EFFECTIVE_STATION_NAMES = f"""
WITH {RIDES}
SELECT ride_id AS trip_id, start_station_id AS station_id, started_at::DATE AS trip_date, version, station_name
FROM rides LEFT JOIN ({NAME_VERSIONS}) versions
ON versions.station_id = start_station_id AND started_at >= valid_from AND started_at < coalesce(valid_to, 'infinity')
"""

PARSED_RESPONSES = f"""
WITH {WEATHER}
SELECT response_id, every.observed_at, every.outcome, {WEATHER_OR_DEFAULTS}
FROM (SELECT response_id, observed_at, outcome FROM parsed) every LEFT JOIN usable USING (response_id)
"""

PENDING_WEATHER_LOOKUPS = f"""
WITH {TRIPS}, {WEATHER},
needed AS (
    SELECT {weather_slot_columns('started_at', 'lat', 'lng')}, count(*) AS lookups,
           {epoch_seconds('min(started_at)')} AS first_epoch_seconds
    FROM (SELECT DISTINCT started_at, {filled('start_lat')} AS lat, {filled('start_lng')} AS lng FROM trips)
    WHERE started_at IS NOT NULL GROUP BY 1, 2, 3),
attempts AS (SELECT hour_start, cell_lat, cell_lng, count(*) AS responses FROM parsed GROUP BY 1, 2, 3)
SELECT needed.*, coalesce(responses, 0) AS failed_responses
FROM needed
ANTI JOIN usable USING (hour_start, cell_lat, cell_lng) LEFT JOIN attempts USING (hour_start, cell_lat, cell_lng)
"""

LATEST_WEATHER_PER_RIDE = f"""
WITH {RIDES}, {WEATHER}
SELECT ride_id AS trip_id, response_id, observed_at, temperature_c, precipitation_mm, weather_condition
FROM (SELECT ride_id, started_at, {weather_slot_columns('started_at', 'start_lat', 'start_lng')} FROM rides) r
LEFT JOIN usable w ON r.cell_lat = w.cell_lat AND r.cell_lng = w.cell_lng
                  AND observed_at BETWEEN started_at - INTERVAL 3 HOUR AND started_at
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY observed_at DESC, response_id) = 1
"""
