"""What the quality checks return, stated in DuckDB SQL over the input tables. Tests compare the two."""

from tripmart.schema import TRIP_FIELDS
from tripmart.sources.sql import (
    IS_DATA_LINE,
    SPLIT_LINES,
    TYPED_COLUMNS,
    fields_of,
    typed_field,
)
from tripmart.star.sql import (
    DURATION,
    MEASURED_KM,
    RIDES,
    START_STATIONS,
    TRIPS,
    VALID_END,
    VALID_START,
    kilometres,
)


def _any_unparsable(positions: range, kind: str) -> str:
    return " OR ".join(
        f"(fields[{n}] <> '' AND ({typed_field(n, kind)}) IS NULL)" for n in positions
    )


REFUSED_LINES = f"""
SELECT file_name, line_no, line_text, len(fields)::INTEGER AS field_count,
       CASE WHEN len(fields) < 13 THEN 'too_few_fields' WHEN len(fields) > 13 THEN 'too_many_fields'
            WHEN {_any_unparsable(range(3, 5), 'timestamp_ntz')} THEN 'bad_timestamp'
            WHEN {_any_unparsable(range(9, 13), 'double')} THEN 'bad_number' END AS reason
FROM ({SPLIT_LINES}) WHERE reason IS NOT NULL
"""

HEADER_STATUS = f"""
WITH files AS (
    SELECT file_name, count(*) FILTER ({IS_DATA_LINE}) AS data_lines,
           regexp_replace(coalesce(min(line_text) FILTER (line_no = 1), ''), '^' || chr(65279), '') AS first_line
    FROM trip_csv_lines GROUP BY 1),
named AS (
    SELECT *, list_transform({fields_of('first_line')}, lambda n: lower(trim(n, ' '))) AS found,
           {list(TRIP_FIELDS)} AS expected
    FROM files)
SELECT file_name,
       CASE WHEN found = expected THEN 'ok' WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
            WHEN NOT list_has_any(found, expected) THEN 'no_header' ELSE 'different' END AS status,
       coalesce(array_to_string(list_filter(expected, lambda n: NOT list_contains(found, n)), ','), '')
           AS missing_columns,
       data_lines
FROM named
"""

LINES_BOUND_BY_HEADER = f"""
WITH headers AS (
    SELECT file_name,
           list_transform({fields_of('ltrim(line_text, chr(65279))')}, lambda n: lower(trim(n, ' '))) AS found
    FROM trip_csv_lines WHERE line_no = 1),
lines AS (
    SELECT file_name, line_no, {fields_of('line_text')} AS written, coalesce(found, []) AS found,
           {list(TRIP_FIELDS)} AS expected
    FROM trip_csv_lines LEFT JOIN headers USING (file_name) WHERE regexp_matches(line_text, '\\S'))
SELECT file_name, {TYPED_COLUMNS}
FROM (SELECT file_name, list_transform(expected, lambda name, usual: CASE
                 WHEN list_contains(found, name) THEN written[list_position(found, name)]
                 WHEN list_contains(expected, found[usual]) THEN NULL ELSE written[usual] END) AS fields
      FROM lines WHERE line_no > 1 OR NOT list_has_any(found, expected))
"""

REPEATED_RIDES = f"""
SELECT ride_id, count(*) AS row_count, count(*) - 1 AS removed_rows,
       count(DISTINCT row({', '.join(TRIP_FIELDS)})) AS versions, versions > 1 AS conflicting,
       count(DISTINCT source_file) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM trip_records WHERE ride_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT source_file, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(*) FILTER ({f'isnan({name})' if kind == 'double' else 'false'}) AS nan_count,
               (null_count + nan_count) / row_count AS missing_share
        FROM trip_records GROUP BY 1"""
    for name, kind in TRIP_FIELDS.items()
)

ROWS_PER_STAGE = f"""
WITH {TRIPS}, {START_STATIONS}
SELECT 'raw' AS stage, count(*) AS row_count FROM trip_records
UNION ALL SELECT unnest(['deduplicated', 'users_dim', 'bikes_dim']), count(*) FROM trips
UNION ALL SELECT 'filled', count(*) FROM trips
    WHERE start_station_id || start_station_name || end_station_id || end_station_name IS NULL
       OR coalesce(isnan(abs(start_lat) + abs(start_lng) + abs(end_lat) + abs(end_lng)), true)
UNION ALL SELECT 'stations_dim', count(*) FROM start_stations
UNION ALL SELECT 'time_dim', count(*) FROM (SELECT DISTINCT started_at FROM trips)
UNION ALL SELECT 'weather_dim', count(DISTINCT started_at) FROM trips
UNION ALL SELECT 'trips_fact', count(ride_id) FROM trips
"""


def _orphans(
    name: str, value: str, target: str, rows: str = "trips WHERE ride_id IS NOT NULL"
) -> str:
    return f"""
    SELECT '{name}' AS foreign_key, count(*) AS checked_rows, count(*) FILTER (found IS NULL) AS orphan_rows,
           count(DISTINCT wanted) FILTER (found IS NULL) AS orphan_keys
    FROM (SELECT {value} AS wanted FROM {rows}) LEFT JOIN (SELECT DISTINCT {target} AS found FROM trips)
    ON wanted = found WHERE wanted IS NOT NULL"""


_START_STATION = "coalesce(start_station_id, 'Unknown')"

ORPHAN_COUNTS = f"WITH {TRIPS}" + " UNION ALL ".join(
    [
        _orphans("trips_fact.start_station_id", _START_STATION, _START_STATION),
        _orphans(
            "trips_fact.end_station_id",
            "coalesce(end_station_id, 'Unknown')",
            _START_STATION,
        ),
        _orphans("trips_fact.start_time_id", "started_at", "started_at"),
        _orphans("trips_fact.end_time_id", "ended_at", "started_at"),
        _orphans("trips_fact.user_id", "ride_id", "ride_id"),
        _orphans("trips_fact.bike_id", "ride_id", "ride_id"),
        _orphans("weather_dim.time_id", "DISTINCT started_at", "started_at", "trips"),
    ]
)

BROKEN_PRIMARY_KEYS = f"WITH {TRIPS}, {START_STATIONS}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(id) AS keyless_rows,
           count(DISTINCT id) FILTER (uses > 1) AS repeated_keys, count(id) - count(DISTINCT id) AS surplus_rows
    FROM (SELECT id, count(*) OVER (PARTITION BY id) AS uses FROM (SELECT {keys}) keyed(id))"""
    for table, keys in {
        "stations_dim": "station_id FROM start_stations",
        "users_dim": "ride_id FROM trips",
        "time_dim": "DISTINCT started_at FROM trips",
        "bikes_dim": "ride_id FROM trips",
        "weather_dim": "DISTINCT started_at FROM trips WHERE started_at IS NOT NULL",
        "trips_fact": "ride_id FROM trips WHERE ride_id IS NOT NULL",
    }.items()
)

REPEATED_STATION_KEYS = f"""
WITH {TRIPS}, {START_STATIONS},
appended AS (
    SELECT station_id, station_name, true AS is_stored, false AS is_known FROM warehouse_stations
    UNION ALL
    SELECT station_id, station_name, false, EXISTS (
        SELECT 1 FROM warehouse_stations w WHERE w.station_id = s.station_id AND w.station_name = s.station_name
                                             AND w.latitude = s.latitude AND w.longitude = s.longitude)
    FROM start_stations s)
SELECT station_id, count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS incoming_rows,
       count(DISTINCT station_name) AS distinct_names, count(*) FILTER (is_known) AS already_stored
FROM appended GROUP BY 1 HAVING count(*) > 1
"""

IMPLAUSIBILITY_FLAGS = f"""
WITH {RIDES}
SELECT * FROM (
    SELECT ride_id AS trip_id, unnest([
        if(started_at IS NULL OR ended_at IS NULL, 'missing_time', NULL),
        if(lasted < 0, 'negative_duration', NULL),
        if(lasted BETWEEN 0 AND 59, 'false_start', NULL),
        if(lasted > 86400, 'over_one_day', NULL),
        if({VALID_START}, NULL, 'bad_start_point'),
        if({VALID_END}, NULL, 'bad_end_point'),
        if(lasted > 0 AND {MEASURED_KM} / (lasted / 3600) > 50, 'too_fast', NULL)]) AS flag, lasted AS duration_seconds
    FROM (SELECT *, {DURATION} AS lasted FROM rides))
WHERE flag IS NOT NULL
"""

REPAIRED_POINTS = f"""
WITH {RIDES}, positions AS (
    SELECT station_id, latitude, longitude
    FROM (SELECT start_station_id AS station_id, start_lat AS latitude, start_lng AS longitude
          FROM rides WHERE {VALID_START}
          UNION ALL SELECT end_station_id, end_lat, end_lng FROM rides WHERE {VALID_END})
    GROUP BY station_id, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT *, if(start_lat + end_lat IS NULL, NULL, {kilometres('start_lat', 'start_lng', 'end_lat', 'end_lng')})
          AS trip_distance_km
FROM (SELECT ride_id AS trip_id,
             if(has_start, start_lat, a.latitude) AS start_lat, if(has_start, start_lng, a.longitude) AS start_lng,
             if(has_end, end_lat, b.latitude) AS end_lat, if(has_end, end_lng, b.longitude) AS end_lng,
             if(has_start, 'reported', if(a.station_id IS NULL, 'missing', 'station')) AS start_source,
             if(has_end, 'reported', if(b.station_id IS NULL, 'missing', 'station')) AS end_source
      FROM (SELECT *, {VALID_START} AS has_start, {VALID_END} AS has_end FROM rides)
      LEFT JOIN positions a ON a.station_id = start_station_id LEFT JOIN positions b ON b.station_id = end_station_id
      WHERE NOT (has_start AND has_end))
"""

LOOKALIKE_PAIRS = f"""
WITH {RIDES}
SELECT a.ride_id AS ride_id_a, b.ride_id AS ride_id_b,
       abs(epoch_us(a.started_at) - epoch_us(b.started_at)) AS start_gap_micros,
       abs(epoch_us(a.ended_at) - epoch_us(b.ended_at)) AS end_gap_micros
FROM rides a JOIN rides b USING (start_station_id, end_station_id)
WHERE a.ride_id < b.ride_id AND start_gap_micros <= 5000000 AND end_gap_micros <= 5000000
"""

FATE_OF_EACH_FILE = f"""
WITH {RIDES},
fates AS (
    SELECT source_file, if(ride_id IS NULL, 'keyless', 'keyed') AS fate FROM trip_records
    UNION ALL
    SELECT source_file,
           if(greatest(length(ride_id), length(start_station_id), length(end_station_id)) > 255, 'rejected', 'loadable')
    FROM rides)
SELECT source_file, count(*) FILTER (fate IN ('keyless', 'keyed')) AS row_count,
       count(*) FILTER (fate = 'keyless') AS keyless_rows,
       count(*) FILTER (fate = 'keyed') - count(*) FILTER (fate IN ('rejected', 'loadable')) AS repeated_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows, count(*) FILTER (fate = 'loadable') AS loadable_rows
FROM fates GROUP BY 1
"""

DRIFT_OF_EACH_FILE = f"""
WITH traits AS (
    SELECT source_file, unnest(['bike_type', 'rider_code', 'start_hour', 'duration']) AS trait,
           unnest([rideable_type, member_casual, hour(started_at)::VARCHAR,
                   CASE WHEN lasted >= 3600 THEN 'longer' WHEN lasted >= 900 THEN 'under 1 hour'
                        WHEN lasted >= 300 THEN 'under 15 minutes' WHEN lasted >= 60 THEN 'under 5 minutes'
                        WHEN lasted >= 0 THEN 'under 1 minute' WHEN lasted < 0 THEN 'negative' END]) AS seen
    FROM (SELECT *, {DURATION} AS lasted FROM trip_records)),
counted AS (SELECT source_file, trait, coalesce(seen, 'Unknown') AS seen, count(*) AS n FROM traits GROUP BY 1, 2, 3),
compared AS (
    SELECT *, (sum(n) OVER (PARTITION BY trait, source_file))::BIGINT AS row_count,
           sum(n) OVER (PARTITION BY trait, seen) - n AS elsewhere, sum(n) OVER (PARTITION BY trait) AS all_rows
    FROM counted)
SELECT source_file, trait, row_count, sum((excess + abs(excess)) / 2) AS drift,
       first(seen ORDER BY excess DESC, seen) FILTER (excess > 0) AS excess_value
FROM (SELECT *, n / row_count - elsewhere / nullif(all_rows - row_count, 0) AS excess FROM compared) GROUP BY 1, 2, 3
"""

COMPLETENESS_BY_DELIVERY = """
WITH dated AS (
    SELECT ride_id, strftime(started_at, '%Y-%m') AS start_month, strftime(landed_at, '%Y-%m') AS landed_month,
           (date_diff('month', started_at, landed_at) - 1)::INTEGER AS months_late
    FROM trip_records WHERE ride_id IS NOT NULL AND started_at IS NOT NULL),
counted AS (
    SELECT start_month, landed_month, months_late, count(*) AS row_count,
           count(DISTINCT ride_id) FILTER (landed_month = first_month) AS new_rides
    FROM (SELECT *, min(landed_month) OVER (PARTITION BY ride_id, start_month) AS first_month FROM dated)
    GROUP BY 1, 2, 3)
SELECT *, sum(new_rides) OVER (PARTITION BY start_month ORDER BY landed_month)
          / sum(new_rides) OVER (PARTITION BY start_month) AS completeness
FROM counted
"""
