"""What the exact network analyses return, stated in DuckDB SQL over the input tables. Tests compare the two."""

from tripmart.star.sql import RIDES, UNPIVOTED_STATIONS, VALID_END, is_valid_point

# The least node that each of "nodes" reaches over "edges", which must be listed both ways.
_COMPONENTS = """
reached(node, other) AS (SELECT node, node FROM nodes UNION SELECT node, b FROM reached JOIN edges ON a = other),
components AS (SELECT node, min(other) AS component, count(*) AS members FROM reached GROUP BY 1)"""

_UNDIRECTED_EDGES = """both_ways AS (
    SELECT a, b, count(*) AS weight
    FROM (SELECT unnest([start_station_id, end_station_id]) AS a, unnest([end_station_id, start_station_id]) AS b
          FROM rides)
    WHERE a <> b GROUP BY 1, 2)"""

_STATION_NODES = "nodes AS (SELECT DISTINCT station_id AS node FROM sightings WHERE station_id IS NOT NULL)"

SERVICE_AREAS = f"""
WITH RECURSIVE {RIDES}, {UNPIVOTED_STATIONS}, {_UNDIRECTED_EDGES}, {_STATION_NODES},
edges AS (SELECT * FROM both_ways WHERE weight >= 3), {_COMPONENTS}
SELECT node AS station_id, component AS component_id, members AS component_size FROM components
"""

ALIAS_GROUPS = f"""
WITH RECURSIVE {RIDES}, {UNPIVOTED_STATIONS}, {_STATION_NODES},
claims AS (
    SELECT station_id, station_name, lat, lng FROM sightings WHERE station_id IS NOT NULL AND {is_valid_point('lat', 'lng')}
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3),
edges AS (SELECT x.station_id AS a, y.station_id AS b FROM claims x JOIN claims y USING (station_name, lat, lng)),
{_COMPONENTS}
SELECT node AS station_id, component AS canonical_id, members AS group_size FROM components
"""

HOTSPOTS = f"""
WITH RECURSIVE {RIDES},
ends AS (
    SELECT [floor(end_lat * 1024)::BIGINT, floor(end_lng * 1024)::BIGINT] AS node, end_lat, end_lng
    FROM rides WHERE end_station_id IS NULL AND {VALID_END}),
nodes AS (SELECT node FROM ends GROUP BY 1 HAVING count(*) >= 5),
edges AS (
    SELECT x.node AS a, y.node AS b
    FROM nodes x JOIN nodes y ON abs(x.node[1] - y.node[1]) <= 1 AND abs(x.node[2] - y.node[2]) <= 1),
{_COMPONENTS}
SELECT component[1] AS cell_lat, component[2] AS cell_lng, count(DISTINCT node) AS cells, count(*) AS ends,
       avg(end_lat) AS latitude, avg(end_lng) AS longitude
FROM ends JOIN components USING (node) GROUP BY component
"""

_PROPAGATION_STEPS = ",".join(
    f"""
labels_{step + 1} AS (
    SELECT a AS node, tag FROM both_ways JOIN labels_{step} ON node = b GROUP BY a, tag
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY sum(weight) DESC, tag) = 1)"""
    for step in range(10)
)

ZONES = f"""
WITH {RIDES}, {_UNDIRECTED_EDGES}, labels_0 AS (SELECT DISTINCT a AS node, a AS tag FROM both_ways), {_PROPAGATION_STEPS}
SELECT a AS station_id, own.tag AS zone_id, count(*) OVER (PARTITION BY own.tag) AS zone_size,
       sum(if(own.tag = other.tag, weight, 0)) / sum(weight) AS inside_share
FROM both_ways JOIN labels_10 own ON own.node = a JOIN labels_10 other ON other.node = b GROUP BY a, own.tag
"""
