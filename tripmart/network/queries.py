"""Entry points that run the network analyses on the landed inputs in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.trips import ROUTE, TIMES
from tripmart.network import flows, sites
from tripmart.star.clean import read_rides
from tripmart.star.dimensions import station_columns


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank centrality in the ride graph.

    Unlike an arrival count, the score gives more weight to rides from stations that are themselves central.
    """
    return flows.rank_stations(read_rides(spark, data_dir, *ROUTE))


def station_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to a service area (a connected component of the ride graph).

    An edge requires at least three rides between two stations, so a one-off ride does not merge two towns.
    """
    return flows.find_service_areas(read_rides(spark, data_dir, *ROUTE))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's zone and the share of its traffic that stays within that zone.

    Zones divide a service area into communities of stations that mostly exchange bikes with each other.
    """
    return flows.detect_zones(read_rides(spark, data_dir, *ROUTE))


def travel_time_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel time and number of legs on the fastest path from the busiest station to each station.

    Legs are observed routes weighted by median duration. Unreachable stations are excluded.
    """
    return flows.compute_hub_travel_times(read_rides(spark, data_dir, *TIMES, *ROUTE))


def station_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map renumbered or mistyped station ids to a canonical id.

    Ids are aliases if each repeatedly appears with the same name and exact coordinates.
    """
    return sites.group_station_aliases(
        read_rides(spark, data_dir, *station_columns("start"), *station_columns("end"))
    )


def dockless_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent dockless drop-off locations as candidate sites for new stations.

    A hotspot is a cluster of adjacent grid cells, each about 100 metres wide with at least five dockless drop-offs.
    """
    return sites.find_hotspots(
        read_rides(spark, data_dir, "end_station_id", "end_lat", "end_lng")
    )
