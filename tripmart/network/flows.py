"""Graph analyses with stations as nodes and routes as edges. Rides are aggregated per route before iterating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import DAY, MINUTE
from tripmart.functions.trips import ROUTE, duration_seconds, links_two_stations
from tripmart.operators.graph.communities import propagate_labels
from tripmart.operators.graph.components import connected_components
from tripmart.operators.graph.edges import get_nodes
from tripmart.operators.graph.pagerank import pagerank
from tripmart.operators.graph.paths import shortest_paths
from tripmart.operators.joins import with_group_size
from tripmart.operators.quantiles import nearest_rank, with_cumulative_counts
from tripmart.reports.routes import route_counts
from tripmart.storage.scratch import checkpoint


def _build_flow_edges(rides: DataFrame) -> DataFrame:
    return route_counts(rides).toDF("source", "target", "weight")


def rank_stations(rides: DataFrame) -> DataFrame:
    """Compute each station's PageRank ``score``: its stationary probability in a random walk over rides."""
    return pagerank(_build_flow_edges(rides)).toDF("station_id", "score")


def find_service_areas(rides: DataFrame, min_trips: int = 3) -> DataFrame:
    """Find connected components, linking station pairs with at least ``min_trips`` rides across both directions."""
    # least and greatest skip nulls, so a ride with one known station becomes a self-loop that only adds the node.
    pairs = checkpoint(
        rides.groupBy(
            F.least(*ROUTE).alias("source"), F.greatest(*ROUTE).alias("target")
        ).count()
    )
    components = connected_components(
        get_nodes(pairs).dropna(), pairs.filter(F.col("count") >= min_trips)
    )
    return with_group_size(
        components.toDF("station_id", "component_id"), "component_id", "component_size"
    )


def detect_zones(rides: DataFrame, iterations: int = 10) -> DataFrame:
    """Use label propagation to group stations into zones with mostly internal traffic."""
    labelled = propagate_labels(_build_flow_edges(rides), iterations).toDF(
        "station_id", "zone_id", "inside_share"
    )
    zones = with_group_size(checkpoint(labelled), "zone_id", "zone_size")
    return zones.select("station_id", "zone_id", "zone_size", "inside_share")


def compute_hub_travel_times(rides: DataFrame) -> DataFrame:
    """Compute shortest-path travel times from the busiest station to every reachable station.

    Each route's edge weight is the lower median duration of its rides lasting between one minute and one day.
    """
    durations = (
        rides.filter(links_two_stations())
        .select(*ROUTE, duration_seconds())
        .toDF("source", "target", "seconds")
    )
    histogram = (
        durations.filter(F.col("seconds").between(MINUTE, DAY))
        .groupBy(durations.columns)
        .agg(F.count("*").alias("occurrences"))
    )
    edges = checkpoint(
        with_cumulative_counts(histogram, ["source", "target"], "seconds")
        .groupBy("source", "target", "total")
        .agg(nearest_rank("seconds", 50).alias("weight"))
    )
    outbound = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("total").alias("trips")
    )
    hub = outbound.orderBy(F.desc("trips"), "node").limit(1)
    return shortest_paths(edges, hub).toDF("station_id", "travel_seconds", "legs")
