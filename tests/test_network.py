import heapq
import random
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, sorted_rows, sql_rows
from tests.support.plans import capture_explain
from tests.support.rows import make_dataframe, make_trip_record
from tripmart.network import queries, sites
from tripmart.operators.graph.components import connected_components
from tripmart.operators.graph.pagerank import pagerank
from tripmart.operators.graph.paths import shortest_paths
from tripmart.operators.joins import ROWS_PER_SALT_SETTING
from tripmart.operators.literals import create_small_dataframe
from tripmart.star.sql import DURATION, RIDES

EDGES = "source bigint, target bigint, weight bigint"


def get_inter_station_rides(data_dir):
    select_body = f"start_station_id, end_station_id, {DURATION} FROM rides WHERE start_station_id <> end_station_id"
    return sql_rows(f"WITH {RIDES} SELECT {select_body}", data_dir)


def stationary_distribution(edges):
    """Approximate the random walk's stationary distribution using a high power of its dense transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    if not nodes:
        return {}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))


def dijkstra(edges, origin):
    adjacency = defaultdict(list)
    for source, target, weight in edges:
        adjacency[source].append((target, weight))
    settled, frontier = {}, [(0, 0, origin)]
    while frontier:
        cost, hops, node = heapq.heappop(frontier)
        if node not in settled:
            settled[node] = (node, cost, hops)
            for target, weight in adjacency[node]:
                heapq.heappush(frontier, (cost + weight, hops + 1, target))
    return list(settled.values())


def test_station_pagerank_matches_stationary_distribution(spark, any_dir):
    expected = stationary_distribution(
        [(start, end, 1) for start, end, _ in get_inter_station_rides(any_dir)]
    )
    scores = dict(queries.station_pagerank(spark, any_dir).collect())
    assert scores == pytest.approx(expected, rel=0.001)
    assert sum(scores.values()) == pytest.approx(1 if expected else 0)


def test_pagerank_handles_chains_cycles_dangling_nodes_and_disconnected_components(
    spark,
):
    chain_into_cycle = [(node, node + 1, 1) for node in range(8)] + [(8, 6, 1)]
    edges_to_dangling_node = [(node, 20, node) for node in range(21, 60)]
    edges = [
        *chain_into_cycle,
        *edges_to_dangling_node,
        (70, 71, 1),
        (71, 70, 1000),
        (71, 72, 1),
    ]
    scores_df = pagerank(create_small_dataframe(spark, edges, EDGES))
    assert dict(scores_df.collect()) == pytest.approx(
        stationary_distribution(edges), rel=0.001
    )


def test_travel_times_match_dijkstra(spark, any_dir):
    durations = defaultdict(list)
    for start, end, seconds in get_inter_station_rides(any_dir):
        if 60 <= (seconds or 0) <= 86_400:
            durations[start, end].append(seconds)
    outbound_counts = Counter(
        start for start, end in durations for _ in durations[start, end]
    )
    edges = [
        (*route, statistics.median_low(seconds)) for route, seconds in durations.items()
    ]
    expected = (
        dijkstra(
            edges,
            min(
                outbound_counts,
                key=lambda station: (-outbound_counts[station], station),
            ),
        )
        if edges
        else []
    )
    assert_same_rows(queries.travel_time_from_hub(spark, any_dir), expected)


def test_shortest_paths_minimize_cost_and_break_ties_by_hop_count(spark):
    edges = [(node, node + 1, 2) for node in range(14)] + [
        (0, 14, 29),
        (0, 3, 6),
        (14, 15, 0),
        (15, 0, 1),
        (99, 0, 1),
    ]
    paths_df = shortest_paths(
        create_small_dataframe(spark, edges, EDGES), spark.range(1).toDF("node")
    )
    assert_same_rows(paths_df, dijkstra(edges, 0))


@pytest.mark.parametrize("rows_per_batch", ["7", "10000"])
def test_connected_components_of_long_chain_and_star_graph(
    spark, settings, rows_per_batch
):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch,
            ROWS_PER_SALT_SETTING: rows_per_batch,
        }
    )
    chain = random.Random(6).sample(range(300), 300)
    edges = [(a, b, 1) for a, b in zip(chain, chain[1:])] + [
        (399, spoke, 1) for spoke in range(300, 400)
    ] * 2
    components_df = connected_components(
        spark.range(402).toDF("node"),
        create_small_dataframe(spark, edges, EDGES).repartition(4),
    )
    assert dict(components_df.collect()) == {
        node: 0 if node < 300 else 300 if node < 400 else node for node in range(402)
    }
    # Size estimates that compound across iterations would stall the planner on longer chains.
    assert not re.search(
        r"sizeInBytes=[\d.]+E\+\d{3}", capture_explain(components_df, "cost")
    )


def test_aliases_link_transitively_only_by_frequent_shared_name_and_position(spark):
    station_variants = [
        ("c", "Old", 1.0, 3),
        ("b", "Old", 1.0, 3),
        ("b", "New", 2.0, 3),
        ("a", "New", 2.0, 3),
    ]
    station_variants += [
        ("rare", "Old", 1.0, 2),
        ("same name", "Old", 3.0, 3),
        ("same point", "Other", 1.0, 3),
    ]
    rides = [
        make_trip_record(
            "any",
            start_station_id=station,
            start_station_name=name,
            start_lat=lat,
            end_station_id=None,
        )
        for station, name, lat, ride_count in station_variants
        for _ in range(ride_count)
    ]
    singletons = [
        (station, station, 1) for station in ("rare", "same name", "same point")
    ]
    assert (
        sorted_rows(sites.group_station_aliases(make_dataframe(spark, rides)))
        == [(station, "a", 3) for station in "abc"] + singletons
    )


def test_hotspot_cells_connect_diagonally_but_not_across_antimeridian(spark):
    cells = [(5, 0), (6, -1), (7, 0), (7, 2), (20, 180), (21, -180)]
    rides = [
        make_trip_record(
            "any", end_station_id=None, end_lat=lat + 0.5, end_lng=float(lng)
        )
        for lat, lng in cells
    ]
    hotspots_df = sites.find_hotspots(
        make_dataframe(spark, rides), cells_per_degree=1, min_ends=1
    )
    assert_same_rows(
        hotspots_df["cell_lat", "cell_lng", "cells"],
        [(5, 0, 3), (7, 2, 1), (20, 180, 1), (21, -180, 1)],
    )
