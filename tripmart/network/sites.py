"""Location analyses: station alias resolution and dockless hotspot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geo import grid_index, is_valid_point
from tripmart.operators.graph.components import connected_components
from tripmart.operators.joins import skew_safe_join, with_group_size
from tripmart.reports.places import dockless_ends
from tripmart.star.dimensions import unpivot_stations
from tripmart.storage.scratch import checkpoint


def group_station_aliases(rides: DataFrame, min_occurrences: int = 3) -> DataFrame:
    """Map each station id to a canonical id: the smallest id that refers to the same dock.

    Ids are aliases if each appears at least ``min_occurrences`` times with the same match key (name and exact
    coordinates). Each id is linked only to the smallest id for that key, which avoids pairwise edges.
    """
    match_cols = ["station_name", "latitude", "longitude"]
    is_candidate = (
        (F.col("count") >= min_occurrences)
        & F.isnotnull("station_name")
        & is_valid_point("latitude", "longitude")
    )
    stations = checkpoint(
        unpivot_stations(rides)
        .filter("station_id IS NOT NULL")
        .groupBy("station_id", *match_cols)
        .count()
        .select(
            F.col("station_id").alias("source"),
            *(F.when(is_candidate, F.col(name)).alias(name) for name in match_cols),
        )
        .distinct()
    )
    candidates = stations.dropna()
    edges = skew_safe_join(
        candidates,
        candidates.groupBy(match_cols).agg(F.min("source").alias("target")),
        match_cols,
    )
    groups = connected_components(
        stations.selectExpr("source AS node").distinct(), edges
    )
    return with_group_size(
        groups.toDF("station_id", "canonical_id"), "canonical_id", "group_size"
    )


def find_hotspots(
    rides: DataFrame, cells_per_degree: int = 1024, min_ends: int = 5
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_ends`` dockless drop-offs each, keyed by the smallest cell."""
    # Cell ids are in row-major order. A padding column prevents adjacency from wrapping around to the next row.
    row_length = 360 * cells_per_degree + 2
    dense_cells = checkpoint(
        dockless_ends(rides)
        .groupBy(
            grid_index("latitude", cells_per_degree).alias("cell_lat"),
            grid_index("longitude", cells_per_degree).alias("cell_lng"),
        )
        .agg(
            F.count("*").alias("ends"),
            *(F.sum(axis).alias(axis) for axis in ("latitude", "longitude")),
        )
        .filter(F.col("ends") >= min_ends)
        .withColumn("node", F.col("cell_lat") * row_length + F.col("cell_lng"))
    )
    forward_neighbours = F.array(
        *(
            F.col("node") + offset
            for offset in (1, row_length - 1, row_length, row_length + 1)
        )
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("source"), F.explode(forward_neighbours).alias("target")
    )
    edges = candidate_edges.join(
        dense_cells.selectExpr("node AS target"), "target", "left_semi"
    )
    return (
        connected_components(dense_cells, edges)
        .groupBy("component")
        .agg(
            *(
                F.min_by(index, "node").alias(index)
                for index in ("cell_lat", "cell_lng")
            ),
            F.count("*").alias("cells"),
            F.sum("ends").alias("ends"),
            *(
                (F.sum(axis) / F.sum("ends")).alias(axis)
                for axis in ("latitude", "longitude")
            ),
        )
        .drop("component")
    )
