"""Geospatial reports on ride start and end locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geo import grid_index, haversine_km, is_valid_point
from tripmart.functions.trips import has_valid_point
from tripmart.operators.dedup import least_row
from tripmart.operators.joins import skew_safe_join
from tripmart.operators.nearest import find_nearest_site
from tripmart.storage.scratch import checkpoint


def _start_point_counts(rides: DataFrame) -> DataFrame:
    valid_starts = rides.filter(
        F.isnotnull("start_station_id") & has_valid_point("start")
    )
    counts = valid_starts.groupBy("start_station_id", "start_lat", "start_lng").count()
    return counts.toDF("station_id", "latitude", "longitude", "starts")


def _most_frequent_points(point_counts: DataFrame) -> DataFrame:
    return least_row(point_counts, ["station_id"], prefer=[F.desc("starts")]).drop(
        "starts"
    )


def station_positions(rides: DataFrame) -> DataFrame:
    """Return each start station's most frequent coordinates, since dock coordinates repeat while bike GPS is noisy."""
    return _most_frequent_points(_start_point_counts(rides))


def dockless_ends(rides: DataFrame) -> DataFrame:
    """Return ``trip_id``, ``latitude`` and ``longitude`` for rides with a valid end point but no end station."""
    dockless_rides = rides.filter(F.isnull("end_station_id") & has_valid_point("end"))
    return dockless_rides.selectExpr(
        "ride_id AS trip_id", "end_lat AS latitude", "end_lng AS longitude"
    )


def coordinate_drift(rides: DataFrame, threshold_m: float = 100) -> DataFrame:
    """Measure how far each station's reported start coordinates deviate from its most frequent position."""
    point_counts = checkpoint(_start_point_counts(rides))
    reported_points = point_counts.toDF(
        "station_id", "reported_lat", "reported_lng", "starts"
    )
    drift_m = (
        haversine_km("latitude", "longitude", "reported_lat", "reported_lng") * 1000
    )
    return (
        skew_safe_join(
            reported_points, _most_frequent_points(point_counts), ["station_id"]
        )
        .withColumn("drift_m", drift_m)
        .groupBy("station_id", "latitude", "longitude")
        .agg(
            F.sum("starts").alias("starts"),
            F.count("*").alias("distinct_points"),
            F.sum(
                F.when(F.col("drift_m") > threshold_m, F.col("starts")).otherwise(0)
            ).alias("far_starts"),
            F.max("drift_m").alias("max_drift_m"),
        )
    )


def snap_to_stations(rides: DataFrame, radius_m: float = 500) -> DataFrame:
    """Find the nearest station within the radius, and its distance, for each ride with a dockless end point."""
    return find_nearest_site(
        dockless_ends(rides),
        "trip_id",
        station_positions(rides),
        "station_id",
        radius_m,
    )


def density_grid(
    rides: DataFrame, zoom_levels: Sequence[int] = (16, 128, 1024)
) -> DataFrame:
    """Count starts and ends per grid cell at each zoom level (cells per degree, which must be a power of two).

    Points are aggregated once on the finest grid, then rolled up to the coarser grids.
    """
    if any(level.bit_count() != 1 for level in zoom_levels):
        raise ValueError(
            f"cells nest exactly only for powers of two, not for {zoom_levels}"
        )
    max_zoom = max(zoom_levels)
    base_counts = (
        rides.selectExpr(
            "stack(2, start_lat, start_lng, true, end_lat, end_lng, false) AS (lat, lng, is_start)"
        )
        .filter(is_valid_point("lat", "lng"))
        .groupBy(
            grid_index("lat", max_zoom).alias("cell_lat"),
            grid_index("lng", max_zoom).alias("cell_lng"),
        )
        .agg(
            F.count_if("is_start").alias("starts"),
            F.count_if(~F.col("is_start")).alias("ends"),
        )
    )
    cells = (
        F.expr(f"floor({axis} * cells_per_degree / {max_zoom}) AS {axis}")
        for axis in ("cell_lat", "cell_lng")
    )
    return (
        base_counts.withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *cells)
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
