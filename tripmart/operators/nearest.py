"""Exact nearest-site search within a radius, using equi-joins on a grid that is refined where sites are dense.

The grid consists of cubic cells in the 3D space around the unit sphere, so the poles and the date line need no
special handling. Each cell has a list of candidate sites that could be nearest to a point inside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from tripmart.operators.joins import Lookup
from tripmart.storage.scratch import checkpoint

_CELL_COLUMNS = ("_x", "_y", "_z")
_SITE_POSITION = ("_site_lat", "_site_lng")

# Dense cells are split into this many subcells per axis, down to a cell size of about a centimetre.
_SPLITS_PER_AXIS = 4
_MIN_CELL_SIZE = 1e-5 / EARTH_RADIUS_KM
# Tolerance for floating-point error in distance comparisons (well under a micrometre).
_EPSILON = 1e-14


def find_nearest_site(
    points: DataFrame,
    point_id: str,
    sites: DataFrame,
    site_id: str,
    radius_m: float,
    sites_per_cell: int = 256,
) -> DataFrame:
    """Return each ``point_id`` with its nearest ``site_id`` and ``distance_m``, or nulls if none is within the radius.

    Both inputs must have valid ``latitude`` and ``longitude``. Ties go to the smallest site ID. Each point is
    compared with its cell's candidate sites, and cells with more than ``sites_per_cell`` candidates are
    subdivided recursively. This threshold only affects performance, never the result.
    """
    # A chord is never longer than its arc, so a site within the radius is in the point's cell or an adjacent one.
    cell_size = radius_m / 1000 / EARTH_RADIUS_KM
    cell_sites = sites.groupBy("latitude", "longitude").agg(
        F.min(site_id).alias(site_id)
    )
    for axis, index in _cell_coordinates(cell_size).items():
        cell_sites = cell_sites.withColumn(
            axis, F.explode(F.sequence(index - 1, index + 1))
        )
    cell_sites = cell_sites.toDF(*_SITE_POSITION, site_id, *_CELL_COLUMNS)

    candidates = reduce(
        DataFrame.unionByName,
        _generate_candidates(points, cell_sites, cell_size, sites_per_cell),
    )
    distance_m = haversine_km("latitude", "longitude", *_SITE_POSITION) * 1000
    match_in_radius = F.when(
        F.col("distance_m") <= radius_m, F.struct("distance_m", site_id)
    )
    return (
        candidates.select(point_id, site_id, distance_m.alias("distance_m"))
        .groupBy(point_id)
        .agg(F.min(match_in_radius).alias("best"))
        .select(point_id, f"best.{site_id}", "best.distance_m")
    )


def _cell_coordinates(cell_size: float) -> dict[str, Column]:
    return {
        axis: F.floor(value / cell_size)
        for axis, value in zip(_CELL_COLUMNS, unit_vector("latitude", "longitude"))
    }


def _generate_candidates(
    points: DataFrame, cell_sites: DataFrame, cell_size: float, sites_per_cell: int
) -> Iterator[DataFrame]:
    """Yield point-site candidate pairs at each grid level, for the cells that need no further subdivision."""
    while True:
        site_lookup = Lookup(cell_sites)
        points = points.withColumns(_cell_coordinates(cell_size))
        dense_cells = Lookup(
            site_lookup.table.groupBy(*_CELL_COLUMNS)
            .count()
            .filter(F.col("count") > sites_per_cell)
        )
        if dense_cells.is_empty or cell_size < _MIN_CELL_SIZE:
            yield site_lookup.join_to(points, _CELL_COLUMNS)
            return
        yield site_lookup.join_to(
            dense_cells.not_matching(points, _CELL_COLUMNS), _CELL_COLUMNS
        )

        points = checkpoint(dense_cells.matching(points, _CELL_COLUMNS))
        cell_size = cell_size / _SPLITS_PER_AXIS
        cell_sites = _assign_sites_to_subcells(site_lookup.table, points, cell_size)


def _assign_sites_to_subcells(
    cell_sites: DataFrame, points: DataFrame, subcell_size: float
) -> DataFrame:
    """Assign each cell's candidate sites to those of its subcells that contain a point.

    A site is pruned from a subcell if the entire subcell is nearer to the site closest to its centre (the
    filtering step of Kanungo et al., 2002). The difference between the two squared distances is linear in the
    point, so within the subcell it decreases by at most ``subcell_size`` times the L1 distance between the sites.
    """
    subcell_cols = {
        f"{axis}_part": index for axis, index in _cell_coordinates(subcell_size).items()
    }
    subcells = Lookup(
        points.withColumns(subcell_cols)
        .select(*_CELL_COLUMNS, *subcell_cols)
        .distinct()
    )

    offsets = {
        f"{axis}_offset": value - (F.col(f"{axis}_part") + 0.5) * subcell_size
        for axis, value in zip(_CELL_COLUMNS, unit_vector(*_SITE_POSITION))
    }
    dist_sq = sum(F.col(name) ** 2 for name in offsets)
    pairs = (
        subcells.join_to(cell_sites, _CELL_COLUMNS, "inner")
        .withColumns(offsets)
        .withColumn("_squared", dist_sq)
    )

    distances = F.struct(
        *(F.col(name).alias(f"_closest{name}") for name in ("_squared", *offsets))
    )
    closest = Lookup(
        pairs.groupBy(*subcell_cols)
        .agg(F.min(distances).alias("closest"))
        .select(*subcell_cols, "closest.*")
    )
    l1_distance = sum(F.abs(F.col(name) - F.col(f"_closest{name}")) for name in offsets)
    return (
        closest.join_to(pairs, list(subcell_cols), "inner")
        .filter(
            F.sqrt("_squared")
            <= F.sqrt(F.col("_closest_squared") + subcell_size * l1_distance) + _EPSILON
        )
        .withColumns({axis: F.col(f"{axis}_part") for axis in _CELL_COLUMNS})
        .select(cell_sites.columns)
    )
