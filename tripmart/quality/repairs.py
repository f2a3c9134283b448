"""Repairs for two data quality issues the transform does not correct: misaligned columns and missing coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.csv_fields import (
    header_names,
    is_blank,
    split_fields,
    typed_trip_columns,
)
from tripmart.functions.geo import is_valid_point
from tripmart.functions.trips import POINTS, distance_km, has_valid_point
from tripmart.operators.dedup import least_row
from tripmart.operators.joins import Lookup
from tripmart.schema import SIDES, TRIP_FIELDS
from tripmart.star.dimensions import unpivot_stations


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines into typed trip rows, resolving column positions from each file's header.

    A column missing from the header falls back to its schema position, so renamed columns are still read; it is
    null if the header assigns that position to another trip column. A first line that contains no trip column
    names is treated as data.
    """
    expected_names = F.lit(list(TRIP_FIELDS))

    def resolve_index(name: str, default_index: int) -> Column:
        header_overrides = F.array_contains("names", name) | F.get(
            "names", default_index
        ).isin(*TRIP_FIELDS)
        return F.when(
            header_overrides, F.array_position("names", name).cast("int") - 1
        ).otherwise(default_index)

    column_indexes = (
        lines.filter("line_no = 1")
        .select("file_name", header_names("line_text").alias("names"))
        .filter(F.arrays_overlap("names", expected_names))
        .select(
            "file_name",
            *(
                resolve_index(name, i).alias(f"at_{name}")
                for i, name in enumerate(TRIP_FIELDS)
            ),
        )
    )
    raw_values = [
        F.get("fields", F.coalesce(f"at_{name}", F.lit(i)))
        for i, name in enumerate(TRIP_FIELDS)
    ]
    has_no_header = F.isnull("at_ride_id")
    return (
        Lookup(column_indexes)
        .join_to(lines.filter(~is_blank("line_text")), ["file_name"])
        .filter((F.col("line_no") > 1) | has_no_header)
        .withColumn("fields", split_fields("line_text"))
        .select("file_name", *typed_trip_columns(raw_values))
    )


def get_modal_positions(rides: DataFrame) -> DataFrame:
    """Return each station's most frequent coordinates across starts and ends, breaking ties by lowest value."""
    points = unpivot_stations(rides).filter(
        F.isnotnull("station_id") & is_valid_point("latitude", "longitude")
    )
    counts = points.groupBy("station_id", "latitude", "longitude").count()
    return least_row(counts, ["station_id"], prefer=[F.desc("count")]).drop("count")


def impute_coordinates(rides: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the rides with an invalid start or end point, imputing it from the corresponding station's position.

    ``positions`` has a ``station_id``, ``latitude`` and ``longitude`` per station. ``start_source`` and
    ``end_source`` are ``reported``, ``station`` or ``missing``. If a point cannot be imputed, its coordinates
    and the trip distance are null.
    """
    station_lookup = Lookup(positions.select("station_id", "latitude", "longitude"))
    imputed = invalid_rides = rides.filter(
        ~(has_valid_point("start") & has_valid_point("end"))
    )
    for side in SIDES:
        is_reported, join_key = has_valid_point(side), f"{side}_station_id"
        source = (
            F.when(is_reported, "reported")
            .when(F.isnotnull("lat"), "station")
            .otherwise("missing")
        )
        coordinates = {
            f"{side}_{axis}": F.when(is_reported, F.col(f"{side}_{axis}")).otherwise(
                F.col(axis)
            )
            for axis in ("lat", "lng")
        }
        joined = station_lookup.renamed(join_key, "lat", "lng").join_to(
            imputed, [join_key], counted=invalid_rides
        )
        imputed = joined.withColumns({**coordinates, f"{side}_source": source}).drop(
            "lat", "lng"
        )
    return imputed.withColumnRenamed("ride_id", "trip_id").select(
        "trip_id",
        *POINTS,
        "start_source",
        "end_source",
        distance_km().alias("trip_distance_km"),
    )
