"""Build the station, time, user and bike dimensions from deduplicated trips.

The station and time dimensions have two variants. The basic variant covers trip starts only and is what
the transform job writes. The conformed variant has one row per key and covers both ends of every ride, so
all foreign keys in the fact table resolve.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import calendar_parts, day_of_week, is_weekend
from tripmart.functions.geo import is_valid_point
from tripmart.functions.missing import fill_unknown
from tripmart.operators.absent import find_missing_timestamps
from tripmart.schema import SIDES, STATIONS_DIM, UNKNOWN
from tripmart.star.clean import fill_missing

# Placeholder attributes for every user and bike, since the source feed has no data on either.
USER_PLACEHOLDERS = {"birth_year": 1990, "gender": UNKNOWN}
BIKE_PLACEHOLDERS = {
    "bike_type": "classic",
    "manufacturer": UNKNOWN,
    "purchase_date": date(2020, 1, 1),
}


def station_columns(side: str) -> list[str]:
    """Return the trip column names for the ``start`` or ``end`` station, in the dimension's column order."""
    return [f"{side}_station_id", f"{side}_station_name", f"{side}_lat", f"{side}_lng"]


def unpivot_stations(
    rides: DataFrame, *extra_columns: str, sides: Iterable[str] = SIDES
) -> DataFrame:
    """Unpivot to one row per ride and side, using the station dimension's column names. Nulls are not filled."""
    station_structs = (
        F.struct(
            *(
                F.col(source).alias(name)
                for source, name in zip(station_columns(side), STATIONS_DIM.columns)
            )
        )
        for side in sides
    )
    return rides.select(F.inline(F.array(*station_structs)), *extra_columns)


def build_stations(trips: DataFrame) -> DataFrame:
    """Build the station dimension with one row per distinct start station id, name and coordinates."""
    return (
        fill_missing(trips.select(station_columns("start")))
        .toDF(*STATIONS_DIM.columns)
        .distinct()
    )


def build_conformed_stations(
    rides: DataFrame, sides: Iterable[str] = SIDES
) -> DataFrame:
    """Build one row per station id, with the name from its earliest ride and the mean of its valid coordinates."""
    is_known = F.col("station_id") != UNKNOWN
    has_location = is_known & is_valid_point("latitude", "longitude")
    # Pre-aggregate by name so that the pass over all rides stays a plain hash aggregation.
    stats_by_name = (
        unpivot_stations(rides, "started_at", sides=sides)
        .groupBy(
            fill_unknown("station_id").alias("id"),
            F.when(is_known, F.col("station_name")).alias("name"),
        )
        .agg(
            F.min("started_at").alias("first_seen"),
            F.count_if(has_location).alias("points"),
            *(
                F.sum(F.when(has_location, F.col(axis))).alias(axis)
                for axis in ("latitude", "longitude")
            ),
        )
    )
    name_sort_key = F.when(
        F.isnotnull("name"), F.struct(F.isnull("first_seen"), "first_seen", "name")
    )
    return stats_by_name.groupBy(F.col("id").alias("station_id")).agg(
        fill_unknown(F.min(name_sort_key)["name"]).alias("station_name"),
        *(
            F.zeroifnull(F.try_divide(F.sum(axis), F.sum("points"))).alias(axis)
            for axis in ("latitude", "longitude")
        ),
    )


def _add_time_attributes(times: DataFrame) -> DataFrame:
    weekday_columns = {
        "day_of_week": day_of_week("time_id"),
        "is_weekend": is_weekend("time_id"),
    }
    return times.toDF("time_id").withColumns(
        {**calendar_parts("time_id"), **weekday_columns}
    )


def build_times(trips: DataFrame) -> DataFrame:
    """Build one row of calendar attributes per distinct start time, including null."""
    return _add_time_attributes(trips.select("started_at").distinct())


def build_conformed_times(
    rides: DataFrame, sides: Iterable[str] = SIDES, known: DataFrame | None = None
) -> DataFrame:
    """Build one row per distinct non-null start or end time, excluding timestamps already in ``known``."""
    times = rides.select(F.explode(F.array(*(SIDES[side] for side in sides))))
    return _add_time_attributes(
        times.dropna().distinct()
        if known is None
        else find_missing_timestamps(times, known)
    )


def _build_placeholder_dimension(
    trips: DataFrame, key: str, attributes: dict
) -> DataFrame:
    return trips.select(
        F.col("ride_id").alias(key),
        *(F.lit(value).alias(name) for name, value in attributes.items()),
    )


def build_users(trips: DataFrame) -> DataFrame:
    """Build one placeholder user per trip. Trips are already deduplicated, so no shuffle is needed."""
    return _build_placeholder_dimension(trips, "user_id", USER_PLACEHOLDERS)


def build_bikes(trips: DataFrame) -> DataFrame:
    """Build one placeholder bike per trip."""
    return _build_placeholder_dimension(trips, "bike_id", BIKE_PLACEHOLDERS)
