"""Assemble the six star schema tables and denormalize them into a wide table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tripmart.functions.clock import truncate_to_hour
from tripmart.operators.joins import Lookup
from tripmart.schema import (
    BIKES_DIM,
    SIDES,
    STATIONS_DIM,
    TIME_DIM,
    TRIPS_FACT,
    USERS_DIM,
    WEATHER_DIM,
    Table,
)
from tripmart.star import dimensions
from tripmart.star.fact import build_fact
from tripmart.star.weather import build_weather
from tripmart.storage.writing import run_concurrently

Star = dict[Table, DataFrame]


def _assemble(
    trips: DataFrame, stations: DataFrame, times: DataFrame, weather: Lookup | None
) -> Star:
    return {
        STATIONS_DIM: stations,
        USERS_DIM: dimensions.build_users(trips),
        TIME_DIM: times,
        BIKES_DIM: dimensions.build_bikes(trips),
        **({WEATHER_DIM: build_weather(trips, weather)} if weather else {}),
        TRIPS_FACT: build_fact(trips),
    }


def build_star(trips: DataFrame, weather: Lookup | None) -> Star:
    """Build the transform job's output tables, omitting the weather dimension if ``weather`` is None.

    Every table reads ``trips``, so stage it first unless it is cheap to recompute.
    """
    return _assemble(
        trips, dimensions.build_stations(trips), dimensions.build_times(trips), weather
    )


def build_conformed_star(
    rides: DataFrame, weather: Lookup | None, sides: Collection[str] = SIDES
) -> Star:
    """Like :func:`build_star`, with one row per key in every table and dimensions covering ``sides``."""
    stations = dimensions.build_conformed_stations(rides, sides)
    return _assemble(
        rides, stations, dimensions.build_conformed_times(rides, sides), weather
    )


def flatten(star: Star) -> DataFrame:
    """Denormalize a conformed star schema to one row per fact row, with the attributes dashboards filter on.

    The ride id is also the user and bike key, so both joins share one shuffle of the narrow fact table. The time
    dimension is larger than the fact table, but the required attributes are constant within an hour, so it is
    reduced to a small hourly table. The hour and station join keys are skewed, so those joins use ``Lookup``.
    """
    fact = star[TRIPS_FACT].withColumns(
        {f"{side}_time_id": truncate_to_hour(f"{side}_time_id") for side in SIDES}
    )
    denormalized = (
        fact.drop("user_id", "bike_id", "trip_duration_seconds", "trip_distance_km")
        .join(
            star[USERS_DIM].withColumnRenamed("user_id", "trip_id"), "trip_id", "left"
        )
        .join(
            star[BIKES_DIM].selectExpr("bike_id AS trip_id", "bike_type"),
            "trip_id",
            "left",
        )
    )
    dims_by_key = {
        "time_id": star[TIME_DIM]
        .select(truncate_to_hour("time_id").alias("time_id"), "hour", "day_of_week")
        .distinct(),
        "station_id": star[STATIONS_DIM].select("station_id", "station_name"),
    }
    for key, lookup in run_concurrently(
        fact.sparkSession, lambda key: Lookup(dims_by_key[key]), dims_by_key
    ).items():
        for side in SIDES:
            side_lookup = lookup.renamed(
                *(f"{side}_{name}" for name in lookup.table.columns)
            )
            denormalized = side_lookup.join_to(
                denormalized, [f"{side}_{key}"], counted=fact
            )
    return denormalized.select(
        "trip_id",
        *(
            f"{side}_{name}"
            for side in SIDES
            for name in ("station_id", "station_name")
        ),
        *(f"{side}_{name}" for side in SIDES for name in ("hour", "day_of_week")),
        "birth_year",
        "gender",
        "bike_type",
        "user_type",
    )
