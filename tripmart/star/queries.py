"""Queries that compute the star schema tables from the raw inputs in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.tables import read_table
from tripmart.star import dimensions, weather
from tripmart.star.assemble import build_conformed_star, flatten
from tripmart.star.clean import clean, read_rides, read_trips
from tripmart.star.dimensions import station_columns
from tripmart.star.fact import build_fact
from tripmart.star.history import (
    STATION_NAME_HISTORY,
    build_name_history,
    with_effective_station_name,
)
from tripmart.storage.scratch import stage
from tripmart.storage.warehouse import Warehouse


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per trip, with its user type, duration, calendar parts and distance.

    Deduplication keeps the record that sorts first for each id, so the result is consistent across runs and tables.
    Missing stations are filled with ``Unknown`` and missing coordinates with 0 only after deduplication.
    """
    return clean(read_trips(spark, data_dir))


def trips_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table, with one row per ride.

    Each row holds the ride's station, time, user and bike foreign keys, plus its duration, distance and user type.
    Anomalous rides are kept unchanged; ``implausible_trips`` reports them.
    """
    return build_fact(read_rides(spark, data_dir))


def stations_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct combination of start station id, name and coordinates.

    This is the transform job's output, in which an id has a row for every spelling and position. For one row per
    id, see ``stations_dim_conformed``.
    """
    return dimensions.build_stations(
        read_trips(spark, data_dir, *station_columns("start"))
    )


def stations_dim_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row for every station id referenced by the fact table.

    Each station gets the name from its earliest ride and the mean of its valid coordinates. Stations that appear
    only as end stations are included, so joining on either station key neither drops nor duplicates rides.
    """
    rides = read_rides(
        spark,
        data_dir,
        "started_at",
        *station_columns("start"),
        *station_columns("end"),
    )
    return dimensions.build_conformed_stations(rides)


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar parts, ISO weekday and weekend flag for each start time.

    This is the transform job's output. Trips without a start time share one row with a null key.
    """
    return dimensions.build_times(read_trips(spark, data_dir, "started_at"))


def time_dim_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row for every timestamp referenced by the fact table.

    Unlike ``time_dim``, it also covers end times and has no null key, so both time foreign keys resolve.
    """
    return dimensions.build_conformed_times(
        read_rides(spark, data_dir, "started_at", "ended_at")
    )


def users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one placeholder user per trip.

    The source feed has no rider data. This table completes the star schema so that real users can be added later.
    """
    return dimensions.build_users(read_trips(spark, data_dir, "ride_id"))


def bikes_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one placeholder bike per trip.

    The source feed has no bike ids. This table completes the star schema so that real bikes can be added later.
    """
    return dimensions.build_bikes(read_trips(spark, data_dir, "ride_id"))


def weather_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather at each start time, falling back to defaults when no observation is available.

    Each start time uses the earliest valid response for its hour and the grid cell where its trip starts.
    """
    trips = read_trips(spark, data_dir, *weather.START_COLUMNS)
    return weather.build_weather(trips, weather.read_weather_lookup(spark, data_dir))


def time_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the time and weather dimensions, returning one row per non-null start time.

    Dashboards can then filter on calendar and weather attributes with a single join to the fact table.
    """
    trips = stage(
        read_trips(spark, data_dir, *weather.START_COLUMNS).drop("ride_id"), "starts"
    )
    weather_conditions = weather.build_weather(
        trips, weather.read_weather_lookup(spark, data_dir)
    )
    return dimensions.build_times(trips).join(weather_conditions, "time_id")


def trips_star_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized dashboard dataset: each ride with its station, time, user and bike attributes.

    Joins the fact table to the conformed dimensions, for tools that work best on one flat table.
    """
    return flatten(
        build_conformed_star(stage(read_rides(spark, data_dir), "rides"), weather=None)
    )


def station_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the SCD Type 2 history of station names.

    A version starts when a station's most frequent daily name changes, and is valid until the next version.
    """
    history = build_name_history(
        read_rides(
            spark, data_dir, "started_at", "start_station_name", "start_station_id"
        )
    )
    return Warehouse.at(spark, output).publish({STATION_NAME_HISTORY: history})[
        STATION_NAME_HISTORY
    ]


def trips_with_station_name_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride with its start station's name as of the trip date.

    Historical reports keep the names in effect at the time, and one-off misspellings are replaced.
    """
    rides = stage(
        read_rides(
            spark, data_dir, "started_at", "start_station_name", "start_station_id"
        ),
        "rides",
    )
    return with_effective_station_name(rides, build_name_history(rides))


def parse_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored weather API response into typed columns and an outcome.

    The outcome is ``ok``, ``failed`` or ``malformed``. It distinguishes a measured 0 degrees from the default of 0.
    """
    return weather.parse_responses(
        read_table(spark, data_dir, "weather_responses")
    ).drop("latitude", "longitude")


def weather_lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours and grid cells for which weather still has to be fetched.

    Each row counts its pending trip starts and failed attempts, so a fetcher can make one request per row,
    prioritized by demand, instead of one per trip.
    """
    trips = read_trips(spark, data_dir, *weather.START_COLUMNS)
    return weather.find_pending_lookups(
        trips, read_table(spark, data_dir, "weather_responses")
    )


def trips_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to the latest weather observation in its start grid cell, with a three-hour lookback.

    This as-of join covers gaps in the feed and never uses observations from after the start time. Rides without
    a matching observation get nulls.
    """
    rides = read_rides(spark, data_dir, *weather.START_COLUMNS)
    return weather.with_latest_weather(
        rides, weather.read_observations(spark, data_dir)
    )
