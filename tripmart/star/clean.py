"""Deduplicate and clean raw trip records."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import calendar_parts
from tripmart.functions.rules import any_of
from tripmart.functions.trips import (
    distance_km,
    duration_seconds,
    measured_distance_km,
    user_type,
)
from tripmart.operators.dedup import least_row
from tripmart.schema import SIDES, TRIP_FIELDS, UNKNOWN
from tripmart.sources.tables import read_table

# Defaults for missing start and end station values. For coordinates, NaN counts as missing.
FILL_VALUES = {
    f"{side}_{name}": value
    for side in SIDES
    for name, value in {
        "station_name": UNKNOWN,
        "station_id": UNKNOWN,
        "lat": 0.0,
        "lng": 0.0,
    }.items()
}


def select_dedup_columns(
    records: DataFrame, required_columns: Iterable[str] = TRIP_FIELDS
) -> DataFrame:
    """Select all columns up to and including the rightmost required column."""
    return records.select(
        records.columns[: max(map(records.columns.index, required_columns)) + 1]
    )


def unique_trips(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``ride_id``, keeping the record that sorts first when comparing columns left to right.

    Returns ``ride_id`` and the given columns, by default the 13 trip fields. Columns after the rightmost
    requested one would only break ties between identical output rows, so they are pruned from the scan
    and the shuffle.
    """
    output_columns = list(dict.fromkeys(["ride_id", *(columns or TRIP_FIELDS)]))
    return least_row(select_dedup_columns(records, output_columns), ["ride_id"]).select(
        output_columns
    )


def deduplicate_rides(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like :func:`unique_trips`, excluding records with a null ``ride_id``."""
    return unique_trips(records.filter("ride_id IS NOT NULL"), *columns)


def read_trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``trip_records`` and deduplicate it with :func:`unique_trips`."""
    return unique_trips(read_table(spark, data_dir, "trip_records"), *columns)


def read_rides(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``trip_records`` and deduplicate it with :func:`deduplicate_rides`."""
    return deduplicate_rides(read_table(spark, data_dir, "trip_records"), *columns)


def needs_filling() -> Column:
    """Return a predicate matching the trips that :func:`fill_missing` would change."""
    nan_checks = (
        F.isnan(name) for name, value in FILL_VALUES.items() if isinstance(value, float)
    )
    return any_of([*map(F.isnull, FILL_VALUES), *nan_checks])


def fill_missing(trips: DataFrame) -> DataFrame:
    """Fill missing values in whichever station and coordinate columns are present.

    Call this after deduplication, since filled values would change the sort order that decides which record is kept.
    """
    existing_columns = set(trips.columns)
    return trips.fillna(
        {name: value for name, value in FILL_VALUES.items() if name in existing_columns}
    )


def clean(
    trips: DataFrame, missing_points: Literal["zero", "null"] = "zero"
) -> DataFrame:
    """Fill missing values, recode the user type and add duration, calendar parts and distance.

    By default, distance is computed after filling, so a trip without end coordinates appears to end at
    (0, 0), thousands of kilometres away. ``missing_points="null"`` leaves such distances null.
    """
    derived_columns = {
        "member_casual": user_type(),
        "trip_duration_seconds": duration_seconds(),
        **calendar_parts("started_at", "start_"),
        **calendar_parts("ended_at", "end_"),
    }
    enriched_trips = trips.withColumns(derived_columns).withColumnRenamed(
        "member_casual", "user_type"
    )
    if missing_points == "zero":
        return fill_missing(enriched_trips).withColumn(
            "trip_distance_km", distance_km()
        )
    if missing_points == "null":
        return fill_missing(
            enriched_trips.withColumn("trip_distance_km", measured_distance_km())
        )
    raise ValueError(f"missing_points must be 'zero' or 'null', not {missing_points!r}")
