"""Build the trip fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.trips import distance_km, stored_duration_seconds, user_type
from tripmart.schema import TRIPS_FACT
from tripmart.star.clean import fill_missing


def build_fact(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one fact row per ride, with columns in warehouse order followed by ``extra_columns``.

    The source feed has no rider or bike ids, so ``ride_id`` is also used as the user and bike key.
    """
    rides = fill_missing(trips.filter("ride_id IS NOT NULL"))
    derived_columns = {
        **dict.fromkeys(("trip_id", "user_id", "bike_id"), rides["ride_id"]),
        "start_time_id": rides["started_at"],
        "end_time_id": rides["ended_at"],
        "trip_duration_seconds": stored_duration_seconds(),
        "trip_distance_km": distance_km(),
        "user_type": user_type(),
    }
    return rides.withColumns(derived_columns).select(
        *TRIPS_FACT.columns, *extra_columns
    )
