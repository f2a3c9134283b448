"""Per-trip measures, defined as expressions over the raw trip columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.clock import epoch_seconds
from tripmart.functions.geo import haversine_km, is_valid_point

# Rider codes in the raw feed, and the corresponding user types in the warehouse.
MEMBER, CASUAL = "member", "casual"
SUBSCRIBER, CUSTOMER = "Subscriber", "Customer"

TIMES = ("started_at", "ended_at")
ROUTE = ("start_station_id", "end_station_id")
POINTS = ("start_lat", "start_lng", "end_lat", "end_lng")


def duration_seconds() -> Column:
    """Return end time minus start time, each floored to the second. Clock skew can make the result negative."""
    return epoch_seconds("ended_at") - epoch_seconds("started_at")


def stored_duration_seconds() -> Column:
    """Return the duration as stored in the fact table, or null if it overflows a 32-bit integer."""
    return duration_seconds().try_cast("int")


def is_subscriber() -> Column:
    """Return true only for an exact match on the member code. Other values and nulls count as customers."""
    return F.equal_null("member_casual", F.lit(MEMBER))


def user_type() -> Column:
    """Return ``Subscriber`` or ``Customer``, never null."""
    return F.when(is_subscriber(), SUBSCRIBER).otherwise(CUSTOMER)


def has_valid_point(endpoint: str) -> Column:
    """Return whether the trip's ``start`` or ``end`` coordinates are valid."""
    return is_valid_point(f"{endpoint}_lat", f"{endpoint}_lng")


def distance_km() -> Column:
    """Return the distance between the trip's endpoints without validating their coordinates."""
    return haversine_km("start_lat", "start_lng", "end_lat", "end_lng")


def measured_distance_km() -> Column:
    """Return the distance if both endpoints are valid, otherwise null."""
    return F.when(has_valid_point("start") & has_valid_point("end"), distance_km())


def links_two_stations() -> Column:
    """Return true if the start and end station ids are both non-null and differ."""
    return F.col("start_station_id") != F.col("end_station_id")
