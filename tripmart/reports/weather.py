"""Reports on ridership by weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import is_weekend
from tripmart.functions.trips import is_subscriber
from tripmart.operators.joins import Lookup
from tripmart.star.weather import (
    SLOT_KEY,
    START_COLUMNS,
    slot_columns,
    select_trip_starts,
    with_start_weather,
)


def trips_by_condition(rides: DataFrame, slots: DataFrame) -> DataFrame:
    """Compute rides per observed slot by weather condition and weekend flag, including slots without rides."""
    demand = (
        rides.withColumns(slot_columns(*START_COLUMNS))
        .groupBy(*SLOT_KEY)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_subscriber()).alias("subscriber_trips"),
        )
    )
    return (
        slots.join(demand, list(SLOT_KEY), "left")
        .groupBy("weather_condition", is_weekend("hour_start").alias("is_weekend"))
        .agg(
            F.count("*").alias("slots"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("trips", "subscriber_trips")
            ),
        )
        .withColumn("trips_per_slot", F.expr("trips / slots"))
    )


def daily_weather(rides: DataFrame, weather: Lookup) -> DataFrame:
    """Compute daily ride counts (total, with known weather, with precipitation) and ride-weighted mean temperature.

    As in the weather dimension, rides with the same start time use the weather at their minimum (lat, lng).
    Unlike in the dimension, missing weather stays null, so the default of 0 degrees cannot bias the mean.
    """
    start_times = (
        select_trip_starts(rides)
        .groupBy("started_at")
        .agg(
            F.count("*").alias("rides"),
            F.min(F.struct("start_lat", "start_lng")).alias("place"),
        )
        .select("started_at", "rides", "place.*")
    )
    trips_with_weather = F.sum(
        F.when(F.isnotnull("response_id"), F.col("rides")).otherwise(0)
    )
    return (
        with_start_weather(start_times, weather)
        .groupBy(
            F.to_date("started_at").alias("trip_date"),
            is_weekend("started_at").alias("is_weekend"),
        )
        .agg(
            F.sum("rides").alias("trips"),
            trips_with_weather.alias("trips_with_weather"),
            F.sum(
                F.when(F.col("precipitation_mm") > 0, F.col("rides")).otherwise(0)
            ).alias("wet_trips"),
            F.try_divide(
                F.expr("sum(temperature_c * rides)"), trips_with_weather
            ).alias("avg_temperature_c"),
        )
    )
