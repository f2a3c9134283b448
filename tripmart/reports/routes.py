"""Reports on origin-destination flows between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import DAY
from tripmart.functions.missing import fill_unknown
from tripmart.functions.trips import (
    ROUTE,
    duration_seconds,
    is_subscriber,
    links_two_stations,
)
from tripmart.operators.dedup import top_n_per_key
from tripmart.operators.quantiles import nearest_rank, with_cumulative_counts


def route_counts(rides: DataFrame) -> DataFrame:
    """Count ``trips`` per origin-destination pair, excluding round trips and unknown stations."""
    return (
        rides.filter(links_two_stations())
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("trips"))
    )


def origin_destination_matrix(rides: DataFrame) -> DataFrame:
    """Compute total, subscriber and reverse trip counts and the median duration per origin-destination pair.

    Rides are pre-aggregated by route and duration in whole seconds (up to one day), which bounds the rows per route.
    Both directions go to the same partition, so the median and the reverse count share one shuffle.
    """
    pair_cols = ["lesser_id", "greater_id"]
    valid_duration = F.when(F.col("duration").between(0, DAY), F.col("duration"))
    histogram = (
        rides.withColumn("duration", duration_seconds())
        .groupBy(
            *(fill_unknown(name).alias(name) for name in ROUTE),
            valid_duration.alias("seconds"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_subscriber()).alias("subscriber_trips"),
            F.count(valid_duration).alias("occurrences"),
        )
        .withColumns({"lesser_id": F.least(*ROUTE), "greater_id": F.greatest(*ROUTE)})
        .repartition(*pair_cols)
    )
    routes = (
        with_cumulative_counts(histogram, [*pair_cols, *ROUTE], "seconds")
        .groupBy(*pair_cols, *ROUTE)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("subscriber_trips").alias("subscriber_trips"),
            nearest_rank("seconds", 50).alias("median_seconds"),
        )
    )
    bidirectional_trips = F.sum("trips").over(Window.partitionBy(pair_cols))
    reverse_trips = bidirectional_trips - F.when(
        links_two_stations(), F.col("trips")
    ).otherwise(0)
    return routes.select(
        *ROUTE,
        "trips",
        "subscriber_trips",
        reverse_trips.alias("reverse_trips"),
        "median_seconds",
    )


def top_destinations(rides: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each station's ``top_n`` destinations, with their share of its rides to other stations."""
    routes = route_counts(rides)
    outbound_totals = routes.groupBy("start_station_id").agg(
        F.sum("trips").alias("outbound")
    )
    top_routes = top_n_per_key(
        routes,
        ["start_station_id"],
        [F.desc("trips"), "end_station_id"],
        top_n,
        "position",
    )
    return top_routes.join(outbound_totals, "start_station_id").selectExpr(
        "start_station_id",
        "position",
        "end_station_id",
        "trips",
        "trips / outbound AS share",
    )
