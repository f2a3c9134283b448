"""Station demand reports: rankings, flows, idle gaps and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    DAY,
    MINUTE,
    timestamp_literal,
    month_label,
    month_start,
    time_bucket,
)
from tripmart.functions.missing import fill_unknown
from tripmart.operators.joins import skew_safe_join
from tripmart.star.events import select_departures, build_dock_events
from tripmart.storage.scratch import checkpoint

# Trackers whose clock was reset report timestamps before this cutoff.
FIRST_PLAUSIBLE_TIME = "2000-01-01"


def busiest_start_stations(rides: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` stations by departures, breaking ties by lowest ID. Also accepts the fact table."""
    order = [F.desc("trips"), "start_station_id"]
    per_station = rides.groupBy(
        fill_unknown("start_station_id").alias("start_station_id")
    )
    top_stations = (
        per_station.agg(F.count("*").alias("trips")).orderBy(order).limit(top_n)
    )
    return top_stations.withColumn(
        "position", F.row_number().over(Window.orderBy(order))
    )


def monthly_ranking(rides: DataFrame) -> DataFrame:
    """Compute each station's monthly departures, share, rank and month-over-month rank gain.

    Ranks are computed over each month's distinct departure counts (at most sqrt(2n) for n rides),
    so no single task sorts all of a month's stations.
    """
    monthly_counts = checkpoint(
        select_departures(rides)
        .groupBy(month_start("started_at").alias("month"), "station_id")
        .agg(F.count("*").alias("trips"))
    )
    month_window = Window.partitionBy("month")
    higher_ranked_count = F.sum("count").over(
        month_window.orderBy(F.desc("trips"))
    ) - F.col("count")
    ranks = (
        monthly_counts.groupBy("month", "trips")
        .count()
        .select(
            "month",
            "trips",
            (F.col("trips") / F.expr("sum(trips * count)").over(month_window)).alias(
                "share"
            ),
            (higher_ranked_count + 1).cast("int").alias("station_rank"),
        )
    )
    month_number = F.year("month") * 12 + F.month("month")
    previous_month_window = (
        Window.partitionBy("station_id").orderBy(month_number).rangeBetween(-1, -1)
    )
    return skew_safe_join(monthly_counts, ranks, ["month", "trips"]).select(
        month_label("month").alias("start_month"),
        "station_id",
        "trips",
        "share",
        "station_rank",
        (
            F.max("station_rank").over(previous_month_window) - F.col("station_rank")
        ).alias("rank_gain"),
    )


def rebalancing_need(rides: DataFrame) -> DataFrame:
    """Compute each station's daily flows and the bikes and free docks needed at midnight to serve them.

    The running balance is computed in two stages, within each minute and then across the minute totals,
    so no single task sorts a full day of events for a busy station.
    """
    totals = [
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
    ]
    net_flow = F.col("arrivals") - F.col("departures")
    minute_flows = (
        build_dock_events(rides)
        .groupBy("station_id", "event_at")
        .agg(
            F.count_if(~F.col("is_arrival")).alias("departures"),
            F.count_if("is_arrival").alias("arrivals"),
        )
        .withColumn("minute", time_bucket("event_at", MINUTE))
        .withColumn(
            "balance",
            F.sum(net_flow).over(
                Window.partitionBy("minute", "station_id").orderBy("event_at")
            ),
        )
        .groupBy("minute", "station_id", F.to_date("event_at").alias("flow_date"))
        .agg(
            *totals, F.min("balance").alias("lowest"), F.max("balance").alias("highest")
        )
    )
    running_day_window = Window.partitionBy("station_id", "flow_date").orderBy("minute")
    return (
        minute_flows.withColumn(
            "opening", F.sum(net_flow).over(running_day_window) - net_flow
        )
        .groupBy("station_id", "flow_date")
        .agg(
            *totals,
            F.sum(net_flow).alias("net_flow"),
            F.expr("greatest(0, -min(opening + lowest)) AS bikes_needed"),
            F.expr("greatest(0, max(opening + highest)) AS docks_needed"),
        )
    )


def idle_gaps(rides: DataFrame, min_seconds: int = 2 * DAY) -> DataFrame:
    """Find gaps of at least ``min_seconds`` between consecutive departures from a station.

    Such a gap cannot fit inside a ``min_seconds`` bucket, so only each bucket's first and last departures are kept.
    """
    bucket_bounds = (
        select_departures(rides)
        .filter(F.col("started_at") >= timestamp_literal(FIRST_PLAUSIBLE_TIME))
        .groupBy("station_id", time_bucket("started_at", min_seconds))
        .agg(
            F.min("started_at").alias("idle_until"),
            F.max("started_at").alias("last_departure"),
        )
    )
    previous_departure = F.lag("last_departure").over(
        Window.partitionBy("station_id").orderBy("idle_until")
    )
    return (
        bucket_bounds.select(
            "station_id", previous_departure.alias("idle_from"), "idle_until"
        )
        .withColumn("idle_seconds", F.expr("CAST(idle_until - idle_from AS BIGINT)"))
        .filter(F.col("idle_seconds") >= min_seconds)
    )


def daily_departures(rides: DataFrame) -> DataFrame:
    """Count ``trips`` per ``station_id`` and ``trip_date``, omitting days without departures."""
    per_station_day = select_departures(rides).groupBy(
        "station_id", F.to_date("started_at").alias("trip_date")
    )
    return per_station_day.agg(F.count("*").alias("trips"))


def demand_anomalies(
    rides: DataFrame, days: int = 28, min_active_days: int = 14, z_threshold: int = 3
) -> DataFrame:
    """Find days when a station's departures are more than ``z_threshold`` standard deviations from its mean.

    The baseline covers the preceding ``days`` days. The comparison uses exact integer arithmetic, so
    floating-point error never flags a day that is exactly at the threshold.
    """
    baseline_window = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("trip_date"))
        .rangeBetween(-days, -1)
    )
    trips = F.col("trips").cast("decimal(13,0)")
    total = F.sum(trips).over(baseline_window)
    # "excess" is days * (trips - mean), and "spread" is days**2 * variance.
    scaled_stats = daily_departures(rides).withColumns(
        {
            "active_days": F.count("*").over(baseline_window),
            "total": total.cast("double"),
            "excess": trips * days - total,
            "spread": F.sum(trips * trips).over(baseline_window) * days - total * total,
        }
    )
    is_anomaly = f"active_days >= {min_active_days} AND spread > 0 AND excess * excess > {z_threshold**2} * spread"
    return scaled_stats.filter(is_anomaly).select(
        "station_id",
        "trip_date",
        "trips",
        (F.col("total") / days).alias("baseline_mean"),
        (F.sqrt("spread") / days).alias("baseline_sd"),
        (F.col("excess") / F.sqrt("spread")).alias("z_score"),
    )
