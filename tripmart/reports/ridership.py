"""Reports on ride volume over time."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    DAY,
    HOUR,
    day_of_week,
    epoch_seconds,
    from_epoch_seconds,
    truncate_to_hour,
    is_weekend,
    month_label,
    month_start,
)
from tripmart.functions.missing import fill_unknown
from tripmart.functions.trips import (
    CUSTOMER,
    ROUTE,
    SUBSCRIBER,
    TIMES,
    duration_seconds,
    is_subscriber,
    user_type,
)
from tripmart.operators.dedup import top_n_per_key
from tripmart.operators.literals import create_small_dataframe


def trips_per_period(rides: DataFrame) -> DataFrame:
    """Count rides per hour, day, month and year. Coarser grains are rolled up from the hourly counts."""
    hourly = (
        rides.filter("started_at IS NOT NULL")
        .groupBy(truncate_to_hour("started_at").alias("hour"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_subscriber()).alias("subscriber_trips"),
        )
    )
    day = F.to_date("hour")
    period_starts = {
        "hour": F.col("hour"),
        "day": day,
        "month": F.trunc(day, "month"),
        "year": F.trunc(day, "year"),
    }
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            start.cast("timestamp_ntz").alias("period_start"),
        )
        for grain, start in period_starts.items()
    )
    return (
        hourly.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.when(is_weekend("hour"), F.col("trips")).otherwise(0)).alias(
                "weekend_trips"
            ),
            F.sum("subscriber_trips").alias("subscriber_trips"),
        )
    )


def weekly_profile(rides: DataFrame) -> DataFrame:
    """Return each user type's ride count and share for all 168 hours of the week."""
    counts = (
        rides.filter("started_at IS NOT NULL")
        .groupBy(user_type(), day_of_week("started_at"), F.hour("started_at"))
        .count()
    )
    hour_spine = create_small_dataframe(
        rides.sparkSession,
        product((SUBSCRIBER, CUSTOMER), range(1, 8), range(24), [0]),
        "user_type string, day_of_week int, hour int, trips bigint",
    )
    user_type_total = F.sum("trips").over(Window.partitionBy("user_type"))
    return (
        hour_spine.union(counts)
        .groupBy("user_type", "day_of_week", "hour")
        .agg(F.expr("day_of_week >= 6 AS is_weekend"), F.sum("trips").alias("trips"))
        .withColumn("share", F.zeroifnull(F.try_divide("trips", user_type_total)))
    )


def daily_trend(rides: DataFrame) -> DataFrame:
    """Count daily rides per user type with a seven-day moving average, week-over-week change and month-to-date total.

    Window frames range over calendar days rather than rows, so a day without rides counts as zero.
    """
    daily = (
        rides.filter("started_at IS NOT NULL")
        .groupBy(
            user_type().alias("user_type"), F.to_date("started_at").alias("trip_date")
        )
        .agg(F.count("*").alias("trips"))
    )
    total_trips = F.sum("trips")
    date_window = Window.partitionBy("user_type").orderBy(F.unix_date("trip_date"))
    month_window = Window.partitionBy("user_type", month_start("trip_date")).orderBy(
        "trip_date"
    )
    trips_week_ago = total_trips.over(date_window.rangeBetween(-7, -7))
    return daily.withColumns(
        {
            "avg_7_days": total_trips.over(date_window.rangeBetween(-6, 0)) / 7,
            "week_change": (F.col("trips") - trips_week_ago) / trips_week_ago,
            "month_to_date": total_trips.over(month_window),
        }
    )


def cube_with_subtotals(rides: DataFrame) -> DataFrame:
    """Build a cube of ride counts and durations by month, user type and bike type, labelling subtotals ``ALL``.

    Rides are pre-aggregated so the cube expands only a few rows. Only durations from zero to one day are summed.
    """
    dimensions = ["start_month", "user_type", "rideable_type"]
    seconds = F.when(F.col("duration").between(0, DAY), F.col("duration"))
    pre_aggregated = (
        rides.select(
            month_start("started_at"),
            user_type(),
            fill_unknown("rideable_type"),
            duration_seconds(),
        )
        .toDF(*dimensions, "duration")
        .groupBy(dimensions)
        .agg(
            F.count("*").alias("trips"),
            F.count(seconds).alias("timed_trips"),
            F.sum(seconds).alias("ride_seconds"),
        )
        .withColumn("start_month", month_label("start_month"))
    )
    measures = ["trips", "timed_trips", "ride_seconds"]
    return (
        pre_aggregated.cube(dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in measures),
        )
        .fillna("ALL", subset=dimensions)
        .select("level", *dimensions, *measures)
    )


def fleet_usage(rides: DataFrame) -> DataFrame:
    """Compute active rides, ride seconds and peak concurrent rides within each clock hour.

    Rides of up to one day are split at hour boundaries, so the sweep line runs independently for each hour.
    Deltas are pre-aggregated per second, which limits each window partition to 3,601 rows.
    """
    intervals = rides.select(
        epoch_seconds("started_at").alias("began"),
        epoch_seconds("ended_at").alias("ended"),
    )
    hours = F.expr(
        f"explode(sequence(began - pmod(began, {HOUR}), ended - 1, {HOUR}L)) AS hour"
    )
    deltas = F.expr(
        f"stack(2, greatest(began - hour, 0), 1, least(ended - hour, {HOUR}), -1) AS (second_of_hour, change)"
    )
    return (
        intervals.filter(f"ended - began BETWEEN 1 AND {DAY}")
        .select("*", hours)
        .select("hour", deltas)
        .groupBy("hour", "second_of_hour")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("entering"),
        )
        .withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy("hour").orderBy("second_of_hour")),
        )
        .groupBy("hour")
        .agg(
            F.sum("entering").alias("active_rides"),
            F.expr("-sum(change * second_of_hour) AS ride_seconds"),
            F.max("under_way").alias("peak_rides"),
        )
        .select(
            from_epoch_seconds("hour").alias("hour_start"),
            "active_rides",
            "ride_seconds",
            "peak_rides",
        )
    )


def stratified_sample(rides: DataFrame, rows_per_stratum: int = 5) -> DataFrame:
    """Sample rides deterministically by taking the lowest SHA-256 ride ID hashes per start month and user type."""
    stratum_cols = ["start_month", "user_type"]
    labelled = rides.withColumns(
        {"start_month": month_start("started_at"), "user_type": user_type()}
    )
    return (
        top_n_per_key(
            labelled, stratum_cols, [F.sha2("ride_id", 256)], rows_per_stratum, "draw"
        )
        .withColumn("start_month", month_label("start_month"))
        .selectExpr("ride_id AS trip_id", *stratum_cols, "draw", *TIMES, *ROUTE)
    )
