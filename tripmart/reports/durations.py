"""Reports on ride duration, distance and speed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName
from tripmart.functions.clock import DAY, HOUR, MINUTE, month_label, month_start
from tripmart.functions.missing import fill_unknown
from tripmart.functions.trips import duration_seconds, measured_distance_km, user_type
from tripmart.operators.quantiles import exact_percentiles

UNKNOWN_BAND = -1


def mean_minutes(fact: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate the fact table into a trip count and mean non-null duration in minutes per group."""
    avg_minutes = F.avg("trip_duration_seconds") / MINUTE
    return fact.groupBy(*group_cols).agg(
        F.count("*").alias("trips"), avg_minutes.alias("avg_minutes")
    )


def monthly_percentiles(
    rides: DataFrame, percentiles: Iterable[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of non-negative durations per start month and user type."""
    group_cols = ["start_month", "user_type"]
    durations = rides.select(
        month_start("started_at"), user_type(), duration_seconds()
    ).toDF(*group_cols, "duration")
    percentile_cols = {
        f"p{percentile}_seconds": percentile for percentile in percentiles
    }
    return (
        exact_percentiles(
            durations.filter("duration >= 0"), group_cols, "duration", percentile_cols
        )
        .withColumnRenamed("total", "trips")
        .withColumn("start_month", month_label("start_month"))
    )


def distance_bands(rides: DataFrame, max_band_km: int = 10) -> DataFrame:
    """Aggregate duration, distance and speed by bike type and 1 km band, for rides lasting one minute to one day.

    Rides with an invalid start or end point are assigned to ``UNKNOWN_BAND`` to avoid counting spurious distances.
    """
    ride_metrics = rides.select(
        fill_unknown("rideable_type"), duration_seconds(), measured_distance_km()
    )
    band = F.when(F.isnull("km"), UNKNOWN_BAND).otherwise(
        F.least(F.floor("km"), F.lit(max_band_km))
    )
    return (
        ride_metrics.toDF("rideable_type", "duration", "km")
        .filter(F.col("duration").between(MINUTE, DAY))
        .groupBy("rideable_type", band.cast("int").alias("band_km"))
        .agg(
            F.count("*").alias("trips"),
            (F.avg("duration") / MINUTE).alias("avg_minutes"),
            F.sum("km").alias("total_km"),
            (F.sum("km") / (F.sum("duration") / HOUR)).alias("speed_kmh"),
        )
    )
