"""Sessionisation: merge closely spaced events into intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import seconds, time_bucket


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_seconds`` apart.

    An interval has ``first_at``, ``last_at`` and an ``events`` count, which is 1 for a single event. Intervals
    starting in the same ``max_gap_seconds`` time bucket always merge, so they are pre-aggregated before the
    shuffle. The remaining rows per key are therefore bounded by the time range, regardless of the event count.
    """
    aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("events").alias("events"),
    ]
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(
            *keys, time_bucket("first_at", max_gap_seconds).alias("_span")
        )
        .agg(*aggs)
        .withColumn(
            "_begins", F.col("first_at") > max_previous_end + seconds(max_gap_seconds)
        )
        .withColumn(
            "_run",
            F.count_if("_begins").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_run")
        .agg(*aggs)
        .drop("_run")
    )
