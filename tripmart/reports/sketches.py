"""Approximate aggregates computed from mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_label
from tripmart.functions.missing import fill_unknown
from tripmart.functions.rules import any_of
from tripmart.functions.trips import ROUTE, duration_seconds
from tripmart.schema import Table

DAILY_SKETCHES = Table("daily_sketches", key=("trip_date",))

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

_SKETCHES_PER_MERGE = 512


def _merge_batch_id() -> Column:
    """Assign partitions to batches for a two-stage merge, so no single task has to merge every sketch."""
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)


def duration_quantiles(
    rides: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate duration percentiles per start station.

    Each result is an observed duration with a relative rank error of at most about ``1 / accuracy``.
    """
    estimates = F.percentile_approx(
        "duration", [percent / 100 for percent in percents], accuracy
    )
    return (
        rides.select(
            fill_unknown("start_station_id").alias("start_station_id"),
            duration_seconds().alias("duration"),
        )
        .filter("duration >= 0")
        .groupBy("start_station_id")
        .agg(
            F.count("*").alias("trips"),
            *(
                estimates[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(percents)
            ),
        )
    )


def build_daily_sketches(records: DataFrame) -> DataFrame:
    """Aggregate raw records by start date into a row count and HyperLogLog sketches of rides and routes."""

    def build_sketch(*columns: str) -> Column:
        # Hashing combines the columns into one value and preserves empty strings, which the sketch would skip.
        return F.hll_sketch_agg(
            F.when(~any_of(map(F.isnull, columns)), F.xxhash64(*columns)),
            _REGISTER_BITS,
        )

    return (
        records.filter("started_at IS NOT NULL")
        .select(
            F.to_date("started_at").alias("trip_date"),
            "ride_id",
            *ROUTE,
            _merge_batch_id().alias("batch"),
        )
        .groupBy("trip_date", "batch")
        .agg(
            F.count("*").alias("rows"),
            build_sketch("ride_id").alias("rides"),
            build_sketch(*ROUTE).alias("routes"),
        )
        .groupBy("trip_date")
        .agg(
            F.sum("rows").alias("row_count"),
            *(F.hll_union_agg(name).alias(name) for name in ("rides", "routes")),
        )
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct rides and routes per day, per month and overall (``ALL``) from the daily sketches."""
    periods = F.array(
        F.col("trip_date").cast("string"), month_label("trip_date"), F.lit("ALL")
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("rides", "routes")
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def find_frequent_routes(
    records: DataFrame, min_share: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Find all routes that account for at least ``min_share`` of the raw records.

    The result may include routes up to ``tolerance`` below that share. Each task keeps one frequent-items
    sketch, whose count error is at most 3.5 / capacity of its rows. The capacity limits the error to half
    the tolerance, and the threshold is ``min_share - tolerance / 2``.
    """
    max_error = tolerance / 2
    capacity = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - tolerance))
    route = F.to_json(F.array(*ROUTE)).alias("route")
    partial_sketches = (
        records.dropna(subset=ROUTE)
        .select(route, _merge_batch_id().alias("batch"))
        .groupBy("batch")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {capacity}) AS sketch"),
            F.count("*").alias("rows"),
        )
    )
    top_routes = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_k}) AS leaders"
    )
    return (
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        partial_sketches.groupBy(F.lit("all"))
        .agg(top_routes, F.sum("rows").alias("total_rows"))
        .select(F.inline("leaders"), "total_rows")
        .filter(F.col("count") >= F.col("total_rows") * (min_share - max_error))
        .withColumn("route", F.from_json("item", "array<string>"))
        .selectExpr(
            "route[0] AS start_station_id",
            "route[1] AS end_station_id",
            "count AS approx_rows",
            "total_rows",
        )
    )
