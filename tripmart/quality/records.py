"""Data quality checks on trip records: duplicates, missing values, implausible rides and near-duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    abs_diff_micros,
    seconds,
)
from tripmart.functions.rules import all_matching_rules
from tripmart.functions.trips import (
    ROUTE,
    TIMES,
    duration_seconds,
    has_valid_point,
    measured_distance_km,
)
from tripmart.operators.joins import Lookup, skew_safe_join
from tripmart.schema import SIDES, TRIP_FIELDS
from tripmart.star.clean import FILL_VALUES, fill_missing, needs_filling, unique_trips
from tripmart.star.dimensions import station_columns

MAX_SPEED_KMH = 50


def find_duplicate_rides(records: DataFrame) -> DataFrame:
    """Return row, version and file counts and the first and last landing time for each duplicated ride ID.

    Only IDs are shuffled to find duplicates; full rows are compared for the duplicated IDs alone.
    """
    keyed_records = records.filter("ride_id IS NOT NULL")
    duplicate_ids = Lookup(
        keyed_records.groupBy("ride_id").count().filter("count > 1").select("ride_id")
    )
    row_count = F.count("*")
    version_count = F.count_distinct(F.struct(*TRIP_FIELDS))
    return (
        duplicate_ids.matching(keyed_records, ["ride_id"])
        .groupBy("ride_id")
        .agg(
            row_count.alias("row_count"),
            (row_count - 1).alias("removed_rows"),
            version_count.alias("versions"),
            (version_count > 1).alias("conflicting"),
            F.count_distinct("source_file").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def _is_nan(col_name: str) -> Column:
    return F.isnan(col_name) if TRIP_FIELDS[col_name] == "double" else F.lit(False)


def count_missing_values(records: DataFrame) -> DataFrame:
    """Count nulls and NaNs per source file and trip column in a single pass."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(_is_nan(name)).alias("nan_count"),
        )
        for name in TRIP_FIELDS
    )
    return (
        records.groupBy("source_file")
        .agg(F.array(*column_stats).alias("columns"))
        .select("source_file", F.inline("columns"))
        .withColumn("missing_share", F.expr("(null_count + nan_count) / row_count"))
    )


def count_rows_per_stage(records: DataFrame) -> DataFrame:
    """Count the raw, deduplicated, filled and output rows of the transform without building its output tables."""
    trips = unique_trips(records, "started_at", *FILL_VALUES)
    flagged_trips = trips.withColumn("is_repaired", needs_filling())
    row_count = F.count("*")
    distinct_start_times = F.count_distinct("started_at")
    counts = {
        "deduplicated": row_count,
        "filled": F.count_if("is_repaired"),
        "stations_dim": F.count_distinct(*station_columns("start")),
        "users_dim": row_count,
        "bikes_dim": row_count,
        "time_dim": distinct_start_times
        + (row_count > F.count("started_at")).cast("bigint"),
        "weather_dim": distinct_start_times,
        "trips_fact": F.count("ride_id"),
    }
    downstream_counts = fill_missing(flagged_trips).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    raw_count = records.agg(F.lit("raw").alias("stage"), row_count.alias("row_count"))
    return raw_count.unionByName(
        downstream_counts.unpivot([], list(counts), "stage", "row_count")
    )


def flag_implausible(rides: DataFrame) -> DataFrame:
    """Flag timestamps and coordinates that would distort reports, returning one row per ride and ``flag``."""
    duration = F.col("duration_seconds")
    rules = {
        "missing_time": duration.isNull(),
        "negative_duration": duration < 0,
        "false_start": duration.between(0, MINUTE - 1),
        "over_one_day": duration > DAY,
        "bad_start_point": ~has_valid_point("start"),
        "bad_end_point": ~has_valid_point("end"),
        "too_fast": F.try_divide(measured_distance_km() * HOUR, duration)
        > MAX_SPEED_KMH,
    }
    return rides.withColumn("duration_seconds", duration_seconds()).select(
        F.col("ride_id").alias("trip_id"),
        F.explode(all_matching_rules(rules)).alias("flag"),
        duration,
    )


def find_near_duplicate_pairs(
    rides: DataFrame, tolerance_seconds: int = 5
) -> DataFrame:
    """Find pairs of rides on the same route whose start times and end times both match within the tolerance.

    This is a binned range self-join on start and end time, with bins a few tolerances wide. The left side is
    exploded to every bin within the tolerance, while the right side has one bin per ride. Each pair therefore
    matches once, and comparisons stay proportional to rides plus true matches, even on high-volume routes.
    """
    bin_size = 6 * tolerance_seconds
    complete = rides.select("ride_id", *ROUTE, *TIMES).dropna()

    def get_time_bin(time_col: str, offset_seconds: int = 0) -> Column:
        return F.floor((epoch_seconds(time_col) + offset_seconds) / bin_size)

    left = complete
    for time_col in TIMES:
        bin_range = F.sequence(
            get_time_bin(time_col, -tolerance_seconds),
            get_time_bin(time_col, tolerance_seconds),
        )
        left = left.withColumn(f"{time_col}_cell", F.explode(bin_range))
    bin_cols = {f"{time_col}_cell": get_time_bin(time_col) for time_col in TIMES}
    right = complete.withColumns(bin_cols).withColumnsRenamed(
        {name: f"other_{name}" for name in ("ride_id", *TIMES)}
    )

    pairs = skew_safe_join(left, right, [*bin_cols, *ROUTE]).filter(
        "ride_id < other_ride_id"
    )
    for time_col in TIMES:
        pairs = pairs.filter(
            F.abs(F.col(time_col) - F.col(f"other_{time_col}"))
            <= seconds(tolerance_seconds)
        )
    return pairs.select(
        F.col("ride_id").alias("ride_id_a"),
        F.col("other_ride_id").alias("ride_id_b"),
        *(
            abs_diff_micros(name, f"other_{name}").alias(f"{side}_gap_micros")
            for side, name in SIDES.items()
        ),
    )
