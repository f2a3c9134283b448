"""Ride-level streaming jobs: fact loading, deduplication, version tracking and weather enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    DAY,
    MINUTE,
    day_label,
    epoch_seconds,
    month_label,
    seconds,
)
from tripmart.functions.rules import first_matching_rule
from tripmart.functions.trips import stored_duration_seconds, user_type
from tripmart.operators.dedup import least_row
from tripmart.operators.joins import Lookup
from tripmart.schema import TRIP_FIELDS, TRIPS_FACT, UNKNOWN, Table
from tripmart.star import weather
from tripmart.star.fact import build_fact
from tripmart.storage.merge import (
    append_new,
    merge,
    collect_months,
    replace_keys,
    read_matching_rows,
)
from tripmart.storage.scratch import checkpoint, staged
from tripmart.storage.warehouse import Transaction, Warehouse
from tripmart.streaming.runner import process_available_batches

ACCEPTED_RECORDS = Table("passed_records", key=("ride_id", "started_at"))
QUARANTINED_RECORDS = Table("set_aside_records")
RECENT_KEYS = Table("recent_keys", key=ACCEPTED_RECORDS.key, month_of="started_at")

# Unlike the other tables, the key is not unique: there is one row per key for each batch it appeared in.
RIDE_VERSIONS = Table("ride_versions", key=("ride_id",), month_of="started_at")
DAILY_TOTALS = Table("daily_totals", key=("trip_date", "user_type"))

RIDE_STARTS = Table("ride_starts", key=("ride_id",), month_of="started_at", daily=True)
SLOT_WEATHER = Table(
    "slot_weather", key=weather.SLOT_KEY, month_of="hour_start", daily=True
)
RIDE_WEATHER = Table(
    "ride_weather", key=("trip_id",), month_of="started_at", daily=True
)


def _select_earliest_records(records: DataFrame) -> DataFrame:
    return least_row(records, ["ride_id"], prefer=["landed_at"])


def _select_latest_records(records: DataFrame) -> DataFrame:
    return least_row(records, ["ride_id"], prefer=[F.desc("landed_at")])


def append_to_fact(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the earliest-landed record of each new ride to the fact table, and return the table."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        append_new(txn, TRIPS_FACT, build_fact(_select_earliest_records(batch)))

    return process_available_batches(
        records.filter("ride_id IS NOT NULL"), warehouse, process_batch
    ).read(TRIPS_FACT)


def deduplicate_first_arrivals(
    records: DataFrame, warehouse: Warehouse, horizon_days: int = 60
) -> DataFrame:
    """Deduplicate an arrival-ordered stream by ride ID and start time, keeping the first record.

    Records that land more than ``horizon_days`` after their start are quarantined without a duplicate check.
    Keys can therefore be evicted once their whole start month is behind the watermark, which bounds the state.
    The watermark is based on arrival time, so an invalid future start time cannot cause early eviction.
    """
    key_columns = list(RECENT_KEYS.key)
    late_cutoff = F.col("landed_at") - seconds(horizon_days * DAY)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        watermark_month = txn.notes.get("remembered_from", "")
        quarantine_rules = {
            "null_ride_id": F.isnull("ride_id"),
            "null_started_at": F.isnull("started_at"),
            "too_late": F.col("started_at") < late_cutoff,
            "out_of_order": F.col("started_at")
            < F.lit(watermark_month).try_cast("timestamp_ntz"),
        }
        classified = batch.withColumn("reason", first_matching_rule(quarantine_rules))
        observation = Observation()
        observed = classified.observe(
            observation, month_label(F.max(late_cutoff)).alias("month")
        )
        txn.append(QUARANTINED_RECORDS, observed.filter("reason IS NOT NULL"))

        deduplicated = least_row(
            classified.filter("reason IS NULL").drop("reason"),
            key_columns,
            prefer=["landed_at"],
        )
        if txn.has_rows(RECENT_KEYS):
            deduplicated = deduplicated.join(
                txn.read(RECENT_KEYS), key_columns, "left_anti"
            ).select(deduplicated.columns)
        txn.append(
            RECENT_KEYS,
            txn.append(ACCEPTED_RECORDS, deduplicated).read().select(key_columns),
        )

        if observation.get["month"] != UNKNOWN:
            watermark_month = txn.notes["remembered_from"] = max(
                watermark_month, observation.get["month"]
            )
            txn.withdraw(
                RECENT_KEYS,
                [
                    month
                    for month in txn.periods(RECENT_KEYS)
                    if month < watermark_month
                ],
            )

    return process_available_batches(records, warehouse, process_batch).read(
        ACCEPTED_RECORDS
    )


def drop_exact_duplicates(records: DataFrame, horizon_days: int = 60) -> DataFrame:
    """Drop exact duplicates of records that landed in the last ``horizon_days``, using Spark's state store.

    Intended for sinks other than a warehouse. The state store keeps whichever record it processes first, so only
    exact duplicates are dropped, and all duplicates of a record go to one task. :func:`deduplicate_first_arrivals`
    also resolves conflicting records, and drops duplicates before the shuffle.
    """
    timestamped = records.withColumn(
        "arrival", F.timestamp_seconds(epoch_seconds("landed_at"))
    )
    deduplicated = timestamped.withWatermark(
        "arrival", f"{horizon_days} days"
    ).dropDuplicatesWithinWatermark(list(TRIP_FIELDS))
    return deduplicated.select(*TRIP_FIELDS)


def _build_daily_deltas(rides: DataFrame, sign: int) -> DataFrame:
    """Return a daily totals delta for each ride with a start time. ``sign`` is 1 to add it or -1 to retract it."""
    duration = stored_duration_seconds().cast("bigint")
    return rides.filter("started_at IS NOT NULL").select(
        F.to_date("started_at").alias("trip_date"),
        user_type().alias("user_type"),
        F.lit(sign).alias("trips"),
        F.when(duration.isNotNull(), sign).otherwise(0).alias("timed_trips"),
        (F.zeroifnull(duration) * sign).alias("seconds"),
    )


def _sum_daily_deltas(shares: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in shares.columns
        if name not in DAILY_TOTALS.key
    )
    return shares.groupBy(*DAILY_TOTALS.key).agg(*sums)


def report_user_types(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain daily ride counts and average minutes per user type, using each ride's latest-landed record.

    Ride versions are append-only. Each batch adds its rides' current versions to the stored totals and
    retracts their previous versions. The totals are integers, so no rounding error accumulates.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        previous_snapshot = warehouse.snapshot()
        incoming = txn.append(RIDE_VERSIONS, _select_latest_records(batch)).read()
        if previous_snapshot.has_rows(RIDE_VERSIONS):
            previous = checkpoint(
                _select_latest_records(
                    read_matching_rows(previous_snapshot, RIDE_VERSIONS, incoming)
                )
            )
            deltas = _build_daily_deltas(
                _select_latest_records(incoming.unionByName(previous)), 1
            ).union(_build_daily_deltas(previous, -1))
        else:
            deltas = _build_daily_deltas(incoming, 1)
        merge(txn, DAILY_TOTALS, _sum_daily_deltas(deltas), _sum_daily_deltas)

    valid_records = records.filter("ride_id IS NOT NULL").select(
        *TRIP_FIELDS, "landed_at"
    )
    totals = process_available_batches(valid_records, warehouse, process_batch).read(
        DAILY_TOTALS
    )
    avg_minutes = F.try_divide("seconds", "timed_trips") / MINUTE
    return totals.filter("trips > 0").select(
        *DAILY_TOTALS.key, "trips", avg_minutes.alias("avg_minutes")
    )


def enrich_with_weather(
    records: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Keep each ride's weather up to date, regardless of whether the ride or the weather arrives first.

    A stream-stream join cannot update rows it has already emitted. Instead, both sides are stored, and only
    the batch's rides and the stored rides in its weather slots are rejoined. Other daily partitions are unchanged.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        rides = _select_earliest_records(
            batch.filter("ride_id IS NOT NULL").select(ride_starts.columns)
        )
        batch_weather = weather.weather_by_slot(
            weather.select_valid_observations(batch.filter("response_id IS NOT NULL"))
        )
        batch_slots = Lookup(batch_weather, days=F.collect_set(day_label("hour_start")))
        merge(txn, SLOT_WEATHER, batch_slots.table, weather.weather_by_slot)

        if not txn.has_rows(RIDE_STARTS):
            affected_rides = txn.append(RIDE_STARTS, rides).read()
        else:
            ride_ids = Lookup(batch.select("ride_id").dropna().distinct())
            merged_rides = ride_ids.matching(
                merge(txn, RIDE_STARTS, rides, _select_earliest_records).read(),
                ["ride_id"],
            )
            other_rides = ride_ids.not_matching(
                txn.read(RIDE_STARTS, batch_slots.measured["days"]), ["ride_id"]
            )
            rides_in_slots = batch_slots.matching(
                other_rides.withColumns(weather.slot_columns(*weather.START_COLUMNS)),
                weather.SLOT_KEY,
            )
            affected_rides = merged_rides.unionByName(
                rides_in_slots.drop(*weather.SLOT_KEY)
            )

        with staged(
            affected_rides.selectExpr("ride_id AS trip_id", *weather.START_COLUMNS),
            "starts",
        ) as staged_rides:
            weather_lookup = Lookup(
                txn.read(SLOT_WEATHER, collect_months(staged_rides, "started_at"))
            )
            joined = weather.with_start_weather(staged_rides, weather_lookup).fillna(
                weather.WEATHER_DEFAULTS
            )
            enriched = joined.select(
                "trip_id", "started_at", "response_id", *weather.WEATHER_DEFAULTS
            )
            replace_keys(txn, RIDE_WEATHER, staged_rides, enriched)

    # Columns after the start coordinates cannot affect which start values deduplication selects.
    ride_starts = records.drop("end_lat", "end_lng", "member_casual", "source_file")
    combined_stream = ride_starts.unionByName(responses, allowMissingColumns=True)
    return (
        process_available_batches(combined_stream, warehouse, process_batch)
        .read(RIDE_WEATHER)
        .drop("started_at")
    )
