"""Station-level streaming aggregations. Each job first deduplicates events within and across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    MINUTE,
    day_label,
    truncate_to_hour,
    descending_time_key,
    seconds,
)
from tripmart.functions.missing import fill_unknown
from tripmart.operators.joins import Lookup
from tripmart.operators.runs import merge_intervals
from tripmart.schema import Table
from tripmart.star.events import select_departures, build_dock_events
from tripmart.storage.merge import append_new, merge, replace_keys
from tripmart.storage.scratch import staged
from tripmart.storage.warehouse import Transaction, Warehouse
from tripmart.streaming.runner import process_available_batches

COUNTED_RIDES = Table(
    "counted_rides", key=("station_id", "hour_start", "ride_id"), month_of="hour_start"
)
HOURLY_DEPARTURES = Table(
    "hourly_departures", key=("station_id", "hour_start"), month_of="hour_start"
)

SEEN_EVENTS = Table(
    "seen_events",
    key=("station_id", "event_at", "is_arrival", "ride_id"),
    month_of="event_at",
)
STATION_STATUS = Table("station_status", key=("station_id",))

SEEN_DEPARTURES = Table(
    "seen_departures",
    key=("station_id", "started_at", "ride_id"),
    month_of="started_at",
)
DEPARTURE_SESSIONS = Table(
    "departure_runs", key=("station_id", "first_at"), month_of="last_at", daily=True
)


def count_hourly_departures(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain the count of distinct departing rides per station and clock hour."""

    def sum_departures(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*HOURLY_DEPARTURES.key).agg(
            F.sum("departures").alias("departures")
        )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_departures = append_new(txn, COUNTED_RIDES, batch.distinct()).read()
        merge(
            txn,
            HOURLY_DEPARTURES,
            sum_departures(new_departures.withColumn("departures", F.lit(1))),
            sum_departures,
        )

    departures = records.select(
        fill_unknown("start_station_id"), truncate_to_hour("started_at"), "ride_id"
    )
    return process_available_batches(
        departures.toDF(*COUNTED_RIDES.key).dropna(), warehouse, process_batch
    ).read(HOURLY_DEPARTURES)


def _combine_status(statuses: DataFrame) -> DataFrame:
    """Aggregate to one status per station. Ties for the latest event prefer arrivals, then the lowest ride ID."""
    count_columns = ["departures", "arrivals", "net_flow"]
    event_sort_key = F.struct(
        descending_time_key("last_event_at"),
        "last_event_kind",
        "last_ride_id",
        "last_event_at",
    )
    aggregated = statuses.groupBy("station_id").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.min(event_sort_key).alias("last"),
    )
    return aggregated.select("station_id", *count_columns, "last.*").select(
        statuses.columns
    )


def track_station_status(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain each station's departures, arrivals, net flow and latest event.

    Events timestamped after their record landed are dropped: they are invalid and would otherwise
    remain the latest event indefinitely.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        statuses = (
            append_new(txn, SEEN_EVENTS, batch.distinct())
            .read()
            .selectExpr(
                "station_id",
                "if(is_arrival, 0, 1) AS departures",
                "if(is_arrival, 1, 0) AS arrivals",
                "if(is_arrival, 1, -1) AS net_flow",
                "event_at AS last_event_at",
                "if(is_arrival, 'arrival', 'departure') AS last_event_kind",
                "ride_id AS last_ride_id",
            )
        )
        merge(txn, STATION_STATUS, _combine_status(statuses), _combine_status)

    events = build_dock_events(
        records.filter("ride_id IS NOT NULL"), "ride_id", "landed_at"
    )
    return process_available_batches(
        events.filter("event_at <= landed_at").drop("landed_at"),
        warehouse,
        process_batch,
    ).read(STATION_STATUS)


def _find_sessions_within_gap(
    txn: Transaction, new_departures: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return stored sessions within ``max_gap_seconds`` of the new departures' time range per station and day."""
    gap = seconds(max_gap_seconds)
    time_ranges = new_departures.groupBy(
        "station_id", F.to_date("started_at").alias("day")
    ).agg(
        (F.min("started_at") - gap).alias("since"),
        (F.max("started_at") + gap).alias("until"),
    )
    time_ranges = Lookup(time_ranges, first_day=day_label(F.min("since")))
    days = [
        day
        for day in txn.periods(DEPARTURE_SESSIONS)
        if day >= time_ranges.measured["first_day"]
    ]
    stored_sessions = txn.read(DEPARTURE_SESSIONS, days)
    join_days = F.sequence(
        F.to_date(F.col("first_at") - gap), F.to_date(F.col("last_at") + gap)
    )
    candidates = time_ranges.join_to(
        stored_sessions.withColumn("day", F.explode(join_days)),
        ["station_id", "day"],
        "inner",
    )
    return (
        candidates.filter("first_at <= until AND last_at >= since")
        .select(stored_sessions.columns)
        .distinct()
    )


def track_bursts(
    records: DataFrame,
    warehouse: Warehouse,
    max_gap_seconds: int = 10 * MINUTE,
    min_departures: int = 3,
) -> DataFrame:
    """Sessionize each station's departures and return the bursts: sessions with at least ``min_departures``.

    Shorter sessions are also stored, since a late departure may extend one or merge two. Each batch merges only
    the stored sessions within the gap of its departures, and rewrites only the partitions for their end dates.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_departures = append_new(txn, SEEN_DEPARTURES, batch.distinct()).read()
        new_sessions = new_departures.selectExpr(
            "station_id",
            "started_at AS first_at",
            "started_at AS last_at",
            "1L AS events",
        )
        if not txn.has_rows(DEPARTURE_SESSIONS):
            txn.append(
                DEPARTURE_SESSIONS,
                merge_intervals(new_sessions, ["station_id"], max_gap_seconds),
            )
            return
        with staged(
            _find_sessions_within_gap(txn, new_departures, max_gap_seconds), "runs"
        ) as affected_sessions:
            merged_sessions = merge_intervals(
                new_sessions.unionByName(affected_sessions),
                ["station_id"],
                max_gap_seconds,
            )
            replace_keys(txn, DEPARTURE_SESSIONS, affected_sessions, merged_sessions)

    snapshot = process_available_batches(
        select_departures(records.filter("ride_id IS NOT NULL"), "ride_id"),
        warehouse,
        process_batch,
    )
    return (
        snapshot.read(DEPARTURE_SESSIONS)
        .filter(F.col("events") >= min_departures)
        .toDF("station_id", "first_start", "last_start", "departures")
    )
