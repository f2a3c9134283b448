"""Warehouse maintenance: loads, a backfill, corrections and the station merge, with a health check after each."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.functions.clock import month_label, month_start
from tripmart.functions.rules import first_matching_rule
from tripmart.operators.absent import find_missing_keys, find_missing_timestamps
from tripmart.operators.joins import Lookup
from tripmart.plans import incremental, maintenance
from tripmart.quality.constraints import invalid_key_conditions
from tripmart.schema import (
    BIKES_DIM,
    STATIONS_DIM,
    TIME_DIM,
    TRIPS_FACT,
    USERS_DIM,
    Table,
)
from tripmart.star.weather import build_weather_lookup
from tripmart.storage.scratch import checkpoint
from tripmart.storage.warehouse import Snapshot, Warehouse
from tripmart.storage.writing import run_concurrently

QUARANTINED_RECORDS = Table("quarantined_records")
MAINTENANCE_REPORT = Table("upkeep_report", key=("step", "start_month"))

# Key in the snapshot notes that stores the active plan and its number of completed steps.
_PROGRESS_KEY = "upkeep"

_PER_RIDE_FOREIGN_KEYS = {"user_id": USERS_DIM, "bike_id": BIKES_DIM}


def run_maintenance(
    warehouse: Warehouse,
    records: DataFrame,
    responses: DataFrame,
    run_times: Sequence[datetime],
    backfill_month: str,
) -> DataFrame:
    """Load incrementally up to each of ``run_times``, backfill a month, merge corrections, then merge stations.

    Records with a null ride id or an overlong id or name are quarantined first. Returns the result of
    :func:`compute_fact_health` after each ``step``. Steps commit atomically, and repeating an interrupted call
    resumes from the first step missing from the report.
    """

    @cache
    def get_deliveries() -> DataFrame:
        return checkpoint(
            incremental.get_pending_deliveries(warehouse.snapshot(), valid_df)
        )

    def load(run_at: datetime) -> None:
        incremental.run_once(warehouse, valid_df, weather, run_at, get_deliveries())

    checked_df = records.withColumn(
        "reason", first_matching_rule(invalid_key_conditions())
    )
    valid_df = checked_df.filter("reason IS NULL").drop("reason")
    weather = build_weather_lookup(responses)
    steps = [
        *(partial(load, run_at) for run_at in run_times),
        partial(
            maintenance.rebuild_fact,
            warehouse,
            valid_df,
            backfill_month,
            weather,
            skip_stored_elsewhere=True,
        ),
        partial(maintenance.merge_corrections, warehouse, valid_df, weather),
        partial(maintenance.merge_stations, warehouse, valid_df),
    ]
    plan = [*map(str, run_times), backfill_month]
    saved_plan, completed_steps = warehouse.snapshot().notes.get(
        _PROGRESS_KEY, (None, 0)
    )
    if saved_plan != plan or completed_steps == len(steps):
        completed_steps = 0
        warehouse.publish(
            {QUARANTINED_RECORDS: checked_df.filter("reason IS NOT NULL")}
        )

    baseline = None
    for step_number, step in enumerate(
        steps[completed_steps:], start=completed_steps + 1
    ):
        step()
        snapshot = warehouse.snapshot()
        observation = Observation()
        health = compute_fact_health(snapshot, baseline).observe(
            observation, F.sum("orphan_trips").alias("orphans")
        )
        step_report = health.select(F.lit(step_number).alias("step"), "*")
        with warehouse.transaction() as txn:
            (txn.append if step_number > 1 else txn.replace)(
                MAINTENANCE_REPORT, step_report
            )
            txn.notes[_PROGRESS_KEY] = (plan, step_number)
        baseline = snapshot if observation.get["orphans"] == 0 else None
    return warehouse.read(MAINTENANCE_REPORT)


def _diff_table_folders(
    snapshot: Snapshot,
    other: Snapshot | None,
    table: Table,
    periods: Sequence[str] | None = None,
) -> list[str]:
    """Return the table's folders in ``snapshot``, excluding those in ``other`` if given."""
    return sorted(
        set(snapshot.folders(table, periods))
        - set(other.folders(table, periods) if other else ())
    )


def _is_valid_baseline(sound: Snapshot, snapshot: Snapshot) -> bool:
    """Return whether the orphan-free snapshot ``sound`` can be the baseline for an incremental check.

    The later ``snapshot`` must retain some of its fact folders and all of its user, bike and time folders.
    """
    shares_fact_folders = not set(sound.folders(TRIPS_FACT)).isdisjoint(
        snapshot.folders(TRIPS_FACT)
    )
    return shares_fact_folders and not any(
        _diff_table_folders(sound, snapshot, table)
        for table in (USERS_DIM, BIKES_DIM, TIME_DIM)
    )


def _find_orphan_ids(
    snapshot: Snapshot, fact: DataFrame, sound: Snapshot | None = None
) -> dict[str, Lookup]:
    """Return the user and bike ids missing from their dimensions, keyed by fact column. Both share one fact scan.

    Rides written since the orphan-free snapshot ``sound`` usually replace an existing ride or add their own
    dimension rows. The full dimensions are scanned only if an id matches neither.
    """

    def unpivot_keys(ids: DataFrame) -> DataFrame:
        return (
            ids.unpivot([], ids.columns, "role", "id")
            .dropna()
            .select(F.struct("role", "id").alias("key"))
        )

    known_keys = [
        unpivot_keys(
            snapshot.read_folders(
                table, _diff_table_folders(snapshot, sound, table)
            ).select(fk_col)
        )
        for fk_col, table in _PER_RIDE_FOREIGN_KEYS.items()
    ]
    if sound and (replaced_folders := _diff_table_folders(sound, snapshot, TRIPS_FACT)):
        known_keys.append(
            unpivot_keys(
                sound.read_folders(TRIPS_FACT, replaced_folders).select(
                    *_PER_RIDE_FOREIGN_KEYS
                )
            )
        )
    missing_keys = find_missing_keys(
        unpivot_keys(fact.select(*_PER_RIDE_FOREIGN_KEYS)),
        reduce(DataFrame.union, known_keys),
    )
    orphan_ids = Lookup(missing_keys.select("key.*"))
    if sound and not orphan_ids.is_empty:
        return _find_orphan_ids(snapshot, snapshot.read(TRIPS_FACT))
    return {
        fk_col: orphan_ids.narrowed(F.col("role") == fk_col, ["id", "role"])
        for fk_col in _PER_RIDE_FOREIGN_KEYS
    }


def _find_orphan_times(
    snapshot: Snapshot, fact: DataFrame, sound: Snapshot | None = None
) -> dict[str, Lookup]:
    """Like :func:`_find_orphan_ids`, but for start times. Reads only the months in which rides were written."""
    fk_col = "start_time_id"
    months = [
        month
        for month in snapshot.periods(TIME_DIM)
        if _diff_table_folders(snapshot, sound, TRIPS_FACT, [month])
    ]
    missing_times = find_missing_timestamps(
        fact.select(fk_col), snapshot.read(TIME_DIM, months).select("time_id")
    )
    return {fk_col: Lookup(missing_times.withColumn("role", F.lit(fk_col)))}


def compute_fact_health(snapshot: Snapshot, sound: Snapshot | None = None) -> DataFrame:
    """Return the trip count, total duration in seconds and orphan count for each start month.

    An orphan has no dimension row for its user, bike, start time or start station. Missing ids and times are found
    first, and rides are joined only to those. Stations are looked up after aggregation, which avoids an extra scan
    and skew from busy stations.

    ``sound`` is an earlier snapshot with no orphans. Stored folders are immutable, so only rides written since then
    are checked for missing ids and times. The totals always cover all rides.
    """
    rides = fact = snapshot.read(TRIPS_FACT)
    sound = sound if sound and _is_valid_baseline(sound, snapshot) else None
    is_orphan, orphan_keys = F.lit(False), {}
    if new_folders := _diff_table_folders(snapshot, sound, TRIPS_FACT):
        new_rides = snapshot.read_folders(TRIPS_FACT, new_folders) if sound else fact
        results = run_concurrently(
            snapshot.spark,
            lambda check: check(snapshot, new_rides, sound),
            [_find_orphan_ids, _find_orphan_times],
        )
        orphan_keys = results[_find_orphan_ids] | results[_find_orphan_times]
    for fk_col, keys in orphan_keys.items():
        if not keys.is_empty:
            rides = keys.renamed(fk_col, f"lacks_{fk_col}").join_to(
                rides, [fk_col], counted=fact
            )
            is_orphan |= F.isnotnull(f"lacks_{fk_col}")
    by_station = rides.groupBy(
        month_start("start_time_id").alias("month"), "start_station_id"
    ).agg(
        F.count("*").alias("trips"),
        F.sum("trip_duration_seconds").alias("seconds"),
        F.count_if(is_orphan).alias("orphans"),
    )

    station = F.col("start_station_id")
    station_exists = (
        snapshot.read(STATIONS_DIM)
        .filter(F.col("station_id") == station.outer())
        .exists()
    )
    orphan_count = F.when(
        station.isNull() | station_exists, F.col("orphans")
    ).otherwise(F.col("trips"))
    by_month = by_station.withColumn("orphans", orphan_count).groupBy(
        month_label("month").alias("start_month")
    )
    return by_month.agg(
        F.sum("trips").alias("trips"),
        F.zeroifnull(F.sum("seconds")).alias("total_seconds"),
        F.sum("orphans").alias("orphan_trips"),
    )
