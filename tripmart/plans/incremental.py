"""Incremental load of the source files that no earlier run has committed.

A *delivery* is the version of a ``source_file`` at one ``landed_at``. A bookmark with a ``committed_at``
marks the file as loaded up to that arrival time. Bookmarks are committed in the same warehouse version
as the rides they cover, so an interrupted run neither loses nor duplicates data.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    HOUR,
    timestamp_literal,
    month_set,
    month_start,
    seconds,
)
from tripmart.functions.source_files import collect_file_names, in_files
from tripmart.functions.trips import TIMES
from tripmart.operators.dedup import DuplicateKeys
from tripmart.operators.joins import Lookup
from tripmart.plans.dimension_keys import write_with_dimensions
from tripmart.schema import (
    BIKES_DIM,
    STAR_TABLES,
    TRIP_FIELDS,
    TRIPS_FACT,
    USERS_DIM,
    Table,
)
from tripmart.star.clean import deduplicate_rides
from tripmart.star.fact import build_fact
from tripmart.star.weather import build_weather_lookup
from tripmart.storage.merge import stored_keys
from tripmart.storage.warehouse import Transaction, Snapshot, Warehouse, WriteResult

BOOKMARKS = Table("job_bookmarks", key=("run_id", "source_file"))

_DELIVERY = ["source_file", "landed_at"]


class _ScheduledRun(NamedTuple):
    """A pending monthly run, with its source files and the months in which its rides start or end."""

    run_at: datetime
    first_arrival: datetime
    months: list[str]
    files: list[str] | None


def next_monthly_run(time_col: str) -> Column:
    """Return the first run time at or after ``time_col``. Runs are scheduled for noon on the first of each month."""
    noon = seconds(12 * HOUR)
    this_month, next_month = (
        F.add_months(month_start(time_col), n).cast("timestamp_ntz") + noon
        for n in (0, 1)
    )
    return F.when(F.col(time_col) <= this_month, this_month).otherwise(next_month)


def get_pending_deliveries(snapshot: Snapshot, records: DataFrame) -> DataFrame:
    """Return the deliveries in ``records`` that are not covered by a committed bookmark."""
    deliveries = records.select(_DELIVERY).distinct()
    if not snapshot.has_rows(BOOKMARKS):
        return deliveries
    committed = snapshot.read(BOOKMARKS).filter("committed_at IS NOT NULL")
    watermarks = committed.groupBy("source_file").agg(
        F.max("landed_at").alias("loaded_until")
    )
    joined = Lookup(watermarks).join_to(deliveries, ["source_file"])
    return joined.filter("loaded_until IS NULL OR loaded_until < landed_at").select(
        _DELIVERY
    )


def _source_file_filter(deliveries: Lookup) -> Column:
    """Build a predicate that matches all records in ``deliveries`` and lets the scan skip other files."""
    return in_files(deliveries.table.agg(collect_file_names()).first()[0])


def _build_next_bookmarks(draft: Transaction, deliveries: DataFrame) -> DataFrame:
    """Allocate the next run id in the transaction and build that run's bookmarks."""
    run_id = draft.notes["run_id"] = draft.notes.get("run_id", 0) + 1
    latest = deliveries.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at")
    )
    return latest.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        "*",
        F.localtimestamp().alias("committed_at"),
    )


def import_bookmarks(warehouse: Warehouse, bookmarks: DataFrame) -> None:
    """Import bookmarks from external runs, unless the warehouse already has a bookmarks table."""
    if BOOKMARKS in warehouse.snapshot():
        return
    with warehouse.transaction() as txn:
        imported = txn.replace(BOOKMARKS, bookmarks).read()
        txn.notes["run_id"] = imported.agg(F.zeroifnull(F.max("run_id"))).first()[0]


def _append_rides(
    draft: Transaction,
    records: DataFrame,
    deliveries: DataFrame,
    weather: Lookup | None,
    run_at: datetime | None = None,
    months: list[str] | None = None,
    loaded_elsewhere: DataFrame | None = None,
) -> WriteResult:
    """Append rides not yet in the fact table, their new dimension keys, and the bookmarks for ``deliveries``."""
    draft.create(*STAR_TABLES)
    rides = DuplicateKeys(records.filter("ride_id IS NOT NULL"), "ride_id")
    trip_ids = rides.keys.renamed("trip_id")
    excluded = [] if loaded_elsewhere is None else [loaded_elsewhere]
    with (
        stored_keys(draft, TRIPS_FACT, trip_ids) as existing,
        rides.resolved(
            lambda df: deduplicate_rides(df, *TRIP_FIELDS, "source_file"),
            existing,
            *excluded,
        ) as new_rides,
    ):
        fact = build_fact(new_rides, "source_file").withColumns(
            {"loaded_at": timestamp_literal(run_at)} if run_at else {}
        )
        writes = {
            TRIPS_FACT: partial(draft.append, TRIPS_FACT, fact),
            BOOKMARKS: partial(
                draft.append, BOOKMARKS, _build_next_bookmarks(draft, deliveries)
            ),
        }
        return write_with_dimensions(
            draft, new_rides, weather, writes, trip_ids, months
        )[TRIPS_FACT]


def resume(
    warehouse: Warehouse, records: DataFrame, weather: Lookup | None = None
) -> DataFrame:
    """Append the rides that appear only in pending deliveries, and return them with their ``source_file``.

    A ride that also appears in a committed delivery is treated as already loaded.
    """
    with warehouse.transaction() as txn:
        pending = Lookup(get_pending_deliveries(txn, records))
        loaded_ids = (
            pending.not_matching(records.select("ride_id", *_DELIVERY), _DELIVERY)
            .select("ride_id")
            .distinct()
        )
        pending_records = pending.matching(records, _DELIVERY)
        return _append_rides(
            txn, pending_records, pending.table, weather, loaded_elsewhere=loaded_ids
        ).read()


def run_once(
    warehouse: Warehouse,
    records: DataFrame,
    weather: Lookup | None,
    run_at: datetime,
    deliveries: DataFrame | None = None,
) -> None:
    """Run one incremental load over all pending deliveries that had landed by ``run_at``.

    Consecutive runs can share the staged ``deliveries`` pending before the first run, to list the records only once.
    """
    landed = (records if deliveries is None else deliveries).filter(
        F.col("landed_at") <= timestamp_literal(run_at)
    )
    with warehouse.transaction() as txn:
        pending = Lookup(
            get_pending_deliveries(txn, landed), since=F.min("landed_at").cast("string")
        )
        in_window = F.col("landed_at").between(
            timestamp_literal(pending.measured["since"] or run_at),
            timestamp_literal(run_at),
        )
        recent_records = records.filter(_source_file_filter(pending) & in_window)
        _append_rides(
            txn,
            pending.matching(recent_records, _DELIVERY),
            pending.table,
            weather,
            run_at,
        )


def _get_pending_runs(pending_records: DataFrame) -> list[_ScheduledRun]:
    """Group pending records into scheduled runs, in chronological order and at most one per calendar month."""
    month = F.explode(F.array(*map(month_start, TIMES))).alias("month")
    runs = (
        pending_records.select(*_DELIVERY, month)
        .distinct()
        .groupBy(next_monthly_run("landed_at"))
        .agg(F.min("landed_at"), month_set("month"), collect_file_names())
    )
    return sorted(_ScheduledRun(*row) for row in runs.collect())


def run_monthly_schedule(
    warehouse: Warehouse, records: DataFrame, weather_responses: DataFrame
) -> list[datetime]:
    """Execute each monthly run that has pending deliveries, in order, and return the run times.

    Each run appends new rides and dimension keys, sets the rides' ``loaded_at`` to its run time, and never
    updates existing rows. Only the file name and arrival time are read for committed deliveries, and
    ``weather_responses`` is read only for the months that pending records need.
    """
    if TRIPS_FACT not in warehouse.snapshot():
        with warehouse.transaction() as txn:
            txn.create(*STAR_TABLES)

    snapshot = warehouse.snapshot()
    pending = Lookup(
        get_pending_deliveries(snapshot, records),
        since=F.min("landed_at").cast("string"),
    )
    if pending.is_empty:
        return []

    recent_records = records.filter(
        F.col("landed_at") >= timestamp_literal(pending.measured["since"])
    )
    if snapshot.has_rows(BOOKMARKS):
        recent_records = recent_records.filter(_source_file_filter(pending))
    runs = _get_pending_runs(pending.matching(recent_records, _DELIVERY))
    weather = build_weather_lookup(
        weather_responses, {month for run in runs for month in run.months}
    )
    for run in runs:
        in_window = F.col("landed_at").between(
            timestamp_literal(run.first_arrival), timestamp_literal(run.run_at)
        )
        # The file name filter is pushed down to the scan, which skips the data of all other runs.
        run_records = pending.matching(
            records.filter(in_files(run.files) & in_window), _DELIVERY
        )
        # Users and bikes appended by earlier runs are keyed by existing ride ids, which this run excludes anyway.
        with (
            warehouse.transaction() as txn,
            txn.hiding_appended(USERS_DIM, since=snapshot),
            txn.hiding_appended(BIKES_DIM, since=snapshot),
        ):
            _append_rides(
                txn,
                run_records,
                pending.table.filter(in_window),
                weather,
                run.run_at,
                run.months,
            )
    return [run.run_at for run in runs]
