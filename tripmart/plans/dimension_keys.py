"""Keep dimension tables in sync with changes to the fact table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_set
from tripmart.functions.trips import TIMES
from tripmart.operators.absent import find_mismatched_buckets
from tripmart.operators.joins import Lookup
from tripmart.schema import (
    BIKES_DIM,
    STAR_TABLES,
    TIME_DIM,
    TRIPS_FACT,
    USERS_DIM,
    WEATHER_DIM,
    Table,
)
from tripmart.star.assemble import build_conformed_star
from tripmart.star.dimensions import build_bikes, build_conformed_times
from tripmart.star.weather import build_weather
from tripmart.storage.merge import stored_keys, exclude_keys
from tripmart.storage.warehouse import Transaction, WriteResult
from tripmart.storage.writing import run_concurrently


def _get_ride_months(rides: DataFrame) -> list[str]:
    """Return the months in which rides start or end."""
    return rides.select(F.array_union(*map(month_set, TIMES))).first()[0]


def _users_match_bikes(txn: Transaction) -> bool:
    """Check whether the user and bike dimensions are non-empty and have the same IDs, and so need the same inserts."""
    users, bikes = (
        txn.read(table).select(*table.key) for table in (USERS_DIM, BIKES_DIM)
    )
    return txn.has_rows(USERS_DIM) and not find_mismatched_buckets(users, bikes)


def write_with_dimensions(
    txn: Transaction,
    rides: DataFrame,
    weather: Lookup | None,
    writes: Mapping[Table, Callable[[], WriteResult]],
    ride_ids: Lookup | None = None,
    months: Collection[str] | None = None,
    ids_repeat: bool = False,
) -> dict[Table, WriteResult]:
    """Run ``writes`` and concurrently append any missing dimension rows for the staged ``rides``.

    Existing dimension rows are never updated. If ``weather`` is None, that dimension is left for a later backfill.
    Pass ``ride_ids`` and ``months`` if they, or supersets of them, are already known. Set ``ids_repeat`` if
    ``rides`` may contain duplicate ride IDs.
    """
    txn.create(*STAR_TABLES)
    ride_ids = ride_ids or Lookup(rides.select("ride_id"))
    months = _get_ride_months(rides) if months is None else months

    def append_missing_rows(table: Table, df: DataFrame) -> WriteResult:
        is_per_ride = table in (USERS_DIM, BIKES_DIM)
        df = df.distinct() if is_per_ride and ids_repeat else df
        if not txn.has_rows(table):
            return txn.append(table, df)
        if is_per_ride:
            with stored_keys(txn, table, ride_ids.renamed(*table.key)) as existing_keys:
                return txn.append(table, exclude_keys(df, existing_keys))
        existing_keys = txn.read(
            table, months if table.key_decides_month else None
        ).select(*table.key)
        if table == TIME_DIM:
            return txn.append(table, build_conformed_times(rides, known=existing_keys))
        if table == WEATHER_DIM:
            return txn.append(table, build_weather(rides, weather, known=existing_keys))
        return txn.append(table, exclude_keys(df, existing_keys))

    star = build_conformed_star(rides, weather)
    writers = {
        table: partial(append_missing_rows, table, df)
        for table, df in star.items()
        if table != TRIPS_FACT
    }
    writers.update(writes)
    if (
        ride_ids.is_small
        or USERS_DIM in writes
        or BIKES_DIM in writes
        or not _users_match_bikes(txn)
    ):
        return run_concurrently(txn.spark, lambda table: writers[table](), writers)
    results = run_concurrently(
        txn.spark,
        lambda table: writers[table](),
        (table for table in writers if table != BIKES_DIM),
    )
    new_ids = results[USERS_DIM].read().selectExpr("user_id AS ride_id")
    return results | {BIKES_DIM: txn.append(BIKES_DIM, build_bikes(new_ids))}
