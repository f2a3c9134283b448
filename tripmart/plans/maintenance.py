"""Warehouse maintenance: upsert station updates and trip corrections, and backfill a month."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    in_month,
    descending_time_key,
    month_set,
    month_start,
)
from tripmart.functions.geo import is_valid_point
from tripmart.functions.source_files import collect_file_names, in_files
from tripmart.functions.trips import TIMES
from tripmart.operators.dedup import DuplicateKeys, least_row
from tripmart.operators.joins import Lookup
from tripmart.plans.dimension_keys import write_with_dimensions
from tripmart.schema import STATIONS_DIM, TRIP_FIELDS, TRIPS_FACT, UNKNOWN
from tripmart.star.dimensions import unpivot_stations
from tripmart.star.fact import build_fact
from tripmart.storage.merge import merge, collect_months
from tripmart.storage.scratch import checkpoint
from tripmart.storage.warehouse import Warehouse

_STATION_ATTRIBUTES = ["station_name", "latitude", "longitude"]


def _get_latest_attributes(stations: DataFrame, time_col: str, alias: str) -> DataFrame:
    latest = least_row(
        stations,
        ["station_id"],
        prefer=[F.desc(time_col), *map(F.asc_nulls_last, _STATION_ATTRIBUTES)],
    )
    return latest.select(
        "station_id", F.struct(*_STATION_ATTRIBUTES, "loaded_at").alias(alias)
    )


def merge_stations(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert the station dimension, leaving one current row per station id.

    A station gets its name and coordinates from the latest trip that starts there and has both; otherwise it
    keeps its most recently loaded row. Returns the merged rows with the ``action`` taken for each.
    """
    updates = (
        unpivot_stations(records, "started_at", "landed_at", sides=["start"])
        .dropna()
        .filter(is_valid_point("latitude", "longitude"))
        .withColumnRenamed("landed_at", "loaded_at")
    )
    stored = F.col("stored")
    incoming = F.col("incoming")
    action = (
        F.when(stored.isNull(), "inserted")
        .when(incoming.isNull(), "kept")
        .when(
            stored.dropFields("loaded_at") == incoming.dropFields("loaded_at"),
            "unchanged",
        )
        .otherwise("updated")
    )
    with warehouse.transaction() as txn:
        txn.create(STATIONS_DIM)
        merged = checkpoint(
            _get_latest_attributes(
                txn.read(STATIONS_DIM, lineage=["loaded_at"]), "loaded_at", "stored"
            )
            .join(
                _get_latest_attributes(updates, "started_at", "incoming"),
                "station_id",
                "full",
            )
            .withColumn("action", action)
            .withColumn(
                "current",
                F.when(F.col("action").isin("inserted", "updated"), incoming).otherwise(
                    stored
                ),
            )
            .select("station_id", "current.*", "action")
        )
        txn.replace(STATIONS_DIM, merged.drop("action"))
    return merged


def _get_latest_records(rows: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key by ``last_landed_at``, with the key's earliest ``first_landed_at``.

    Ties go to the row that sorts first. Rows written by other jobs have no arrival time and rank last.
    """
    value_cols = [name for name in rows.columns if name not in (key, "first_landed_at")]
    latest = rows.groupBy(key).agg(
        F.min(
            F.struct(
                F.isnull("last_landed_at"),
                descending_time_key("last_landed_at"),
                *value_cols,
            )
        ).alias("latest"),
        F.min("first_landed_at").alias("first_landed_at"),
    )
    return latest.select(key, "first_landed_at", "latest.*").select(rows.columns)


def merge_corrections(
    warehouse: Warehouse,
    delivery: DataFrame,
    weather: Lookup | None = None,
    months: Collection[str] | None = None,
    is_dated: bool = False,
) -> None:
    """Upsert raw records into the fact table, keeping the version of each ride that arrived last.

    The fact table tracks each ride's first and last arrival time, so merges are idempotent and can run in
    any order. Records that landed together must be merged in the same call.

    Two optional hints each save a scan: ``months`` lists the months in which the rides start or end, and
    ``is_dated`` indicates that every record has a non-null ``landed_at``.
    """
    landed_at = F.col("landed_at")
    versions = delivery.filter("ride_id IS NOT NULL").select(
        *TRIP_FIELDS,
        landed_at.alias("first_landed_at"),
        landed_at.alias("last_landed_at"),
    )
    is_dated = is_dated or versions.filter("last_landed_at IS NULL").isEmpty()
    can_replace = (
        F.expr("first_landed_at IS NULL AND last_landed_at IS NULL")
        if is_dated
        else None
    )
    candidates = DuplicateKeys(versions, "ride_id")
    with warehouse.transaction() as txn, candidates.resolved(
        partial(_get_latest_records, key="ride_id")
    ) as rides:
        incoming = build_fact(rides, "first_landed_at", "last_landed_at")
        ids = candidates.keys.renamed("trip_id")
        upsert = partial(
            merge,
            txn,
            TRIPS_FACT,
            incoming,
            partial(_get_latest_records, key="trip_id"),
            ids,
            can_replace,
        )
        write_with_dimensions(txn, rides, weather, {TRIPS_FACT: upsert}, ids, months)


def _group_deliveries_by_month(records: DataFrame) -> DataFrame:
    """Collect, for each ``arrival`` month, the source ``files`` and the ``months`` in which rides start or end."""
    arrival = month_start("landed_at").cast("timestamp_ntz")
    month = F.explode(F.array(*map(month_start, TIMES)))
    file_months = records.select(
        "source_file", arrival.alias("arrival"), month.alias("month")
    ).distinct()
    return file_months.groupBy("arrival").agg(
        collect_file_names().alias("files"), month_set("month").alias("months")
    )


def merge_monthly_deliveries(warehouse: Warehouse, records: DataFrame) -> None:
    """Run :func:`merge_corrections` for each arrival month in order, committing one version per month.

    Deliveries are listed once. Each merge then pushes a file name filter down to the scan to skip other files.
    """
    deliveries = checkpoint(_group_deliveries_by_month(records))
    arrival_months = sorted(collect_months(deliveries, "arrival"))
    if not arrival_months:
        merge_corrections(warehouse, records)
    for arrival_month in arrival_months:
        manifest = deliveries.filter(in_month("arrival", arrival_month)).first()
        delivery = records.filter(
            in_files(manifest.files) & in_month("landed_at", arrival_month)
        )
        merge_corrections(
            warehouse,
            delivery,
            months=manifest.months,
            is_dated=arrival_month != UNKNOWN,
        )


def rebuild_fact(
    warehouse: Warehouse,
    records: DataFrame,
    month: str | None = None,
    weather: Lookup | None = None,
    skip_stored_elsewhere: bool = False,
) -> None:
    """Overwrite one start month (``yyyy-MM`` or ``Unknown``) of the fact table, or all of it if no month is given.

    Rides are deduplicated within their start month, so a month can be built without reading the others, and
    a ride with a corrected start time may appear in two months. With ``skip_stored_elsewhere``, the other
    months' ids are read, and rides that already exist there are excluded.
    """
    months = [month] if month else None
    if month:
        records = records.filter(in_month("started_at", month))
    keyed_records = records.filter("ride_id IS NOT NULL").select(
        month_start("started_at").alias("month"), *TRIP_FIELDS
    )
    candidates = DuplicateKeys(keyed_records, "ride_id")
    ids, excluded = candidates.keys, []
    with warehouse.transaction() as txn:
        if skip_stored_elsewhere and txn.has_rows(TRIPS_FACT):
            other_month_trips = txn.read(
                TRIPS_FACT, txn.periods(TRIPS_FACT) - txn.periods(TRIPS_FACT, months)
            )
            possible_matches, _ = ids.split(
                other_month_trips.selectExpr("trip_id AS ride_id"), ["ride_id"]
            )
            excluded.append(Lookup(possible_matches).hinted)
        with candidates.resolved(
            partial(least_row, keys=["ride_id", "month"]), *excluded
        ) as versions:
            overwrite = partial(txn.replace, TRIPS_FACT, build_fact(versions), months)
            write_with_dimensions(
                txn,
                versions,
                weather,
                {TRIPS_FACT: overwrite},
                ids,
                ids_repeat=not month,
            )
