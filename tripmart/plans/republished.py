"""Sync a warehouse with republished archives, whose revisions may add, update or remove rides.

A ride can appear in several archives, so the rides from every valid download are stored. A ride is *withdrawn* once
it is absent from every archive's latest valid download. The result is independent of download arrival order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import in_month
from tripmart.operators.dedup import least_row
from tripmart.operators.joins import Lookup
from tripmart.plans.dimension_keys import write_with_dimensions
from tripmart.plans.ingest import CHECKED_DOWNLOADS, check_new_downloads
from tripmart.schema import BIKES_DIM, TRIP_FIELDS, TRIPS_FACT, USERS_DIM, Table
from tripmart.sources.archives import (
    DOWNLOAD_KEY,
    extract_trips,
    select_latest_valid_downloads,
)
from tripmart.star.dimensions import build_bikes, build_users
from tripmart.star.fact import build_fact
from tripmart.storage.merge import collect_months, replace_keys, exclude_keys
from tripmart.storage.scratch import staged
from tripmart.storage.warehouse import Snapshot, Warehouse

PUBLISHED_RIDES = Table("published_rides", key=("ride_id", *DOWNLOAD_KEY))
WITHDRAWN_RIDES = Table("withdrawn_rides", key=("trip_id",))


def sync_downloads(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Apply new downloads to the warehouse in a single transaction.

    Only rides in the new downloads or the downloads they supersede are recomputed. Each ride takes its first row in
    sort order from the latest valid downloads. If it has none, its fact, user and bike rows are deleted and it is
    recorded as withdrawn.
    """
    previous = warehouse.snapshot()
    with warehouse.transaction() as txn:
        downloads, checked = check_new_downloads(txn, downloads)
        valid_downloads = Lookup(checked.filter("damage IS NULL")).matching(
            downloads, DOWNLOAD_KEY
        )
        records = extract_trips(valid_downloads, "download_id").filter(
            "ride_id IS NOT NULL"
        )
        affected = txn.append(
            PUBLISHED_RIDES, least_row(records, PUBLISHED_RIDES.key)
        ).read()

        latest = Lookup(select_latest_valid_downloads(txn.read(CHECKED_DOWNLOADS)))
        if previous.has_rows(PUBLISHED_RIDES):
            superseded = Lookup(
                latest.not_matching(
                    select_latest_valid_downloads(previous.read(CHECKED_DOWNLOADS)),
                    DOWNLOAD_KEY,
                )
            )
            affected = affected.unionByName(
                superseded.matching(previous.read(PUBLISHED_RIDES), DOWNLOAD_KEY)
            )
        affected_ids = Lookup(affected.select("ride_id").distinct())

        candidates = latest.matching(
            affected_ids.matching(txn.read(PUBLISHED_RIDES), ["ride_id"]), DOWNLOAD_KEY
        )
        with staged(
            least_row(candidates.select(*TRIP_FIELDS, "download_id"), ["ride_id"]),
            "rides",
        ) as rides:
            replacements = {
                TRIPS_FACT: build_fact(rides, "download_id"),
                USERS_DIM: build_users(rides),
                BIKES_DIM: build_bikes(rides),
                WITHDRAWN_RIDES: exclude_keys(
                    affected_ids.table, rides.select("ride_id")
                ).toDF("trip_id"),
            }
            writes = {
                table: partial(
                    replace_keys,
                    txn,
                    table,
                    affected_ids.renamed(*table.key).hinted,
                    df,
                )
                for table, df in replacements.items()
            }
            write_with_dimensions(txn, rides, None, writes, affected_ids)


def sync_month_by_month(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Run :func:`sync_downloads` for each calendar month of ``fetched_at``, in chronological order."""
    months = sorted(collect_months(downloads, "fetched_at"))
    for batch in [
        downloads.filter(in_month("fetched_at", month)) for month in months
    ] or [downloads]:
        sync_downloads(warehouse, batch)


def get_all_published_rides(snapshot: Snapshot) -> DataFrame:
    """Return the fact rows with their ``download_id``, plus an id-only row for each ``withdrawn`` ride."""
    active = snapshot.read(TRIPS_FACT, lineage=["download_id"]).withColumn(
        "withdrawn", F.lit(False)
    )
    withdrawn = snapshot.read(WITHDRAWN_RIDES).withColumn("withdrawn", F.lit(True))
    return active.unionByName(withdrawn, allowMissingColumns=True)
