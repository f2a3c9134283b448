"""The ingest stage: extract CSV files from zip downloads into the raw zone."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.joins import Lookup
from tripmart.schema import TRIP_FIELDS, Table
from tripmart.sources.archives import (
    DOWNLOAD_KEY,
    check_downloads,
    extract_members,
    select_latest_valid_downloads,
)
from tripmart.sources.csv_files import read_trip_files
from tripmart.sources.unzip import LEADING_BLANK_PREFIX
from tripmart.storage.files import Folder
from tripmart.storage.warehouse import Transaction, Warehouse

CHECKED_DOWNLOADS = Table("checked_downloads", key=DOWNLOAD_KEY)
QUARANTINED_DOWNLOADS = Table("quarantined_downloads", key=DOWNLOAD_KEY)
LANDED_MEMBERS = Table("landed_members", key=("archive_name", "member_name"))


def filter_by_month(df: DataFrame, month: str | None) -> DataFrame:
    """Return the rows whose archive belongs to ``month`` (``yyyyMM``), or all rows if ``month`` is None."""
    if month is None:
        return df
    if not re.fullmatch(r"\d{6}", month):
        raise ValueError(f"expected a month as yyyyMM, not {month!r}")
    return df.filter(F.col("archive_name").startswith(month))


def check_new_downloads(
    txn: Transaction, downloads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate new downloads and quarantine corrupt ones. Return the new downloads and their ``damage`` results."""
    if txn.has_rows(CHECKED_DOWNLOADS):
        downloads = Lookup(txn.read(CHECKED_DOWNLOADS)).not_matching(
            downloads, DOWNLOAD_KEY
        )
    check_results = txn.append(CHECKED_DOWNLOADS, check_downloads(downloads)).read()
    txn.append(QUARANTINED_DOWNLOADS, check_results.filter("damage IS NOT NULL"))
    return downloads, check_results


class RawZone:
    """Extracted CSV files under ``files``, and the metadata tables that track them under ``ledger``.

    Files from superseded downloads are not deleted; the ledger records which files are current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = f"{root}/files"
        self.ledger = Warehouse(spark, f"{root}/ledger")

    def exists(self) -> bool:
        """Return whether an ingest has ever completed in this raw zone."""
        return LANDED_MEMBERS in self.ledger.snapshot()

    def ingest(self, downloads: DataFrame, month: str | None = None) -> DataFrame:
        """Extract the CSV members of each archive's latest valid download, and return all current members.

        Corrupt downloads are quarantined with the reason in ``damage``. Downloads checked by an earlier run
        are not extracted again.
        """
        downloads = filter_by_month(downloads, month)
        with self.ledger.transaction() as txn:
            downloads, _ = check_new_downloads(txn, downloads)
            latest_valid = Lookup(
                select_latest_valid_downloads(txn.read(CHECKED_DOWNLOADS))
            )
            members = extract_members(
                latest_valid.matching(downloads, DOWNLOAD_KEY), self.files
            )
            if txn.has_rows(LANDED_MEMBERS):
                members = members.unionByName(
                    latest_valid.matching(txn.read(LANDED_MEMBERS), DOWNLOAD_KEY)
                )
            return txn.replace(LANDED_MEMBERS, members).read()

    def counts(self, month: str | None = None) -> dict[str, int]:
        """Count the ``downloads`` checked so far, the ``damaged_downloads`` among them, and the current ``files``."""
        ledger = self.ledger.snapshot()
        entries = ledger.read(CHECKED_DOWNLOADS).unionByName(
            ledger.read(LANDED_MEMBERS), allowMissingColumns=True
        )
        totals = filter_by_month(entries, month).selectExpr(
            "count_if(raw_file IS NULL) AS downloads",
            "count(damage) AS damaged_downloads",
            "count(raw_file) AS files",
        )
        return totals.first().asDict()

    def read_records(self, month: str | None = None) -> DataFrame:
        """Read the current members as typed rows with ``archive_name``. ``month`` limits the scan to its folder."""
        members = filter_by_month(self.ledger.read(LANDED_MEMBERS), month).select(
            "raw_file", "archive_name"
        )
        folder = f"{self.files}/{month or ''}"
        Folder(self.spark, folder).create()
        records = read_trip_files(
            self.spark,
            folder,
            LEADING_BLANK_PREFIX,
            raw_file=F.col("_metadata.file_name"),
        )
        return (
            Lookup(members)
            .join_to(records, ["raw_file"], "inner")
            .select("archive_name", *TRIP_FIELDS)
        )
