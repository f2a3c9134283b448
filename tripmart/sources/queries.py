"""Queries that read the raw sources in ``data_dir`` as typed trip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.joins import Lookup
from tripmart.sources.archives import (
    DOWNLOAD_KEY,
    extract_trips,
    check_downloads,
    select_latest_valid_downloads,
)
from tripmart.sources.csv_files import export_to_scratch, read_exported_files
from tripmart.sources.tables import read_table


def read_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every data line of the landed CSV files as a typed row with its source file name.

    The lines are exported to CSV files and read the same way as in the transform: fields are mapped by
    position, and missing or unparsable values become null, so a malformed line never fails a run.
    """
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return read_exported_files(lines, export_to_scratch(lines))


def scan_trip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows from each archive's latest valid download, unpacking it on the fly.

    Useful for exploring the archives or running ad hoc jobs without populating the raw zone first.
    """
    downloads = read_table(spark, data_dir, "trip_archives")
    latest_downloads = Lookup(select_latest_valid_downloads(check_downloads(downloads)))
    return extract_trips(latest_downloads.matching(downloads, DOWNLOAD_KEY))
