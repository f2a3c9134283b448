"""Simple, unoptimized Python reference implementations for results that cannot be expressed in SQL."""

import csv
import io
import re
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tripmart.schema import TRIP_FIELDS


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_valid_downloads(data_dir):
    """Return CSV members as {archive name: {download id: {member path: content}}}, skipping corrupt downloads."""
    archives = {}
    for row in read_table_rows(data_dir, "trip_archives"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
            members = {
                entry.filename: archive.read(entry) for entry in archive.infolist()
            }
        except zipfile.BadZipFile:
            continue
        csv_members = {
            path: content
            for path, content in members.items()
            if re.search(r"(^|/)(?!\._)[^/]*\.csv$", path)
        }
        archives.setdefault(row["archive_name"], {})[row["download_id"]] = csv_members
    return archives


def parse_member_fields(members):
    """Parse each CSV line of the archive members into a list of fields, skipping headers and blank lines."""
    lines = [
        line
        for content in members.values()
        for line in re.split("\r?\n", content.decode())[1:]
    ]
    return [next(csv.reader([line])) for line in lines if line.strip()]


def parse_trip_fields(fields):
    """Parse a list of CSV fields into the 13 typed trip values."""
    padded = fields + [""] * len(TRIP_FIELDS)
    return tuple(
        _parse_value(text, dtype) for text, dtype in zip(padded, TRIP_FIELDS.values())
    )


def _parse_value(text, dtype):
    try:
        if dtype == "double":
            return float(text) if set(text) <= set("0123456789+-.eE") else None
        if dtype == "timestamp_ntz":
            return datetime.strptime(
                text[:26],
                "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S",
            )
    except ValueError:
        return None
    return text or None


def read_archive_records(data_dir):
    """Return the archive name and typed values for each data line in each archive's latest valid download."""
    return [
        (archive_name, *parse_trip_fields(fields))
        for archive_name, downloads in read_valid_downloads(data_dir).items()
        for fields in parse_member_fields(downloads[max(downloads)])
    ]


def nulls_first(row):
    """Return a sort key that compares a row's values from left to right, with nulls first."""
    return [(value is not None, value) for value in row]
