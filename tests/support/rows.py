"""Builders for test input rows. All values are synthetic."""

import csv
import io
import json
import uuid
import warnings
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.schema import TRIP_FIELDS
from tripmart.sources.csv_files import HEADER
from tripmart.sources.tables import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def _parse_timestamps(row):
    return {
        column: at(value) if column.endswith("_at") else value
        for column, value in row.items()
    }


def make_trip_record(ride_id, **overrides):
    """Build a default ten-minute ride from station A to B, with the given field overrides."""
    defaults = {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": "2024-01-08 10:00:00",
        "ended_at": "2024-01-08 10:10:00",
        "start_station_name": "Ash St",
        "start_station_id": "A",
        "end_station_name": "Birch St",
        "end_station_id": "B",
        "start_lat": 40.71,
        "start_lng": -74.01,
        "end_lat": 40.72,
        "end_lng": -74.02,
        "member_casual": "member",
        "source_file": "january.csv",
        "landed_at": "2024-02-01 06:00:00",
    }
    assert set(overrides) <= set(defaults)
    return _parse_timestamps(defaults | overrides)


def make_weather_response(
    response_id,
    observed_at="2024-01-08 10:00:00",
    kelvin=283.15,
    rain=None,
    condition="Clear",
    **overrides,
):
    """Build a successful weather response for the default ride's start, with the given field overrides."""
    payload = {"weather": [{"main": condition}], "main": {"temp": kelvin}} | (
        {"rain": {"1h": rain}} if rain else {}
    )
    defaults = {
        "response_id": response_id,
        "observed_at": observed_at,
        "latitude": 40.75,
        "longitude": -74.05,
        "http_status": 200,
        "payload": json.dumps(payload),
        "fetched_at": observed_at,
    }
    return _parse_timestamps(defaults | overrides)


def csv_line(row, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        row[column] for column in TRIP_FIELDS
    )
    return buffer.getvalue()


def csv_text(*rows, line_end="\n"):
    return "".join(line + line_end for line in (HEADER, *map(csv_line, rows)))


def make_landed_lines(file_name, lines, landed_at="2024-02-01 06:00:00", first_line=1):
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
            "landed_at": at(landed_at),
        }
        for line_no, line in enumerate(lines, first_line)
    ]


def make_zip(*members):
    """Return the bytes of an uncompressed ZIP archive of (path, content) pairs. Duplicate paths are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for path, content in members:
            archive.writestr(path, content)
    return buffer.getvalue()


def make_download(download_id, archive_name, zip_bytes):
    return {
        "download_id": download_id,
        "archive_name": archive_name,
        "fetched_at": at("2024-02-01"),
        "zip_bytes": zip_bytes,
    }


def make_arrow_table(table_name, rows):
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_dataframe(spark, rows, table_name="trip_records"):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named input table in `data_dir`, and return the directory path."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)
