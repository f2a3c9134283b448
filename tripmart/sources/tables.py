"""Readers for the raw input tables. Each table is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.schema import TRIP_FIELDS, to_ddl

INPUT_SCHEMAS = {
    "trip_records": f"{to_ddl(TRIP_FIELDS)}, source_file string, landed_at timestamp_ntz",
    "trip_csv_lines": "file_name string, line_no bigint, line_text string, landed_at timestamp_ntz",
    "trip_archives": "download_id bigint, archive_name string, fetched_at timestamp_ntz, zip_bytes binary",
    "weather_responses": (
        "response_id bigint, observed_at timestamp_ntz, latitude double, longitude double, "
        "http_status int, payload string, fetched_at timestamp_ntz"
    ),
    "warehouse_stations": (
        "station_id string, station_name string, latitude double, longitude double, loaded_at timestamp_ntz"
    ),
    "job_bookmarks": "run_id bigint, source_file string, landed_at timestamp_ntz, committed_at timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source.

    Each micro-batch reads about ``batch_bytes`` of files, or all available files if no limit is given.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # A streaming source requires a literal path to be a directory, but a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
