"""Streaming jobs that process all available input in ``data_dir`` and then stop.

Each job stores its tables and checkpoint under ``output``, which defaults to a new folder in the shared
scratch space. Rerunning with the same ``output`` processes only newly arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.trips import ROUTE, TIMES
from tripmart.sources.csv_files import export_trip_files, _KEEP, stream_trip_files
from tripmart.sources.tables import read_table, stream_table
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming import rides, stations

# Micro-batch size for processing a backlog in jobs that do not depend on arrival order.
_BATCH_BYTES = 2**40


def _stream_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "trip_records", _BATCH_BYTES)


def stream_csv_to_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream landed CSV files into the fact table, inserting each ride exactly once.

    The first record ingested for a ride is kept, regardless of later redeliveries or restarts.
    """
    warehouse = Warehouse.at(spark, output)
    landing_dir = f"{warehouse.root}/inbox"
    export_trip_files(read_table(spark, data_dir, "trip_csv_lines"), landing_dir)
    return rides.append_to_fact(
        stream_trip_files(spark, landing_dir, landed_at=_KEEP()), warehouse
    )


def stream_dedup_rides(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Deduplicate trip records, retaining state for 60 days.

    Records that lack an ID or start time, or arrive too late to deduplicate, are quarantined with a reason. If the
    source files were written in arrival order, set ``batch_bytes`` to process a backlog in micro-batches of that size.
    """
    records = stream_table(spark, data_dir, "trip_records", batch_bytes)
    deduplicated_df = rides.deduplicate_first_arrivals(
        records, Warehouse.at(spark, output)
    )
    return deduplicated_df.select(
        "ride_id", *TIMES, *ROUTE, "member_casual", "landed_at"
    )


def stream_user_type_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the daily duration report by user type, applying corrections as they arrive.

    Each ride uses its most recently landed record, so a correction also retracts the previous version.
    """
    return rides.report_user_types(
        _stream_trip_records(spark, data_dir), Warehouse.at(spark, output)
    )


def stream_weather_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich rides with weather by combining the trip and weather streams.

    A ride has default weather values until a response for its hour and location arrives, however late.
    """
    responses = stream_table(spark, data_dir, "weather_responses", _BATCH_BYTES)
    return rides.enrich_with_weather(
        _stream_trip_records(spark, data_dir), responses, Warehouse.at(spark, output)
    )


def stream_hourly_departures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count departures per station and hour, including arbitrarily late records.

    Only distinct rides are counted, so duplicate records do not affect the totals.
    """
    return stations.count_hourly_departures(
        _stream_trip_records(spark, data_dir), Warehouse.at(spark, output)
    )


def stream_station_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a status row for each station with its departures, arrivals, net flow and latest event.

    Each event is counted once, and the latest is determined by event time rather than ingestion time.
    """
    return stations.track_station_status(
        _stream_trip_records(spark, data_dir), Warehouse.at(spark, output)
    )


def stream_departure_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of three or more departures from a station, each within ten minutes of the previous one.

    Such bursts can empty a station. A late record may extend a burst or merge two bursts.
    """
    return stations.track_bursts(
        _stream_trip_records(spark, data_dir), Warehouse.at(spark, output)
    )
