"""Batch jobs that run on the input tables in ``data_dir``.

Each job writes under ``output``, by default a new folder in the shared scratch space, and returns its result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import timestamp_literal, month_label
from tripmart.operators.literals import create_small_dataframe
from tripmart.plans import incremental, layout, maintenance, republished
from tripmart.plans.end_to_end import run_all_stages
from tripmart.plans.ingest import RawZone
from tripmart.plans.load import conform_trips, load_star
from tripmart.plans.transform import read_output, transform
from tripmart.plans.upkeep import run_maintenance
from tripmart.reports.durations import mean_minutes
from tripmart.schema import STATIONS_DIM, TIME_DIM, TRIP_FIELDS, TRIPS_FACT
from tripmart.sources.csv_files import export_to_scratch, read_trip_files
from tripmart.sources.tables import read_table
from tripmart.star.clean import read_rides, read_trips
from tripmart.star.fact import build_fact
from tripmart.storage.scratch import new_folder
from tripmart.storage.warehouse import Warehouse


def ingest_trip_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the downloads' CSV members and list each with its size, line count and checksum.

    The latest valid download of each archive is used. Corrupt downloads are quarantined with a reason, and
    reruns are idempotent.
    """
    raw_zone = RawZone(spark, output or new_folder(spark, "raw"))
    return raw_zone.ingest(read_table(spark, data_dir, "trip_archives")).drop(
        "raw_file"
    )


def ingest_one_month(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = "202401"
) -> DataFrame:
    """Ingest the archives for one month (``yyyyMM``) and read their files back as typed rows.

    This is the first step of a monthly run. Nothing is deduplicated or dropped yet.
    """
    raw_zone = RawZone(spark, output or new_folder(spark, "raw"))
    raw_zone.ingest(read_table(spark, data_dir, "trip_archives"), month)
    return raw_zone.read_records(month)


def transform_csv_to_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform the raw CSV files into the six Parquet outputs and return the fact table.

    All six are built from the same deduplicated trips, and a rerun overwrites them.
    """
    output = output or new_folder(spark, "star")
    records = read_trip_files(
        spark, export_to_scratch(read_table(spark, data_dir, "trip_csv_lines"))
    )
    transform(records, read_table(spark, data_dir, "weather_responses"), output)
    return read_output(spark, output, TRIPS_FACT)


def load_star_to_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform and load the trip records, then load them again to show that the load is idempotent.

    Returns the input, rejected and loaded row counts per table, and the number of rows the second load added.
    """
    output = output or new_folder(spark, "load")
    records, responses = (
        read_table(spark, data_dir, name)
        for name in ("trip_records", "weather_responses")
    )
    transform(records, responses, f"{output}/star")
    warehouse = Warehouse(spark, f"{output}/warehouse")
    first_load = load_star(warehouse, f"{output}/star")
    second_load = load_star(warehouse, f"{output}/star")
    return create_small_dataframe(
        spark,
        [
            (table.name, *counts, second_load[table].loaded)
            for table, counts in first_load.items()
        ],
        "table_name string, rows_offered bigint, rows_rejected bigint, rows_loaded bigint, rows_added_again bigint",
    )


def run_archives_to_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Run every stage, then report ride counts and mean duration in minutes by start station and user type.

    The archives are ingested, transformed and loaded, and the report is built from the loaded fact table. The run
    stops at the first stage that fails; rerunning with the same ``output`` resumes it.
    """
    downloads, responses = (
        read_table(spark, data_dir, name)
        for name in ("trip_archives", "weather_responses")
    )
    warehouse = run_all_stages(
        downloads, responses, output or new_folder(spark, "run"), month
    )
    return mean_minutes(warehouse.read(TRIPS_FACT), "start_station_id", "user_type")


def conform_trips_to_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid trips to the fact table, and return the rejected trips with one row per violated constraint.

    A missing id, an over-long id or name, or a duration that overflows 32 bits would otherwise fail the whole load.
    """
    rejected = conform_trips(
        Warehouse.at(spark, output),
        read_trips(spark, data_dir, *TRIP_FIELDS, "source_file"),
    )
    return rejected.selectExpr("ride_id AS trip_id", "reason", "source_file")


def incremental_monthly_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all pending monthly loads, each over its new files only, and return the fact table.

    Each run appends new rides and dimension keys and sets ``loaded_at`` on the rides. Existing rows are
    never updated.
    """
    warehouse = Warehouse.at(spark, output)
    records, responses = (
        read_table(spark, data_dir, name)
        for name in ("trip_records", "weather_responses")
    )
    incremental.run_monthly_schedule(warehouse, records, responses)
    return warehouse.read(TRIPS_FACT, lineage=["loaded_at"])


def resume_from_bookmarks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume loading from the input job bookmarks, and return the newly loaded rides.

    Redelivered files and files left uncommitted by an interrupted run are processed. Rides and updated
    bookmarks are committed atomically, so another restart adds nothing.
    """
    warehouse = Warehouse.at(spark, output)
    incremental.import_bookmarks(
        warehouse, read_table(spark, data_dir, "job_bookmarks")
    )
    return incremental.resume(warehouse, read_table(spark, data_dir, "trip_records"))


def upsert_stations_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and upsert a copy of the station dimension, and return each station with its merge action.

    Earlier appends left duplicate ids. After the merge each id has one row, with the name and coordinates from
    its latest trip, and is marked ``inserted``, ``updated``, ``unchanged`` or ``kept``.
    """
    warehouse = Warehouse.at(spark, output)
    if STATIONS_DIM not in warehouse.snapshot():
        warehouse.publish(
            {STATIONS_DIM: read_table(spark, data_dir, "warehouse_stations")}
        )
    return maintenance.merge_stations(
        warehouse, read_table(spark, data_dir, "trip_records")
    ).drop("loaded_at")


def upsert_trip_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert records into the fact table month by month, keeping the latest version of each ride.

    Use this when the source sends late corrections. Each row tracks its first and last arrival time, so
    replaying an old delivery cannot undo a correction.
    """
    warehouse = Warehouse.at(spark, output)
    maintenance.merge_monthly_deliveries(
        warehouse, read_table(spark, data_dir, "trip_records")
    )
    return warehouse.read(TRIPS_FACT, lineage=["first_landed_at", "last_landed_at"])


def backfill_fact_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str = "2024-01",
    built_on: str = "2024-03-02",
) -> DataFrame:
    """Rebuild one month of the fact table from all records, and return the whole table.

    This picks up late-arriving and corrected rows without rewriting other months. If the fact table does not
    exist, it is first built from the records that landed before ``built_on``.
    """
    warehouse = Warehouse.at(spark, output)
    records = read_table(spark, data_dir, "trip_records")
    if TRIPS_FACT not in warehouse.snapshot():
        maintenance.rebuild_fact(
            warehouse, records.filter(F.col("landed_at") < timestamp_literal(built_on))
        )
    maintenance.rebuild_fact(warehouse, records, month)
    return warehouse.read(TRIPS_FACT).withColumn(
        "start_month", month_label("start_time_id")
    )


def maintain_one_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_days: str = "2024-02-01,2024-03-01,2024-04-01",
    backfill_month: str = "2024-01",
) -> DataFrame:
    """Run loads, a backfill, corrections and the station merge on one warehouse, collecting metrics after each step.

    An incremental load runs at noon on each of ``run_days``. The result has the ride count, total duration in
    seconds and number of rides with a missing dimension row, per step and start month.
    """
    records, responses = (
        read_table(spark, data_dir, name)
        for name in ("trip_records", "weather_responses")
    )
    run_times = [datetime.fromisoformat(f"{day} 12:00") for day in run_days.split(",")]
    return run_maintenance(
        Warehouse.at(spark, output), records, responses, run_times, backfill_month
    )


def sync_republished_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync archive revisions, including deletions, and return every ride ever published with a ``withdrawn`` flag.

    Unlike loads and corrections, this also deletes rides that the publisher withdrew.
    """
    warehouse = Warehouse.at(spark, output)
    republished.sync_month_by_month(
        warehouse, read_table(spark, data_dir, "trip_archives")
    )
    rides = republished.get_all_published_rides(warehouse.snapshot())
    return rides.select(
        "trip_id",
        "withdrawn",
        "download_id",
        "start_time_id",
        "end_time_id",
        "user_type",
    )


def fact_time_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table sorted by start time and summarise it by month.

    Reports on a period then scan only that period's files. The summary joins the stored fact table to the stored
    time dimension, which shows that no rides were lost in the write or the join.
    """
    warehouse = Warehouse.at(spark, output)
    layout.store_by_start_time(warehouse, build_fact(read_rides(spark, data_dir)))
    snapshot = warehouse.snapshot()
    return layout.summarise_months(snapshot.read(TRIPS_FACT), snapshot.read(TIME_DIM))
