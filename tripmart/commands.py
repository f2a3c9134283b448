"""Commands that run pipeline stages on directories of zip, CSV and Parquet files.

Each public function is a CLI subcommand and returns the DataFrame to display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.literals import create_small_dataframe
from tripmart.plans import layout
from tripmart.plans.end_to_end import get_history_warehouse, run_all_stages
from tripmart.plans.ingest import RawZone, filter_by_month
from tripmart.plans.load import load_star, count_visible_rows
from tripmart.plans.monitoring import read_history
from tripmart.plans.transform import transform as write_star
from tripmart.quality.keys import count_key_violations, count_orphans
from tripmart.schema import STAR_TABLES, TIME_DIM, TRIPS_FACT, create_statement
from tripmart.sources.archives import read_downloads
from tripmart.sources.csv_files import read_trip_files, stream_trip_files
from tripmart.sources.tables import INPUT_SCHEMAS
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming.rides import append_to_fact, drop_exact_duplicates


def _read_responses(spark: SparkSession, path: str | None) -> DataFrame:
    schema = INPUT_SCHEMAS["weather_responses"]
    return (
        spark.read.schema(schema).parquet(path)
        if path
        else create_small_dataframe(spark, [], schema)
    )


def ingest(
    spark: SparkSession, archives: str, raw_zone: str, month: str | None = None
) -> DataFrame:
    """Extract a directory of zip archives into the raw zone and list the CSV members it now contains.

    If a month (yyyyMM) is given, only archives with that name prefix are read. Corrupt archives are quarantined.
    """
    members = RawZone(spark, raw_zone).ingest(
        read_downloads(spark, archives, month or ""), month
    )
    return filter_by_month(members, month).drop("raw_file")


def transform(
    spark: SparkSession,
    source: str,
    star: str,
    weather: str | None = None,
    month: str | None = None,
    conformed: bool = False,
) -> DataFrame:
    """Clean trips and write the five dimension tables and the fact table as Parquet.

    The source is either a raw zone, optionally filtered by month, or a directory or glob of trip CSV files.
    Without a Parquet table of weather responses, every start time gets the default weather. Conformed
    dimensions also cover ride ends, so every foreign key in the fact table resolves.
    """
    raw_zone = RawZone(spark, source)
    if raw_zone.exists():
        records = raw_zone.read_records(month).drop("archive_name")
    elif month:
        raise ValueError(
            f"{source} is not a raw zone; choose a month's files with a glob instead"
        )
    else:
        records = read_trip_files(spark, source)
    row_counts = write_star(records, _read_responses(spark, weather), star, conformed)
    return create_small_dataframe(
        spark, row_counts.items(), "stage string, row_count bigint"
    )


def load(
    spark: SparkSession, star: str, warehouse: str, database: str | None = None
) -> DataFrame:
    """Atomically load the six transformed tables into a warehouse without creating duplicate keys.

    If a database in the session catalog is given, its views are updated to point to the new version.
    """
    target = Warehouse(spark, warehouse)
    load_counts = [
        (table.name, *counts) for table, counts in load_star(target, star).items()
    ]
    if database:
        target.snapshot().register_views(database)
    return create_small_dataframe(
        spark,
        load_counts,
        "table_name string, offered bigint, rejected bigint, loaded bigint",
    )


def run_all(
    spark: SparkSession,
    archives: str,
    output: str,
    weather: str | None = None,
    month: str | None = None,
    conformed: bool = False,
) -> DataFrame:
    """Run ingest, transform and load, writing to the raw, star and warehouse subdirectories of the output.

    This is the entry point for scheduled monthly runs. It stops at the first failed stage and is safe to rerun.
    """
    downloads = read_downloads(spark, archives, month or "")
    return count_visible_rows(
        run_all_stages(
            downloads, _read_responses(spark, weather), output, month, conformed
        ).snapshot()
    )


def history(spark: SparkSession, output: str) -> DataFrame:
    """List the run history of an output directory, with each stage's status, counts, duration and any alarm."""
    return read_history(get_history_warehouse(spark, output)).orderBy(
        F.desc("run_no"), F.asc_nulls_last("started_at")
    )


def watch(
    spark: SparkSession, folder: str, warehouse: str, batch_bytes: int = 2**40
) -> DataFrame:
    """Append rides to the fact table from CSV files added to a directory since the last run.

    A backlog is processed oldest file first in batches of the given size, so a restart repeats at most one batch.
    """
    records = stream_trip_files(
        spark, folder, batch_bytes, landed_at=F.col("_metadata.file_modification_time")
    )
    return append_to_fact(records, Warehouse(spark, warehouse)).agg(
        F.count("*").alias("stored_rides")
    )


def relay(
    spark: SparkSession, folder: str, target: str, horizon_days: int = 60
) -> DataFrame:
    """Stream a directory's new CSV files to Parquet, dropping exact duplicates of recent records.

    This feeds consumers that read plain Parquet rather than a warehouse.
    """
    records = stream_trip_files(
        spark, folder, landed_at=F.col("_metadata.file_modification_time")
    )
    deduped_df = drop_exact_duplicates(records, horizon_days)
    writer = deduped_df.writeStream.option(
        "checkpointLocation", f"{target}/_stream"
    ).trigger(availableNow=True)
    writer.start(target, "parquet").awaitTermination()
    return (
        spark.read.schema(deduped_df.schema)
        .parquet(target)
        .agg(F.count("*").alias("relayed_records"))
    )


def sql(
    spark: SparkSession, warehouse: str, statement: str, version: int | None = None
) -> DataFrame:
    """Run Spark SQL against the current or an earlier version of a warehouse's tables."""
    Warehouse(spark, warehouse).snapshot(version).create_views()
    return spark.sql(statement)


def audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the rows in a loaded warehouse that violate each primary and foreign key constraint."""
    snapshot = Warehouse(spark, warehouse).snapshot()
    star = {table: snapshot.read(table) for table in STAR_TABLES}
    pk_violations = count_key_violations(star).selectExpr(
        "'primary' AS kind",
        "table_name AS key",
        "row_count AS checked_rows",
        "keyless_rows + surplus_rows AS bad_rows",
    )
    return pk_violations.union(
        count_orphans(star).selectExpr(
            "'foreign'", "foreign_key", "checked_rows", "orphan_rows"
        )
    )


def compact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compact and list the day and month partitions written by multiple loads, sorting their rows by time."""
    target = Warehouse(spark, warehouse)
    partitioned_tables = (table for table in STAR_TABLES if table.month_of)
    compacted = [
        (table.name, period)
        for table in partitioned_tables
        for period in layout.compact(target, table)
    ]
    return create_small_dataframe(spark, compacted, "table_name string, period string")


def bucket(
    spark: SparkSession,
    warehouse: str,
    folder: str,
    buckets: int = 256,
    prefix: str = "bucketed_",
) -> DataFrame:
    """Save the fact and time dimension as bucketed catalog tables for shuffle-free joins on start time."""
    layout.save_bucketed_by_time(
        Warehouse(spark, warehouse).snapshot(), folder, buckets, prefix
    )
    return create_small_dataframe(
        spark,
        [(prefix + table.name,) for table in (TRIPS_FACT, TIME_DIM)],
        "table_name string",
    )


def unused(spark: SparkSession, warehouse: str, kept_versions: int = 3) -> DataFrame:
    """List the directories no longer referenced by the latest warehouse versions. Nothing is deleted."""
    return create_small_dataframe(
        spark,
        zip(Warehouse(spark, warehouse).unused_folders(kept_versions)),
        "folder string",
    )


def ddl(spark: SparkSession) -> DataFrame:
    """Generate SQL DDL for the six tables and their key constraints, in dependency order."""
    return create_small_dataframe(
        spark, zip(map(create_statement, STAR_TABLES)), "statement string"
    )
