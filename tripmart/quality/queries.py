"""Entry points that run the data quality checks and repairs on the raw inputs in ``data_dir``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.trips import POINTS, ROUTE, TIMES
from tripmart.quality import csv_lines, deliveries, drift, keys, records, repairs
from tripmart.schema import TIME_DIM, WEATHER_DIM, Table
from tripmart.sources.tables import read_table
from tripmart.star.assemble import Star, build_star
from tripmart.star.clean import read_rides, read_trips
from tripmart.star.dimensions import build_stations, station_columns
from tripmart.storage.scratch import checkpoint, stage, staged
from tripmart.storage.warehouse import Warehouse

STAGE_METRICS = Table("stage_metrics", key=("stage",))


def csv_row_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split raw CSV lines into accepted and quarantined, and return the quarantined lines with their reasons.

    The reader silently converts malformed fields to null. This strict pass preserves the original lines so they
    can be reported to the data provider.
    """
    return csv_lines.quarantine_lines(
        Warehouse.at(spark, output), read_table(spark, data_dir, "trip_csv_lines")
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file's header against the column order that the reader expects.

    A file with reordered or unexpected columns would load without an error but produce incorrect values.
    """
    return csv_lines.check_headers(read_table(spark, data_dir, "trip_csv_lines"))


def read_trip_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines into typed rows, mapping columns by each file's header instead of by position.

    This recovers files flagged by ``csv_header_check``: reordered columns are restored to schema order, and a
    file without a header keeps its first ride.
    """
    return repairs.parse_by_header(read_table(spark, data_dir, "trip_csv_lines"))


def duplicate_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ride ids and whether their records conflict.

    Exact duplicates are harmless. Conflicting versions mean that deduplication had to choose between them.
    """
    return records.find_duplicate_rides(read_table(spark, data_dir, "trip_records"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column and source file.

    The profile is computed before nulls are filled, so a file with a missing column is easy to spot.
    """
    return records.count_missing_values(read_table(spark, data_dir, "trip_records"))


def stage_row_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the row count at each stage of the transform.

    Each run writes a new version of the metrics table, so drops or spikes can be detected against earlier runs.
    """
    counts = records.count_rows_per_stage(read_table(spark, data_dir, "trip_records"))
    return Warehouse.at(spark, output).publish({STAGE_METRICS: counts})[STAGE_METRICS]


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null or duplicate primary keys in each of the transform's six outputs.

    A load must reject or merge these rows, whereas a plain bulk copy would accept them.
    """
    return _check_star(read_trips(spark, data_dir), keys.count_key_violations)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each declared foreign key that are missing from the transform's dimensions.

    Those dimensions cover only trip starts, so orphans occur in end stations and end times.
    """
    return _check_star(read_trips(spark, data_dir), keys.count_orphans)


def _check_star(trips: DataFrame, check: Callable[[Star], DataFrame]) -> DataFrame:
    """Run a key check on the star schema and checkpoint its small result so the staged trips can be deleted."""
    with staged(trips, "trips") as staged_trips:
        star = build_star(staged_trips, weather=None)
        # The weather dimension has a row for every non-null start time, regardless of the API responses.
        return checkpoint(
            check({**star, WEATHER_DIM: star[TIME_DIM].select("time_id").dropna()})
        )


def station_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station ids that would be duplicated after appending the transform's output to the warehouse.

    Duplicate ids cause fan-out when joined to rides; use ``upsert_stations_dim`` to resolve them.
    """
    incoming = build_stations(read_trips(spark, data_dir, *station_columns("start")))
    return keys.find_duplicate_station_keys(
        read_table(spark, data_dir, "warehouse_stations"), incoming
    )


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rides with missing, impossible or extreme timestamps, coordinates or speeds.

    Returns one row per ride and flag, so each report can exclude the issues that would distort it.
    """
    return records.flag_implausible(read_rides(spark, data_dir, *TIMES, *POINTS))


def repaired_trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that lack valid start or end coordinates, imputed from the station's most frequent position.

    The fact table computes these rides' distances from (0, 0). Use the distance returned here instead.
    """
    rides = stage(
        read_rides(spark, data_dir, *station_columns("start"), *station_columns("end")),
        "rides",
    )
    return repairs.impute_coordinates(rides, repairs.get_modal_positions(rides))


def lookalike_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate ride pairs: different ids, same route, and start and end times each within five seconds.

    Deduplication by ride id cannot detect these.
    """
    return records.find_near_duplicate_pairs(
        read_rides(spark, data_dir, *TIMES, *ROUTE)
    )


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null-key, duplicate, rejected and loadable rows in each source file.

    The four counts sum to the file's row count, and loadable rows across files sum to the fact table's row count.
    This explains any discrepancy between the source and the warehouse.
    """
    return deliveries.reconcile_files(read_table(spark, data_dir, "trip_records"))


def file_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's drift from the others in bike types, rider codes, start hours and durations.

    This catches issues that pass row-level validation, such as a renamed code or a time zone shift, before they
    reach downstream reports.
    """
    return drift.drift_by_file(read_table(spark, data_dir, "trip_records"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative completeness of each start month by arrival month.

    A month that received many rides after its initial load is a candidate for ``backfill_fact_month``.
    """
    return deliveries.completeness_by_delivery(
        read_table(spark, data_dir, "trip_records")
    )


def archive_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ride-level changes in republished archives.

    Compares each archive's first and last valid downloads to show whether a reload is needed.
    """
    return deliveries.diff_archive_revisions(
        read_table(spark, data_dir, "trip_archives")
    )
