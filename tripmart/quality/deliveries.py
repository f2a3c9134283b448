"""Delivery checks: per-file reconciliation, late-arriving data and archive revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import month_label, month_start
from tripmart.functions.rules import any_of, first_matching_rule
from tripmart.functions.trips import ROUTE
from tripmart.operators.joins import Lookup
from tripmart.schema import TRIPS_FACT
from tripmart.sources.archives import DOWNLOAD_KEY, extract_csv_fields, check_downloads
from tripmart.star.clean import deduplicate_rides


def reconcile_files(records: DataFrame) -> DataFrame:
    """Break down each source file's row count into null-key, duplicate, rejected and loadable rows."""
    raw_counts = records.groupBy("source_file").agg(
        F.count("*").alias("row_count"), F.count("ride_id").alias("keyed")
    )
    rides = deduplicate_rides(records, *ROUTE, "source_file").withColumnRenamed(
        "ride_id", "trip_id"
    )
    is_too_long = any_of(
        F.length(name) > TRIPS_FACT.max_lengths[name] for name in ("trip_id", *ROUTE)
    )
    deduped_counts = rides.groupBy("source_file").agg(
        F.count("*").alias("chosen"), F.count_if(is_too_long).alias("rejected")
    )
    return (
        raw_counts.join(deduped_counts, "source_file", "left")
        .fillna(0)
        .selectExpr(
            "source_file",
            "row_count",
            "row_count - keyed AS keyless_rows",
            "keyed - chosen AS repeated_rows",
            "rejected AS rejected_rows",
            "chosen - rejected AS loadable_rows",
        )
    )


def completeness_by_delivery(records: DataFrame) -> DataFrame:
    """Return the row count, new ride count and cumulative completeness per start month and arrival month."""
    month_cols = ["start_month", "landed_month"]
    arrivals = records.select(
        "ride_id",
        month_start("started_at").alias("start_month"),
        month_start("landed_at").alias("landed_month"),
    ).dropna()
    first_arrivals = arrivals.groupBy("ride_id", "start_month").agg(
        F.min("landed_month").alias("landed_month")
    )
    combined = arrivals.selectExpr(*month_cols, "false AS is_ride").union(
        first_arrivals.selectExpr(*month_cols, "true")
    )

    month_window = Window.partitionBy("start_month")
    cumulative_rides = F.sum("new_rides").over(month_window.orderBy("landed_month"))
    return (
        combined.groupBy(month_cols)
        .agg(
            F.count_if(~F.col("is_ride")).alias("row_count"),
            F.count_if("is_ride").alias("new_rides"),
        )
        .withColumn(
            "completeness", cumulative_rides / F.sum("new_rides").over(month_window)
        )
        # Rides are expected to arrive in the month after they start.
        .withColumn(
            "months_late",
            (F.months_between("landed_month", "start_month") - 1).cast("int"),
        )
        .withColumns({name: month_label(name) for name in month_cols})
        .select(*month_cols, "months_late", "row_count", "new_rides", "completeness")
    )


def diff_archive_revisions(downloads: DataFrame) -> DataFrame:
    """Return the rides ``added``, ``removed`` or ``changed`` between each archive's first and last valid download.

    Rides are compared as sets of field lists, ignoring quoting, row order, duplicates and how rows are split across
    archive members. Only archives with at least two valid downloads are parsed line by line.
    """
    version_cols = ["old_download_id", "new_download_id"]
    revision_pairs = Lookup(
        check_downloads(downloads)
        .filter("damage IS NULL")
        .groupBy("archive_name")
        .agg(
            F.min("download_id").alias("old_download_id"),
            F.max("download_id").alias("new_download_id"),
        )
        .filter("old_download_id < new_download_id")
        .withColumn("download_id", F.explode(F.array(version_cols)))
    )
    lines = extract_csv_fields(
        revision_pairs.matching(downloads, DOWNLOAD_KEY)
    ).withColumn("ride_id", F.get("fields", 0))
    change_rules = {
        "added": ~F.bool_or("in_old"),
        "removed": ~F.bool_or("in_new"),
        "changed": F.bool_or(F.col("in_old") != F.col("in_new")),
    }
    return (
        revision_pairs.join_to(
            lines.filter(F.col("ride_id") != ""), DOWNLOAD_KEY, "inner"
        )
        .groupBy("archive_name", "ride_id", *version_cols, "fields")
        .agg(
            F.expr("bool_or(download_id = old_download_id) AS in_old"),
            F.expr("bool_or(download_id = new_download_id) AS in_new"),
        )
        .groupBy("archive_name", "ride_id", *version_cols)
        .agg(first_matching_rule(change_rules).alias("change"))
        .filter("change IS NOT NULL")
        .select("archive_name", "ride_id", "change", *version_cols)
    )
