"""Physical layouts of the fact table by start time, the column that most reports join and filter on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_label, month_start
from tripmart.schema import TIME_DIM, TRIPS_FACT, Table
from tripmart.star.dimensions import build_conformed_times
from tripmart.storage.bucketed_keys import keeping_every_key
from tripmart.storage.warehouse import Snapshot, Warehouse


def store_by_start_time(warehouse: Warehouse, fact: DataFrame) -> None:
    """Write the fact table as sorted files with non-overlapping start time ranges, along with its time dimension.

    Data is partitioned by day, and narrower filters skip files using their statistics.
    """
    with warehouse.transaction() as txn:
        stored_fact = txn.replace(TRIPS_FACT, fact).read()
        txn.replace(
            TIME_DIM,
            build_conformed_times(
                stored_fact.selectExpr("start_time_id AS started_at"), ["start"]
            ),
        )


def compact(warehouse: Warehouse, table: Table) -> list[str]:
    """Compact the partitions of ``table`` that multiple loads wrote to, and return those partitions.

    Files from one load cover disjoint time ranges, but files from different loads overlap, and late-arriving
    rides produce small files. Row contents are unchanged.
    """
    snapshot = warehouse.snapshot()
    periods = sorted(
        period
        for period in snapshot.periods(table)
        if len(snapshot.folders(table, [period])) > 1
    )
    if periods:
        with warehouse.transaction() as txn, keeping_every_key(txn, table):
            txn.replace(table, txn.read(table, periods, table.lineage), periods)
    return periods


def save_bucketed_by_time(
    snapshot: Snapshot, folder: str, buckets: int, prefix: str = "bucketed_"
) -> None:
    """Copy the fact table and time dimension into bucketed catalog tables that join on start time without a shuffle.

    Oversized buckets are written by several tasks. Each bucket is still read by one task, so use
    :func:`store_by_start_time` if the rides are heavily skewed towards a single start time.
    """
    for table, key in ((TRIPS_FACT, "start_time_id"), (TIME_DIM, "time_id")):
        with_bucket = snapshot.read(table).withColumn(
            "_bucket", F.pmod(F.hash(key), F.lit(buckets))
        )
        writer = (
            with_bucket.hint("rebalance", "_bucket")
            .drop("_bucket")
            .write.bucketBy(buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            prefix + table.name, format="parquet", path=f"{folder}/{table.name}"
        )


def summarise_months(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Aggregate rides, distinct start times, their range and weekend rides by start month, using the time dimension."""
    trip_counts = fact.groupBy(F.col("start_time_id").alias("time_id")).count()
    return (
        trip_counts.join(time_dim, "time_id", "left")
        .groupBy(month_start("time_id").alias("start_month"))
        .agg(
            F.sum("count").alias("trips"),
            F.count("time_id").alias("start_times"),
            F.min("time_id").alias("first_start"),
            F.max("time_id").alias("last_start"),
            F.sum(F.when(F.col("is_weekend"), F.col("count")).otherwise(0)).alias(
                "weekend_trips"
            ),
        )
        .withColumn("start_month", month_label("start_month"))
    )
