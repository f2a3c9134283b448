"""Helpers shared by the Parquet sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import day_label, month_label
from tripmart.schema import Table
from tripmart.storage.scratch import PARQUET_CODEC

PARTITION_COLUMN = "period"

Item = TypeVar("Item")
Result = TypeVar("Result")


def partition_expr(table: Table) -> Column:
    """Return the expression for a row's partition value: its day for daily tables, otherwise its month."""
    return (day_label if table.daily else month_label)(table.month_of)


def write_parquet(
    df: DataFrame,
    folder: str,
    table: Table | None = None,
    mode: str = "errorifexists",
    is_ranged: bool = False,
) -> int:
    """Write ``df`` as Parquet and return the row count observed during the write.

    If ``table`` is partitioned, each period gets a subfolder and each file holds a sorted time range, which enables
    data skipping on min/max statistics. Range partitioning also includes the key to avoid skew from null or very
    common timestamps. Data read directly from such files is already range-partitioned; set ``is_ranged`` to sort
    it without a shuffle.
    """
    observation = Observation()
    count_expr = F.count("*").alias("rows")
    if table and table.month_of:
        range_partitioned_df = (
            df
            if is_ranged
            else df.repartitionByRange(*dict.fromkeys([table.month_of, *table.key]))
        )
        with_period_df = range_partitioned_df.observe(
            observation, count_expr
        ).withColumn(PARTITION_COLUMN, partition_expr(table))
        sorted_df = with_period_df.sortWithinPartitions(
            PARTITION_COLUMN, table.month_of
        )
        writer = sorted_df.write.partitionBy(PARTITION_COLUMN).option(
            "partitionOverwriteMode", "static"
        )
    else:
        writer = df.observe(observation, count_expr).write
    writer.mode(mode).parquet(folder, compression=PARQUET_CODEC)
    return observation.get["rows"]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small jobs can use cores that large jobs leave idle.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
