"""The transform stage: convert raw trip records into six Parquet tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import month_set
from tripmart.operators.dedup import DuplicateKeys
from tripmart.schema import STAR_TABLES, TRIPS_FACT, WEATHER_DIM, Table
from tripmart.star.assemble import build_conformed_star, build_star
from tripmart.star.clean import select_dedup_columns, needs_filling, unique_trips
from tripmart.star.weather import build_weather, build_weather_lookup
from tripmart.storage.scratch import staged
from tripmart.storage.writing import PARTITION_COLUMN, run_concurrently, write_parquet

_MONTHLY_FACT = replace(TRIPS_FACT, daily=False)


def transform(
    records: DataFrame, responses: DataFrame, output_dir: str, conformed: bool = False
) -> dict[str, int]:
    """Overwrite ``output_dir/<table>`` with the five dimensions and the fact table, partitioned by start month.

    Records are staged and deduplicated once, so all outputs derive from the same rows and the raw input is
    scanned only once. Weather ``responses`` are parsed only for months in which trips start, concurrently with
    the other five table writes.

    Returns row counts for the ``raw`` input, the ``deduplicated`` trips, the trips with a ``filled`` value, and
    each output table. With ``conformed``, the dimensions have one row per key and also cover trip ends.
    """

    def write_table(table: Table) -> int:
        if table == WEATHER_DIM:
            df = build_weather(
                trips, build_weather_lookup(responses, metrics["months"])
            )
        else:
            df = star[table]
        # An empty partitioned write produces no data files, so the schema would be lost.
        layout = _MONTHLY_FACT if table == TRIPS_FACT and metrics["rides"] else None
        return write_parquet(df, f"{output_dir}/{table.name}", layout, mode="overwrite")

    metric_exprs = (
        F.count("*").alias("deduplicated"),
        F.count_if(needs_filling()).alias("filled"),
        F.count("ride_id").alias("rides"),
        month_set("started_at").alias("months"),
    )
    with staged(select_dedup_columns(records), "records") as raw, DuplicateKeys(
        raw, "ride_id"
    ).resolved(unique_trips) as trips:
        metrics = {"raw": raw.count(), **trips.agg(*metric_exprs).first().asDict()}
        trips = trips.filter("ride_id IS NOT NULL") if conformed else trips
        star = (build_conformed_star if conformed else build_star)(trips, weather=None)
        rows_written = run_concurrently(records.sparkSession, write_table, STAR_TABLES)
    counts = {name: metrics[name] for name in ("raw", "deduplicated", "filled")}
    return counts | {table.name: row_count for table, row_count in rows_written.items()}


def read_output(
    spark: SparkSession, output_dir: str, table: Table, month: str | None = None
) -> DataFrame:
    """Read a table written by :func:`transform`, inferring the schema from its files.

    Pass ``month`` as ``yyyy-MM`` or ``Unknown`` to read only that start-month partition of the fact table.
    """
    df = spark.read.parquet(f"{output_dir}/{table.name}")
    if month and PARTITION_COLUMN in df.columns:
        df = df.filter(F.col(PARTITION_COLUMN) == month)
    return df.drop(PARTITION_COLUMN)
