"""End-to-end pipeline: ingest, transform and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.ingest import RawZone
from tripmart.plans.load import load_star
from tripmart.plans.monitoring import StageCounts, run_monitored
from tripmart.plans.transform import transform
from tripmart.schema import TRIPS_FACT
from tripmart.storage.warehouse import Warehouse


def get_history_warehouse(spark: SparkSession, output: str) -> Warehouse:
    """Return the warehouse that stores the run history for ``output``."""
    return Warehouse(spark, f"{output}/history")


def run_all_stages(
    downloads: DataFrame,
    responses: DataFrame,
    output: str,
    month: str | None = None,
    conformed: bool = False,
) -> Warehouse:
    """Load zip downloads and weather responses into ``output/warehouse``, via ``output/raw`` and ``output/star``.

    If ``month`` (``yyyyMM``) is given, only that month's archives are processed. ``conformed`` is passed to the
    transform stage. Every stage is idempotent, so an interrupted run can be completed by repeating the call.
    Every run, even a failed one, records its stage counts and durations (see :func:`get_history_warehouse`).
    """
    spark = downloads.sparkSession
    raw_zone = RawZone(spark, f"{output}/raw")
    star_path = f"{output}/star"
    warehouse = Warehouse(spark, f"{output}/warehouse")

    def ingest_archives() -> StageCounts:
        raw_zone.ingest(downloads, month)
        counts = raw_zone.counts(month)
        return StageCounts(counts["downloads"], counts["files"], counts)

    def transform_records() -> StageCounts:
        counts = transform(
            raw_zone.read_records(month).drop("archive_name"),
            responses,
            star_path,
            conformed,
        )
        return StageCounts(counts["raw"], counts[TRIPS_FACT.name], counts)

    def load_tables() -> StageCounts:
        stats = load_star(warehouse, star_path)
        counts = {
            f"{table.name}_{name}": count
            for table in stats
            for name, count in stats[table]._asdict().items()
        }
        return StageCounts(stats[TRIPS_FACT].offered, stats[TRIPS_FACT].loaded, counts)

    stages = {
        "ingest": ingest_archives,
        "transform": transform_records,
        "load": load_tables,
    }
    run_monitored(get_history_warehouse(spark, output), stages)
    return warehouse
