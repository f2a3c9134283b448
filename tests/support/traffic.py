"""Helpers for measuring rows read and shuffle bytes, using synthetic rides with too many ids to broadcast."""

import uuid

from pyspark.sql import functions as F

from tests.support.rows import make_dataframe, make_trip_record
from tripmart.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from tripmart.storage.scratch import stage

NUM_RIDES = 40_000
LARGE_TABLE_CONF = {
    BROADCAST_BYTES_SETTING: "300000",
    ROWS_PER_SALT_SETTING: "5000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def generate_records(spark, id_range=range(NUM_RIDES), **overrides):
    """Generate one ride per id in `id_range`, all within two days. Every hundredth ride is duplicated."""
    template_df = make_dataframe(spark, [make_trip_record("", **overrides)])
    ids_df = spark.range(id_range.start, id_range.stop, id_range.step, 1)
    column_exprs = {
        "ride_id": F.expr("left(md5(string(id)), 16)"),
        **{
            column: F.expr(f"{column} + INTERVAL '1.500001' SECOND * id")
            for column in ("started_at", "ended_at")
        },
        **{
            column: F.expr(f"{column} + hash(id, {column}) / 1e12")
            for column in ("end_lat", "end_lng")
        },
    }
    rides_df = ids_df.union(ids_df.filter("id % 100 = 0")).crossJoin(
        F.broadcast(template_df)
    )
    return stage(
        rides_df.withColumns(column_exprs).select(template_df.columns), "records"
    )


def measure_shuffle_bytes(spark, job):
    """Run a job and return its result and the number of shuffle bytes written."""

    def get_total_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    result = job()
    return result, get_total_shuffle_bytes() - bytes_before


def measure_rows_read(spark, job):
    """Run a job and return its result and the number of rows scanned."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        result = job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early, so some may be missing.
    attempts = (
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    return result, sum(attempt.inputRecords() for attempt in attempts)


def write_clustered_by_file(spark, output_dir, records, copies=1):
    """Write each record `copies` times to a Parquet table clustered by source file, and return it as a DataFrame."""
    for source_file in {row["source_file"] for row in records}:
        file_df = make_dataframe(
            spark, [row for row in records if row["source_file"] == source_file]
        )
        file_df.crossJoin(spark.range(copies)).drop("id").coalesce(1).write.parquet(
            str(output_dir), mode="append"
        )
    return spark.read.parquet(str(output_dir))
