"""As-of join: match each row to the latest history record at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import seconds, time_bucket
from tripmart.operators.joins import SALT_COLUMN, find_hot_keys, salt_hot_keys
from tripmart.storage.scratch import checkpoint


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_time_col: str,
    max_age_seconds: int,
) -> DataFrame:
    """Join each row to the latest history record for its key at or before its timestamp.

    The added columns are null if there is no record within ``max_age_seconds``. ``history`` must be unique
    by key and timestamp, and share no column names with ``df`` other than the join keys.

    To avoid a range join, both sides are sorted together in time buckets of ``max_age_seconds`` and the latest
    record is forward-filled. A record can only match rows in its own bucket or the next, so it is copied to both.

    If a bucket has too many records for one task, rows are first matched within their own second. Only the
    last record of any other second can match, which leaves at most one record per key and second for the buckets.
    """
    value_cols = [name for name in history.columns if name not in keys]
    # The timestamp is the first struct field, so the maximum struct is the latest record.
    entry = F.struct(F.col(history_time_col).alias("_at"), *value_cols).alias("_entry")
    entries = checkpoint(
        history.dropna(subset=[*keys, history_time_col]).select(*keys, entry)
    )
    probes = df.withColumns({"_time": F.col(time_col), "_latest": F.lit(None)})

    bucket, second_bucket = (
        time_bucket("_entry._at", width) for width in (max_age_seconds, 1)
    )
    if not find_hot_keys(
        entries.withColumn("_span", bucket), [*keys, "_span"]
    ).isEmpty():
        probes = checkpoint(
            _forward_fill(
                probes, entries.withColumn("_span", second_bucket), keys, span_seconds=1
            )
        )
        entries = (
            entries.groupBy(*keys, second_bucket)
            .agg(F.max("_entry").alias("_entry"))
            .select(entries.columns)
        )
    replicated_entries = entries.withColumn(
        "_span", F.explode(F.array(bucket, bucket + 1))
    )
    probes = _forward_fill(probes, replicated_entries, keys, max_age_seconds)

    is_recent = F.col("_latest._at") >= F.col(time_col) - seconds(max_age_seconds)
    return probes.select(
        *df.columns,
        *(F.when(is_recent, F.col("_latest")[name]).alias(name) for name in value_cols),
    )


def _forward_fill(
    probes: DataFrame, entries: DataFrame, keys: Sequence[str], span_seconds: int
) -> DataFrame:
    """Update each probe's ``_latest`` with the last entry at or before ``_time`` in its ``_span`` bucket, if newer."""
    bucket_keys = [*keys, "_span"]
    salted, entries = salt_hot_keys(
        probes.withColumn("_span", time_bucket("_time", span_seconds)),
        entries,
        bucket_keys,
    )

    is_probe = F.isnull("_entry")
    window = (
        Window.partitionBy(*bucket_keys, SALT_COLUMN)
        .orderBy("_time", is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted.unionByName(
            entries.withColumn("_time", F.col("_entry._at")), allowMissingColumns=True
        )
        .withColumn(
            "_latest",
            F.greatest("_latest", F.last("_entry", ignorenulls=True).over(window)),
        )
        .filter(is_probe)
        .select(probes.columns)
    )
