"""Drift detection for files whose rows are valid but whose distribution differs from the rest of the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import HOUR, MINUTE
from tripmart.functions.missing import fill_unknown
from tripmart.functions.rules import first_matching_rule
from tripmart.functions.trips import duration_seconds
from tripmart.operators.joins import skew_safe_join
from tripmart.storage.scratch import checkpoint_with_metrics

# Exclusive upper bound of each duration band, in seconds.
DURATION_BANDS = {
    "negative": 0,
    "under 1 minute": MINUTE,
    "under 5 minutes": 5 * MINUTE,
    "under 15 minutes": 15 * MINUTE,
    "under 1 hour": HOUR,
}


def _drift_features() -> dict[str, Column]:
    duration = duration_seconds()
    bands = {name: duration < limit for name, limit in DURATION_BANDS.items()}
    return {
        "bike_type": F.col("rideable_type"),
        "rider_code": F.col("member_casual"),
        "start_hour": F.hour("started_at").cast("string"),
        "duration": first_matching_rule({**bands, "longer": duration.isNotNull()}),
    }


def drift_by_file(records: DataFrame) -> DataFrame:
    """Compare each file's bike type, rider code, start hour and duration distributions with all other files.

    ``drift`` is the total variation distance: the fraction of the file's rows that would have to change for the
    distributions to match. ``excess_value`` is the file's most overrepresented value. Both are null if there is
    only one file.
    """
    features = _drift_features()
    counts, metrics = checkpoint_with_metrics(
        records.select(
            "source_file",
            *(fill_unknown(value).alias(name) for name, value in features.items()),
        )
        .unpivot("source_file", list(features), "trait", "value")
        .groupBy("source_file", "trait", "value")
        .agg(F.count("*").alias("in_file")),
        counted=F.zeroifnull(F.sum("in_file")),
    )
    total_rows = metrics["counted"] // len(features)
    with_totals = counts
    for total_col, keys in {
        "in_feed": ["trait", "value"],
        "row_count": ["source_file", "trait"],
    }.items():
        with_totals = skew_safe_join(
            with_totals,
            counts.groupBy(keys).agg(F.sum("in_file").alias(total_col)),
            keys,
        )

    excess = F.expr(
        f"in_file / row_count - try_divide(in_feed - in_file, {total_rows} - row_count)"
    )
    return with_totals.groupBy("source_file", "trait", "row_count").agg(
        F.sum(F.when(excess < 0, 0.0).otherwise(excess)).alias("drift"),
        F.min(F.when(excess > 0, F.struct(-excess, "value")))["value"].alias(
            "excess_value"
        ),
    )
