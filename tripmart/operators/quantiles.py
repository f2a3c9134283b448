"""Exact percentiles from value counts, without sorting or holding a group's rows in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.storage.scratch import checkpoint

# Maximum number of a group's distinct integer values in one window partition.
_BLOCK_WIDTH = 2**18


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count ``at_or_below`` and the group ``total`` to a histogram.

    The histogram must have the columns ``keys``, ``value_col`` and ``occurrences``. All distinct values of a
    group are processed in one task, so their range must be bounded.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    frame_ends = {"at_or_below": Window.currentRow, "total": Window.unboundedFollowing}
    return histogram.withColumns(
        {
            name: F.sum("occurrences").over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }
    )


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative count reaches ``percentile`` percent of the total."""
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("total") * percentile, F.col(value_col)
        )
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's row count (``total``) and the named percentiles of an integer column of any range.

    Cumulative counts are computed within blocks of adjacent values, then offset by the totals of earlier blocks.
    Keys and values must not be null.
    """
    block_keys = [*keys, "_block"]
    histogram = checkpoint(
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("occurrences"))
        .withColumn("_block", F.floor(F.col(value_col) / _BLOCK_WIDTH))
    )
    block_counts = histogram.groupBy(*block_keys).agg(
        F.sum("occurrences").alias("occurrences")
    )
    offsets = with_cumulative_counts(block_counts, keys, "_block").select(
        *block_keys,
        "total",
        (F.col("at_or_below") - F.col("occurrences")).alias("_before"),
    )
    return (
        with_cumulative_counts(histogram, block_keys, value_col)
        .drop("total")
        .join(offsets, block_keys)
        .withColumn("at_or_below", F.col("at_or_below") + F.col("_before"))
        .groupBy(*keys, "total")
        .agg(
            *(
                nearest_rank(value_col, percentile).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )
