"""Set difference between two large columns, with less shuffling than an anti join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import abs_diff_micros, truncate_to_hour
from tripmart.functions.rules import any_of

_NUM_BUCKETS = 256


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(_NUM_BUCKETS))


def _union_with_sign(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two single-column DataFrames as non-null ``value`` rows, with ``sign`` 1 for left and -1 for right."""
    signed_left, signed_right = (
        df.toDF("value").withColumn("sign", F.lit(sign))
        for df, sign in ((left, 1), (right, -1))
    )
    return signed_left.union(signed_right).filter("value IS NOT NULL")


def find_mismatched_buckets(left: DataFrame, right: DataFrame) -> list[int]:
    """Return the hash buckets whose non-null values differ between two single-column DataFrames of the same type.

    Both inputs are fully scanned, but only the counts and 128-bit checksums of 256 buckets are shuffled and compared.
    """
    hashes = [F.xxhash64(F.lit(seed), "value") for seed in (1, 2)]
    # Split each hash into 32-bit halves so the sums do not overflow.
    parts = [
        F.lit(1),
        *(
            half
            for hash64 in hashes
            for half in (F.shiftright(hash64, 32), hash64 % 2**32)
        ),
    ]
    sums = {
        f"sum_{index}": F.sum(F.col("sign") * part) for index, part in enumerate(parts)
    }
    by_bucket = _union_with_sign(left, right).groupBy(
        _hash_bucket("value").alias("bucket")
    )
    bucket_diffs = by_bucket.agg(*(total.alias(name) for name, total in sums.items()))
    return [
        row.bucket
        for row in bucket_diffs.filter(
            any_of(F.col(name) != 0 for name in sums)
        ).collect()
    ]


def find_missing_keys(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct non-null values in ``expected`` but not ``existing``, comparing only mismatched buckets."""
    (key,) = expected.columns
    in_mismatched_bucket = F.isnotnull(key) & _hash_bucket(key).isin(
        find_mismatched_buckets(expected, existing)
    )
    combined = _union_with_sign(
        expected.filter(in_mismatched_bucket),
        existing.toDF(key).filter(in_mismatched_bucket),
    )
    return (
        combined.groupBy(F.col("value").alias(key))
        .agg(F.min("sign").alias("_sign"))
        .filter("_sign > 0")
        .select(key)
    )


def find_missing_timestamps(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct non-null timestamps in ``expected`` but not ``existing``.

    Each task shuffles one row per hour, with four bytes per distinct timestamp, instead of one row per timestamp.
    """
    # Microsecond offsets within an hour only fit in a signed 32-bit int when shifted down by 2**31.
    offset = (abs_diff_micros("value", "hour") - 2**31).cast("int")
    sign = F.col("sign")
    encoded = (
        _union_with_sign(expected, existing)
        .withColumn("hour", truncate_to_hour("value"))
        .select("hour", sign, offset.alias("offset"))
    )
    offset_sets = (
        F.collect_set(F.when(condition, F.col("offset")))
        for condition in (sign > 0, sign < 0)
    )
    missing_by_hour = encoded.groupBy("hour").agg(
        F.array_except(*offset_sets).alias("offsets")
    )
    timestamp = F.expr(f"hour + INTERVAL '0.000001' SECOND * (micros + {2**31})")
    return missing_by_hour.select("hour", F.explode("offsets").alias("micros")).select(
        timestamp.alias(*expected.columns)
    )
