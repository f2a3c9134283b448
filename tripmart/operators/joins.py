"""Skew-safe joins that salt hot keys and only broadcast tables whose size has been measured."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from tripmart.operators.key_filter import BloomFilter
from tripmart.storage.scratch import checkpoint_with_metrics

BROADCAST_BYTES_SETTING = "spark.tripmart.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.tripmart.sliceRows"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 32 * 2**20, ROWS_PER_SALT_SETTING: 250_000}

# Lower bound on rows per salt, as a fraction of all rows. This keeps the number of hot keys below 100,000, so
# they can always be broadcast.
_MIN_SALT_FRACTION = 1e-5

SALT_COLUMN = "_slice"


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def slice_rows(df: DataFrame) -> int:
    """Return the maximum rows per key that one task should process, from the session config of ``df``."""
    return _get_int_setting(df, ROWS_PER_SALT_SETTING)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each key with too many rows for one task, and the number of salt values it needs."""
    counts = df.groupBy(F.xxhash64(*keys).alias("_key")).count()
    rows_per_salt = F.greatest(
        F.lit(slice_rows(df)),
        counts.select(F.sum("count")).scalar() * _MIN_SALT_FRACTION,
    )
    return counts.select(
        "_key", F.ceil(F.col("count") / rows_per_salt).alias("_slices")
    ).filter("_slices > 1")


def salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides so that joining on keys and salt is equivalent to joining on keys.

    For hot keys only, left rows are distributed across salt values and right rows are replicated once per value.
    Pass ``hot`` if the result of :func:`find_hot_keys` is already known or cheaper to compute from another DataFrame.
    """
    hot = find_hot_keys(left, keys) if hot is None else hot

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", F.xxhash64(*keys)).join(
            F.broadcast(hot), "_key", "left"
        )
        return joined.select(*df.columns, salt.alias(SALT_COLUMN))

    # Hash the partition ID too, to spread exact duplicates. Unlike a random salt, it is stable across task retries.
    atomic_cols = [
        field.name for field in left.schema if isinstance(field.dataType, AtomicType)
    ]
    row_salt = F.zeroifnull(
        F.pmod(F.xxhash64(*atomic_cols, F.spark_partition_id()), "_slices")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col("_slices") - 1)))
    return add_salt(left, row_salt), add_salt(right, all_salts)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted inner, left, semi or anti equi-join that tolerates heavy key skew in ``left``."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return a hot key's repeated partners")
    left, right = salt_hot_keys(left, right, keys, hot)
    return left.join(right, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


class Lookup:
    """A lookup table that is checkpointed and measured once, then joined to any number of larger tables.

    It is broadcast only if its measured size is within ``spark.tripmart.broadcastBytes``. Otherwise each
    join shuffles, with hot keys salted. Additional ``metric_exprs`` are evaluated in the same pass and stored
    in ``measured``. If the table contains only key columns, ``filter`` is a compact Bloom filter of those keys.
    """

    def __init__(self, table: DataFrame, **metric_exprs: Column):
        size_bytes = F.zeroifnull(F.sum(_estimate_row_bytes(table)))
        self.table, self.measured = checkpoint_with_metrics(
            table, size=size_bytes, _rows=F.count("*"), **metric_exprs
        )
        self._rows = self.measured.pop("_rows")
        self.filter = self._filter_of(self.table)
        self.is_empty = self.measured["size"] == 0
        self.is_small = self.measured["size"] <= _get_int_setting(
            table, BROADCAST_BYTES_SETTING
        )

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast hint if it is small enough, for direct joins to data without hot keys."""
        return F.broadcast(self.table) if self.is_small else self.table

    def renamed(self, *names: str) -> Lookup:
        """Return a view of the checkpointed table with renamed columns, for role-playing dimensions."""
        return self._reading(self.table.toDF(*names))

    def narrowed(self, condition: Column, columns: Sequence[str]) -> Lookup:
        """Return a filtered and projected view, which is broadcast if the full table would be."""
        view = self._reading(self.table.filter(condition).select(*columns))
        view.filter = self._filter_of(view.table)
        return view

    def _filter_of(self, keys: DataFrame) -> BloomFilter:
        return BloomFilter(
            keys, self._rows, _get_int_setting(keys, BROADCAST_BYTES_SETTING)
        )

    def _reading(self, table: DataFrame) -> Lookup:
        view = copy.copy(self)
        view.table = table
        return view

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table on ``keys``, which must exist on both sides.

        If given, ``counted`` is used to detect hot keys. It should be a cheaper DataFrame with the same keys as ``df``.
        """
        if self.is_small:
            return df.join(self.hinted, list(keys), how)
        return skew_safe_join(
            df,
            self.table,
            keys,
            how,
            find_hot_keys(df if counted is None else counted, keys),
        )

    def matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are in the lookup table (semi join), with their columns unchanged."""
        return self.join_to(df, keys, "left_semi").select(df.columns)

    def not_matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not in the lookup table (anti join), with their columns unchanged."""
        return self.join_to(df, keys, "left_anti").select(df.columns)

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without shuffling it."""
        if self.is_small:
            return self.matching(df, keys), self.not_matching(df, keys)
        return self.filter.split(df, keys)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in memory: 8 bytes per column and 8 of overhead, plus variable-length data."""
    size_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size_bytes += 8 * F.zeroifnull(F.array_size(field.name) + 2)
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
    return size_bytes


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count of each non-null key. Uses a join because a window would send a whole group to one task."""
    group_sizes = df.groupBy(key).agg(F.count("*").alias(output_col))
    return skew_safe_join(df, group_sizes, [key]).select(*df.columns, output_col)
