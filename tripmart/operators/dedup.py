"""Deterministic deduplication and top-N per key, using a total order so results never depend on task timing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName
from tripmart.operators.joins import Lookup
from tripmart.storage.scratch import staged


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Spark applies the limit on both sides of the shuffle (``WindowGroupLimit``), so each input task shuffles
    at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def least_row(
    rows: DataFrame, keys: Sequence[str], prefer: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row ordered by ``prefer``, then by all non-key columns left to right.

    Nulls sort first, NaN sorts last, and strings compare bytewise. Null keys are grouped together.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if not value_cols:
        return rows.distinct()
    return top_n_per_key(rows, keys, [*prefer, *value_cols], 1, "_position").drop(
        "_position"
    )


class DuplicateKeys:
    """Counts rows per key up front, so that deduplication only shuffles full rows for duplicate keys.

    ``keys`` holds the distinct keys. The input is scanned on each use, so it should come from Parquet or be
    similarly cheap to read.
    """

    def __init__(self, rows: DataFrame, key: str):
        key_lookup = Lookup(rows.groupBy(key).agg((F.count("*") > 1).alias("_repeats")))
        self._rows = rows
        self._key = key
        self._repeated = key_lookup.table.filter("_repeats").select(key)
        self.keys = key_lookup.narrowed(F.lit(True), [key])

    @contextmanager
    def resolved(
        self, deduplicate: Callable[[DataFrame], DataFrame], *excluded_keys: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield ``deduplicate(rows)`` without ``excluded_keys``. The result is only valid inside the ``with`` block.

        ``deduplicate`` must process each key independently and leave rows with a unique key unchanged, although
        it may drop columns.
        """
        key, excluded_keys = self._key, [keys.toDF(self._key) for keys in excluded_keys]
        candidates, passthrough = self._rows, None
        if not self.keys.is_small:
            matched_exclusions = [
                Lookup(self.keys.table.join(keys, key, "left_semi"))
                for keys in excluded_keys
            ]
            affected_keys = Lookup(
                reduce(
                    DataFrame.union,
                    (keys.table for keys in matched_exclusions),
                    self._repeated,
                )
            )
            candidates, passthrough = affected_keys.filter.split(self._rows, [key])
            excluded_keys = [keys.hinted for keys in matched_exclusions]
        deduplicated = deduplicate(candidates)
        filtered = reduce(
            lambda df, keys: df.join(keys, key, "left_anti"),
            excluded_keys,
            deduplicated,
        )
        with staged(filtered.select(deduplicated.columns), "resolved") as resolved:
            yield (
                resolved
                if passthrough is None
                else passthrough.select(deduplicated.columns).union(resolved)
            )
