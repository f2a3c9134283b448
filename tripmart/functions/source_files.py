"""Filter on ``source_file`` so that predicate pushdown skips data from other files.

Spark does not push ``timestamp_ntz`` predicates down to Parquet, so a ``landed_at`` range alone causes a full scan.
It does push down an IN list of file names, which Parquet checks against each row group's statistics and dictionary.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capped because the names are embedded in the query plan sent to every task.
_MAX_FILE_NAMES = 10_000


def collect_file_names() -> Column:
    """Aggregate the distinct source file names. Return null if there are too many or any is null or invalid UTF-8."""
    names = F.collect_set("source_file")
    is_valid_name = F.coalesce(F.is_valid_utf8("source_file"), F.lit(False))
    return F.when(
        (F.count_if(~is_valid_name) == 0) & (F.size(names) <= _MAX_FILE_NAMES), names
    )


def in_files(names: Collection[str] | None) -> Column:
    """Build a pruning predicate from the result of :func:`collect_file_names`.

    Every record matches if ``names`` is None, so callers must also apply an exact filter.
    """
    return F.lit(True) if names is None else F.col("source_file").isin(sorted(names))
