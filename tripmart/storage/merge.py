"""Key-based writes to warehouse tables: insert-if-absent, delete-and-insert and upsert."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_label, month_start
from tripmart.operators.joins import Lookup, slice_rows
from tripmart.schema import Table
from tripmart.storage.bucketed_keys import bucketed_keys, keeping_every_key
from tripmart.storage.scratch import staged
from tripmart.storage.warehouse import Transaction, Snapshot, WriteResult
from tripmart.storage.writing import partition_expr


def collect_months(rows: DataFrame, time_col: str) -> set[str]:
    """Return the distinct months in a timestamp column. Their low cardinality makes them safe to collect."""
    months = rows.select(month_start(time_col).alias("month")).distinct()
    return {label for (label,) in months.select(month_label("month")).collect()}


@contextmanager
def stored_keys(
    draft: Transaction,
    table: Table,
    offered: Lookup,
    months: Collection[str] | None = None,
) -> Iterator[DataFrame]:
    """Yield existing keys, including at least all that match ``offered``. Joins must finish within the block.

    Joining on the result avoids shuffling the table's full history. Small batches broadcast their keys, larger ones
    prefilter the scan with their key filter, and the largest use the bucketed key index. If the key determines the
    month, the scan is pruned to ``months``, which must cover all incoming keys.
    """
    existing_keys = draft.read(
        table, months if table.key_decides_month else None
    ).select(*table.key)
    if offered.is_small:
        yield F.broadcast(offered.matching(existing_keys, table.key))
    elif table.key_decides_month or not draft.has_rows(table):
        yield existing_keys
    elif offered.filter.is_sharp:
        candidate_keys, _ = offered.split(existing_keys, table.key)
        yield Lookup(candidate_keys).hinted
    else:
        with bucketed_keys(draft, table) as keys:
            yield keys


def exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against ``keys``. ``rows`` must be unique by key."""
    return rows.join(keys, keys.columns, "left_anti").select(rows.columns)


def append_new(draft: Transaction, table: Table, rows: DataFrame) -> WriteResult:
    """Append rows whose keys are not yet in the table, for any batch size. ``rows`` must be unique by key."""
    if not draft.has_rows(table):
        return draft.append(table, rows)
    with staged(rows, "incoming") as incoming_df:
        metrics = (
            {"periods": F.collect_set(partition_expr(table))}
            if table.key_decides_month
            else {}
        )
        incoming_keys = Lookup(incoming_df.select(*table.key), **metrics)
        with stored_keys(
            draft, table, incoming_keys, incoming_keys.measured.get("periods")
        ) as existing_keys:
            return draft.append(table, exclude_keys(incoming_df, existing_keys))


def _find_matching_keys(
    snapshot: Snapshot, table: Table, incoming_df: DataFrame, keys: Lookup | None = None
) -> Lookup:
    """Return the keys in both the table and a staged batch, with a ``periods`` metric if the table is partitioned.

    Spark has size statistics for staged data, so it broadcasts a small batch's keys instead of shuffling the table.
    For a large batch, passing its ``keys`` limits the shuffle to existing keys that pass their filter.
    """
    months = (
        collect_months(incoming_df, table.month_of) if table.key_decides_month else None
    )
    existing_df = snapshot.read(table, months)
    if keys and not keys.is_small:
        existing_df, _ = keys.split(existing_df, table.key)
    matched_df = existing_df.join(
        keys.hinted if keys else incoming_df, list(table.key), "left_semi"
    )
    if not table.month_of:
        return Lookup(matched_df.select(*table.key))
    return Lookup(
        matched_df.select(*dict.fromkeys([*table.key, table.month_of])),
        periods=F.collect_set(partition_expr(table)),
    )


def read_matching_rows(
    snapshot: Snapshot, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Read a partitioned table's rows that match a staged batch by key. Other partitions get a key-only scan."""
    matched_keys = _find_matching_keys(snapshot, table, incoming_df)
    return matched_keys.matching(
        snapshot.read(table, matched_keys.measured["periods"]), table.key
    )


def replace_keys(
    draft: Transaction, table: Table, keys: DataFrame, rows: DataFrame
) -> WriteResult:
    """Delete existing rows that match the staged ``keys`` and insert ``rows``.

    Only partitions with deletions are rewritten. Rows for other partitions are appended.
    """
    if (
        not draft.has_rows(table)
        or (matched_keys := _find_matching_keys(draft, table, keys)).is_empty
    ):
        return draft.append(table, rows)
    periods = matched_keys.measured.get("periods")
    unchanged_df = matched_keys.not_matching(
        draft.read(table, periods, table.lineage), table.key
    )
    return draft.replace(
        table, unchanged_df.unionByName(rows, allowMissingColumns=True), periods
    )


def _find_superseded_periods(
    snapshot: Snapshot, table: Table, matched_keys: Lookup, gives_way: Column
) -> set[str]:
    """Return the partitions in which every row matches an incoming key and satisfies ``gives_way``."""
    by_period = snapshot.read(
        table, matched_keys.measured["periods"], table.lineage
    ).groupBy(partition_expr(table))
    candidate_counts = {
        period: row_count
        for period, row_count, all_replaceable in by_period.agg(
            F.count("*"), F.every(gives_way)
        ).collect()
        if all_replaceable
    }
    if not candidate_counts:
        return set()
    match_counts = matched_keys.table.groupBy(partition_expr(table)).count().collect()
    return {
        period
        for period, row_count in match_counts
        if row_count == candidate_counts.get(period)
    }


def merge(
    draft: Transaction,
    table: Table,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    keys: Lookup | None = None,
    gives_way: Column | None = None,
) -> WriteResult:
    """Upsert rows into a table, rewriting only the partitions that contain matching keys.

    ``rows`` must be unique by key. ``combine`` receives the union of incoming and existing rows and must return one
    row per key with the same columns. If ``keys`` is given, ``rows`` is not staged and must be cheap to read.
    ``gives_way`` is a predicate for existing rows that ``combine`` overwrites entirely. A partition is dropped
    without merging if all of its rows satisfy the predicate and match an incoming key.
    """
    if not draft.has_rows(table):
        return draft.append(table, rows)
    if not table.month_of:
        return draft.replace(table, combine(draft.read(table).unionByName(rows)))

    with (
        nullcontext(rows) if keys else staged(rows, "incoming")
    ) as incoming_df, keeping_every_key(draft, table):
        matched_keys, superseded_periods = (
            _find_matching_keys(draft, table, incoming_df, keys),
            set(),
        )
        if gives_way is not None and not matched_keys.is_small:
            superseded_periods = _find_superseded_periods(
                draft, table, matched_keys, gives_way
            )
        affected_periods = set(matched_keys.measured["periods"])
        if affected_periods == superseded_periods:
            return draft.replace(table, incoming_df, affected_periods)
        if superseded_periods:
            matched_keys = Lookup(
                matched_keys.table.filter(
                    ~partition_expr(table).isin(*superseded_periods)
                )
            )

        matched_keys = matched_keys.narrowed(F.lit(True), table.key)
        existing_df = draft.read(
            table, affected_periods - superseded_periods, table.lineage
        )
        (matched_df, unchanged_df), (updates_df, inserts_df) = matched_keys.split(
            existing_df, table.key
        ), matched_keys.split(incoming_df, table.key)
        upserts_df = combine(
            matched_df.unionByName(updates_df, allowMissingColumns=True)
        ).unionByName(inserts_df, allowMissingColumns=True)
        if existing_df.count() <= slice_rows(existing_df):
            # Shuffling is cheap at this size, and a single write produces fewer files.
            return draft.replace(
                table, unchanged_df.unionByName(upserts_df), affected_periods
            )
        rewrite_result = draft.replace(
            table, unchanged_df, affected_periods, is_ranged=True
        )
        return rewrite_result.together_with(
            draft.append(table, upserts_df.select(unchanged_df.columns))
        )
