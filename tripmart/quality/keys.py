"""Checks for the primary and foreign key constraints that the warehouse declares but does not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rules import any_of
from tripmart.schema import FOREIGN_KEYS, STATIONS_DIM, ForeignKey, Table


def count_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count each table's total rows, null-key rows, duplicate keys and surplus rows beyond the first per key."""

    def count_violations(table: Table) -> DataFrame:
        row_count = F.col("count")
        has_key = ~any_of(map(F.isnull, table.key))
        return (
            tables[table]
            .groupBy(*table.key)
            .count()
            .agg(
                F.lit(table.name).alias("table_name"),
                F.zeroifnull(F.sum(row_count)).alias("row_count"),
                F.zeroifnull(F.sum(F.when(~has_key, row_count))).alias("keyless_rows"),
                F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
                F.zeroifnull(F.sum(F.when(has_key, row_count - 1))).alias(
                    "surplus_rows"
                ),
            )
        )

    return reduce(DataFrame.union, map(count_violations, tables))


def count_orphans(
    tables: Mapping[Table, DataFrame], foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the non-null rows, orphan rows and distinct orphan values for each foreign key.

    Instead of one join per foreign key, all columns referencing a table are aggregated together with its primary
    key. Partial aggregation reduces hot keys before the shuffle, and duplicate target keys cause no fan-out.
    """
    by_target: dict[Table, list[ForeignKey]] = {}
    for key in foreign_keys:
        by_target.setdefault(key.target, []).append(key)
    return reduce(
        DataFrame.union,
        (_count_orphans(tables, target, keys) for target, keys in by_target.items()),
    )


def _count_orphans(
    tables: Mapping[Table, DataFrame], target: Table, keys: list[ForeignKey]
) -> DataFrame:
    # Role 0 is the target's primary key; the foreign keys are numbered from 1.
    columns = [(target, *target.key), *((key.table, key.column) for key in keys)]
    values = reduce(
        DataFrame.union,
        (
            tables[table].selectExpr(f"{name} AS value", f"{role} AS role")
            for role, (table, name) in enumerate(columns)
        ),
    )
    role_counts = (
        F.count_if(F.col("role") == role).alias(f"uses_{role}")
        for role in range(len(columns))
    )
    value_counts = values.filter("value IS NOT NULL").groupBy("value").agg(*role_counts)

    orphan_metrics = (
        F.struct(
            F.lit(key.name).alias("foreign_key"),
            F.expr(f"zeroifnull(sum(uses_{role})) AS checked_rows"),
            F.expr(
                f"zeroifnull(sum(uses_{role}) FILTER (WHERE uses_0 = 0)) AS orphan_rows"
            ),
            F.expr(f"count_if(uses_{role} > 0 AND uses_0 = 0) AS orphan_keys"),
        )
        for role, key in enumerate(keys, start=1)
    )
    return value_counts.agg(F.array(*orphan_metrics).alias("findings")).select(
        F.inline("findings")
    )


def find_duplicate_station_keys(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the station ids that would be duplicated if ``incoming`` were appended to ``existing``."""
    columns = list(STATIONS_DIM.columns)
    combined = existing.selectExpr(*columns, "true AS is_stored").union(
        incoming.selectExpr(*columns, "false")
    )
    return (
        combined.groupBy(columns)
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("incoming"),
        )
        .groupBy("station_id")
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("incoming").alias("incoming_rows"),
            F.count_distinct("station_name").alias("distinct_names"),
            F.sum(F.when(F.col("stored") > 0, F.col("incoming")).otherwise(0)).alias(
                "already_stored"
            ),
        )
        .filter("stored_rows + incoming_rows > 1")
    )
