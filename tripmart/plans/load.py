"""The load stage: load the transform outputs into warehouse tables, enforcing their declared keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import month_set
from tripmart.operators.dedup import least_row
from tripmart.operators.joins import Lookup
from tripmart.plans.transform import read_output
from tripmart.quality.constraints import (
    violated_constraints,
    validate_schema,
    cast_to_schema,
    rejection_reason,
)
from tripmart.schema import DIMENSIONS, STAR_TABLES, TRIPS_FACT, Table
from tripmart.star.assemble import Star
from tripmart.star.fact import build_fact
from tripmart.storage.merge import stored_keys, exclude_keys
from tripmart.storage.scratch import staged
from tripmart.storage.warehouse import Transaction, Snapshot, Warehouse
from tripmart.storage.writing import run_concurrently

REJECTED_TRIPS = Table("rejected_trips", key=("ride_id", "reason"))

Result = TypeVar("Result")


class LoadFailed(RuntimeError):
    """Raised when a table fails to load. Nothing is committed, so readers still see the previous version."""

    def __init__(self, table: Table):
        super().__init__(f"loading {table.name} failed; nothing was published")
        self.table = table


class LoadCounts(NamedTuple):
    """Row counts for one table: input rows, rows that violated a constraint, and rows inserted."""

    offered: int
    rejected: int
    loaded: int


class _ValidationResult(NamedTuple):
    new_rows: DataFrame | None
    offered: int
    rejected: int


def quarantine_of(table: Table) -> Table:
    """Return the quarantine table for ``table``, which stores each rejected row with a ``reason``."""
    return Table(
        f"{table.name}_rejected", columns={**table.spark_types, "reason": "string"}
    )


def _run_per_table(
    spark: SparkSession, step: Callable[[Table], Result], tables: Iterable[Table]
) -> dict[Table, Result]:
    def run_step(table: Table) -> Result:
        try:
            return step(table)
        except Exception as error:
            raise LoadFailed(table) from error

    return run_concurrently(spark, run_step, tables)


def _load_dimensions_then_fact(
    spark: SparkSession, load_table: Callable[[Table], Result]
) -> dict[Table, Result]:
    """Load the five dimensions concurrently, then the fact table once they have all succeeded."""
    return {
        **_run_per_table(spark, load_table, DIMENSIONS),
        **_run_per_table(spark, load_table, [TRIPS_FACT]),
    }


def _quarantine_rows(txn: Transaction, table: Table, invalid_rows: DataFrame) -> None:
    """Append rows to the quarantine table, skipping identical rows rejected by an earlier load."""
    quarantine = quarantine_of(table)
    if txn.has_rows(quarantine):
        with staged(invalid_rows, "rejected") as rejected:
            txn.append(quarantine, rejected.subtract(txn.read(quarantine)))
    else:
        txn.append(quarantine, invalid_rows)


def _validate_output(
    txn: Transaction, table: Table, incoming: DataFrame
) -> _ValidationResult:
    """Validate an output's schema, quarantine its invalid rows, and identify the valid rows that are new.

    One pass over the ids and names counts rows, rejections and duplicate keys. Full rows are grouped only if
    there are duplicates, keeping the row that sorts first per key, and are not read at all if no key is new. If the
    target table is no larger than the output, its keys are aggregated in the same pass.
    """
    validate_schema(table, incoming)
    key_cols = list(table.key)
    flagged = incoming.withColumn("reason", rejection_reason(table))
    metric_exprs = {
        "offered": F.expr("zeroifnull(sum(offers))"),
        "rejected": F.expr("zeroifnull(sum(rejected))"),
        "fit_keys": F.expr("count_if(offers > rejected)"),
        **({"months": month_set(table.month_of)} if table.key_decides_month else {}),
    }
    key_flags = flagged.select(*key_cols, "reason", F.lit(False).alias("is_stored"))
    single_pass = txn.has_rows(table) and txn.read(table).count() <= incoming.count()
    if single_pass:
        key_flags = key_flags.union(
            txn.read(table).select(*key_cols, F.lit(None), F.lit(True))
        )
    key_counts = key_flags.groupBy(key_cols).agg(
        F.count_if(~F.col("is_stored")).alias("offers"),
        F.count("reason").alias("rejected"),
        F.bool_or("is_stored").alias("is_stored"),
    )
    keys = Lookup(key_counts, **metric_exprs)
    metrics = keys.measured
    if metrics["rejected"]:
        _quarantine_rows(txn, table, flagged.filter("reason IS NOT NULL"))

    valid_rows = flagged.filter("reason IS NULL").drop("reason")
    new_key_count = metrics["fit_keys"]
    if metrics["offered"] - metrics["rejected"] > metrics["fit_keys"]:
        valid_rows = least_row(valid_rows, key_cols)
    if txn.has_rows(table):
        if single_pass:
            matched = Lookup(
                keys.table.filter("offers > rejected AND is_stored").select(key_cols),
                keys=F.count("*"),
            )
        else:
            valid_keys = keys.narrowed(F.expr("offers > rejected"), key_cols)
            with stored_keys(
                txn, table, valid_keys, metrics.get("months")
            ) as existing_keys:
                matched = Lookup(
                    valid_keys.table.join(existing_keys, key_cols, "left_semi"),
                    keys=F.count("*"),
                )
        valid_rows = exclude_keys(valid_rows, matched.hinted)
        new_key_count = new_key_count - matched.measured["keys"]
    return _ValidationResult(
        valid_rows if new_key_count else None, metrics["offered"], metrics["rejected"]
    )


def load_star(warehouse: Warehouse, folder: str) -> dict[Table, LoadCounts]:
    """Append the six transform outputs to the warehouse in a single transaction.

    Each key is loaded once, even if it is duplicated within or across loads. Rows that violate a constraint are
    quarantined; a schema mismatch in any output fails the whole load before any table is loaded.
    """
    spark = warehouse.spark

    def validate_table(table: Table) -> _ValidationResult:
        return _validate_output(txn, table, read_output(spark, folder, table))

    def load_table(table: Table) -> LoadCounts:
        new_rows, input_count, rejected_count = validation_results[table]
        return LoadCounts(
            input_count,
            rejected_count,
            0 if new_rows is None else txn.append(table, new_rows).row_count,
        )

    with warehouse.transaction() as txn:
        txn.create(*STAR_TABLES, *map(quarantine_of, STAR_TABLES))
        validation_results = _run_per_table(spark, validate_table, STAR_TABLES)
        return _load_dimensions_then_fact(spark, load_table)


def publish_star(warehouse: Warehouse, star: Star) -> None:
    """Overwrite all six tables with a conformed star schema in a single transaction."""
    with warehouse.transaction() as txn:

        def replace_table(table: Table) -> None:
            validate_schema(table, star[table])
            txn.replace(table, star[table])

        _load_dimensions_then_fact(warehouse.spark, replace_table)


def count_visible_rows(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each of the six star schema tables in ``snapshot``."""
    counts = (
        snapshot.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("visible_rows")
        )
        for table in STAR_TABLES
    )
    return reduce(DataFrame.union, counts)


def conform_trips(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Write valid trips to the fact table, and quarantine the rest with one row per violated constraint.

    Returns the rejected trips with all their columns, so that they can be fixed and reloaded.
    """
    with staged(
        trips.withColumn("reasons", violated_constraints()), "trips"
    ) as flagged:
        tables = {
            TRIPS_FACT: cast_to_schema(
                TRIPS_FACT, build_fact(flagged.filter(F.size("reasons") == 0))
            ),
            REJECTED_TRIPS: flagged.select(
                *trips.columns, F.explode("reasons").alias("reason")
            ),
        }
        return warehouse.publish(tables)[REJECTED_TRIPS]
