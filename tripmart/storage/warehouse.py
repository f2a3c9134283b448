"""Versioned Parquet tables with atomic multi-table commits.

Spark has no multi-table transactions, so every write goes to a new folder and each version is a small
JSON manifest listing the folders of every table. Readers open the latest manifest and never see a
partial load. A failed load can be retried without cleanup. Data is never modified in place or
deleted. Only one writer at a time is supported.

A partitioned table has one folder per write and *period* (partition value): a month as ``yyyy-MM``, a day as
``yyyy-MM-dd``, or ``Unknown``. Selecting a month also selects all of its daily partitions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.schema import Table, to_ddl
from tripmart.storage.files import Folder
from tripmart.storage.scratch import new_folder
from tripmart.storage.writing import PARTITION_COLUMN, run_concurrently, write_parquet

_UNPARTITIONED = "all"


class WriteResult(NamedTuple):
    """The result of a write: its row count, affected partitions and a callable that reads only the written rows."""

    row_count: int
    periods: frozenset[str]
    read: Callable[[], DataFrame]

    def together_with(self, other: WriteResult) -> WriteResult:
        """Combine the results of two writes to the same table."""
        row_count = self.row_count + other.row_count
        periods = self.periods | other.periods
        return WriteResult(
            row_count, periods, lambda: self.read().unionByName(other.read())
        )


class Snapshot:
    """A consistent view of all tables at one version."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.version: int = manifest["version"]
        self.notes: dict = manifest["notes"]
        self.root = root
        self._tables: dict[str, dict] = manifest["tables"]

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def periods(
        self, table: Table, period_filter: Collection[str] | None = None
    ) -> set[str]:
        """Return the table's non-empty partitions, optionally restricted to ``period_filter``."""
        existing_periods = self._tables[table.name]["folders"] if table in self else ()
        return {
            name
            for name in existing_periods
            if period_filter is None
            or name in period_filter
            or name.rpartition("-")[0] in period_filter
        }

    def folders(
        self, table: Table, periods: Collection[str] | None = None
    ) -> list[str]:
        """Return the data folders of the table or the given partitions, relative to the warehouse root."""
        selected_periods = sorted(self.periods(table, periods))
        return [
            folder
            for period in selected_periods
            for folder in self._tables[table.name]["folders"][period]
        ]

    def has_rows(self, table: Table) -> bool:
        return bool(self.periods(table))

    def read(
        self,
        table: Table,
        periods: Collection[str] | None = None,
        lineage: Collection[str] = (),
    ) -> DataFrame:
        """Read the table or the given partitions, appending the requested ``lineage`` columns."""
        if table not in self:
            raise LookupError(
                f"version {self.version} of {self.root} has no table {table.name}"
            )
        return self.read_folders(table, self.folders(table, periods), lineage)

    def create_views(self) -> None:
        """Register every table as a temporary view for SQL reports."""
        for name in self._tables:
            self.read(Table(name)).createOrReplaceTempView(name)

    def register_views(self, database: str) -> None:
        """Create a persistent view of each table in an existing catalog database, for dashboards and other sessions.

        Views are replaced one at a time. Readers that need cross-table consistency should use a snapshot.
        """
        root = Folder(self.spark, self.root).uri
        for table in map(Table, self._tables):
            schema, folders = self._schema(table), self.folders(table)
            if folders:
                path_glob = _quote_identifier(f"{root}/{{{','.join(folders)}}}")
                query = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM parquet.{path_glob}"
            else:
                null_exprs = (
                    f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
                    for field in schema
                )
                query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(table.name)} AS {query}"
            )

    def _schema(self, table: Table) -> StructType:
        return StructType.fromJson(self._tables[table.name]["schema"])

    def read_folders(
        self, table: Table, folders: Collection[str], lineage: Collection[str] = ()
    ) -> DataFrame:
        """Read a subset of the table's :meth:`folders`. Lineage columns are null for files written without them."""
        schema = self._schema(table)
        if lineage:
            lineage_schema = StructType.fromDDL(
                to_ddl({name: table.lineage[name] for name in lineage})
            )
            schema = StructType([*schema, *lineage_schema])
        if not folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until commit."""

    def create(self, *tables: Table) -> None:
        """Create empty tables with their declared schemas, skipping any that already exist."""
        for table in tables:
            if table not in self:
                schema = StructType.fromDDL(to_ddl(table.spark_types))
                self._tables[table.name] = {"folders": {}, "schema": schema.jsonValue()}

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append ``df``, creating the table from its schema if needed."""
        return self.replace(table, df, periods=())

    def replace(
        self,
        table: Table,
        df: DataFrame,
        periods: Collection[str] | None = None,
        is_ranged: bool = False,
    ) -> WriteResult:
        """Drop all partitions, or only ``periods``, and write ``df`` along with any lineage columns it has.

        Set ``is_ranged`` to skip the shuffle when ``df`` was read from the table and only filtered.
        """
        schema = StructType(
            [field for field in df.schema if field.name not in table.lineage]
        )
        if periods is not None and table in self:
            actual_schema = schema.simpleString()
            expected_schema = self._schema(table).simpleString()
            if actual_schema != expected_schema:
                raise ValueError(
                    f"{table.name} holds {expected_schema}, not {actual_schema}"
                )

        folder = f"{table.name}/{uuid.uuid4().hex}"
        row_count = write_parquet(
            df, f"{self.root}/{folder}", table, is_ranged=is_ranged
        )
        new_folders = self._folders_by_period(table, folder) if row_count else {}

        dropped_periods = self.periods(table, periods)
        self.withdraw(table, dropped_periods)
        entry = self._tables.setdefault(table.name, {"folders": {}})
        entry["schema"] = schema.jsonValue()
        for period, period_folder in new_folders.items():
            entry["folders"].setdefault(period, []).append(period_folder)
        lineage = [name for name in df.columns if name in table.lineage]
        read = partial(self.read_folders, table, new_folders.values(), lineage)
        return WriteResult(
            row_count, frozenset(dropped_periods | set(new_folders)), read
        )

    def withdraw(self, table: Table, periods: Collection[str]) -> None:
        """Drop the given partitions from this version's manifest. They must exist in the table."""
        for period in periods:
            del self._tables[table.name]["folders"][period]

    @contextmanager
    def hiding_appended(self, table: Table, since: Snapshot) -> Iterator[None]:
        """Hide rows added to an unpartitioned table after the ``since`` snapshot during an append-only block.

        The hidden rows remain part of this version. The caller must ensure that no incoming rows share their keys.
        """
        baseline_folders = since.folders(table)
        visible_folders = [
            folder for folder in self.folders(table) if folder in baseline_folders
        ]
        hidden_folders = [
            folder for folder in self.folders(table) if folder not in baseline_folders
        ]
        if hidden_folders:
            self._tables[table.name]["folders"] = (
                {_UNPARTITIONED: visible_folders} if visible_folders else {}
            )
        try:
            yield
        finally:
            if hidden_folders:
                self._tables[table.name]["folders"].setdefault(
                    _UNPARTITIONED, []
                ).extend(hidden_folders)

    def next_manifest(self) -> dict:
        return {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }

    def _folders_by_period(self, table: Table, folder: str) -> dict[str, str]:
        if not table.month_of:
            return {_UNPARTITIONED: folder}
        prefix = f"{PARTITION_COLUMN}="
        names = Folder(self.spark, f"{self.root}/{folder}").names()
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }


class Warehouse:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Folder(spark, f"{self.root}/_versions")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at ``root``, or a new one in the shared scratch folder if no root is given."""
        return cls(spark, root or new_folder(spark, "warehouse"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version`` (the latest by default), isolated from later commits."""
        return Snapshot(self.spark, self.root, self._manifest(version))

    def read(
        self,
        table: Table,
        periods: Collection[str] | None = None,
        lineage: Collection[str] = (),
    ) -> DataFrame:
        """Read a table at the latest version. Use :meth:`snapshot` for consistent reads across tables."""
        return self.snapshot().read(table, periods, lineage)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its writes as one version, unless the block raises."""
        draft = Transaction(self.spark, self.root, self._manifest())
        yield draft
        manifest = draft.next_manifest()
        self._versions.publish_text(
            _manifest_name(manifest["version"]), json.dumps(manifest)
        )

    def publish(self, tables: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Overwrite the given tables in one transaction and return DataFrames that read the written data."""
        with self.transaction() as draft:
            return run_concurrently(
                self.spark,
                lambda table: draft.replace(table, tables[table]).read(),
                tables,
            )

    def unused_folders(self, retained_versions: int) -> list[str]:
        """List folders unreferenced by the last ``retained_versions`` versions: overwritten data and failed writes.

        Deletion is left to the operator. Call this only when no load is running, as uncommitted folders also
        appear unreferenced.
        """
        if retained_versions < 1:
            raise ValueError("at least the newest version must be kept")
        latest_manifest = self._manifest()
        retained_snapshots = [
            self.snapshot(version)
            for version in range(1, latest_manifest["version"] + 1)[-retained_versions:]
        ]

        def find_unreferenced(folder: str, referenced_paths: set[str]) -> Iterator[str]:
            for name in Folder(self.spark, f"{self.root}/{folder}").names():
                child = f"{folder}/{name}"
                if any(path.startswith(f"{child}/") for path in referenced_paths):
                    yield from find_unreferenced(child, referenced_paths)
                elif child not in referenced_paths and not name.startswith(("_", ".")):
                    yield f"{self.root}/{child}"

        return [
            folder
            for name in latest_manifest["tables"]
            for folder in find_unreferenced(
                name,
                {
                    path
                    for snapshot in retained_snapshots
                    for path in snapshot.folders(Table(name))
                },
            )
        ]

    def _manifest(self, version: int | None = None) -> dict:
        committed_versions = [
            int(name.removesuffix(".json"))
            for name in self._versions.names()
            if name.endswith(".json")
        ]
        if version is None:
            version = max(committed_versions, default=0)
        if version == 0:
            return {"version": 0, "notes": {}, "tables": {}}
        if version not in committed_versions:
            raise LookupError(f"{self.root} has no version {version}")
        return json.loads(self._versions.read_text(_manifest_name(version)))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
