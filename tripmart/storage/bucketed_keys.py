"""A bucketed key index for joining large batches to a table without shuffling its existing keys.

The index is updated only when a batch is too large to broadcast, and each existing key is shuffled into it once.
The version's ``notes`` track which table folders are indexed. If any of them is removed, the index is rebuilt.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schema import Table
from tripmart.storage.files import Folder
from tripmart.storage.warehouse import Transaction


def _metadata_key(table: Table) -> str:
    return f"bucketed keys of {table.name}"


def _get_valid_index(draft: Transaction, table: Table) -> dict | None:
    index = draft.notes.get(_metadata_key(table))
    return (
        index if index and set(index["covers"]) <= set(draft.folders(table)) else None
    )


@contextmanager
def bucketed_keys(draft: Transaction, table: Table) -> Iterator[DataFrame]:
    """Yield all of a table's keys from a bucketed catalog table that is dropped on exit. May contain duplicates."""
    spark = draft.spark
    key_cols = list(table.key)
    index_name = f"tripmart_keys_{uuid.uuid4().hex}"
    empty_index = {
        "buckets": int(spark.conf.get("spark.sql.shuffle.partitions")),
        "covers": [],
        "parts": [],
    }
    index = draft.notes[_metadata_key(table)] = (
        _get_valid_index(draft, table) or empty_index
    )
    unindexed_folders = sorted(set(draft.folders(table)) - set(index["covers"]))
    new_keys = draft.read_folders(table, unindexed_folders).select(key_cols)

    location = (
        Folder(spark, f"{draft.root}/_keys/{table.name}")
        .uri.replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE {index_name} ({new_keys.schema.toDDL()}, part STRING) USING parquet PARTITIONED BY (part) "
        f"CLUSTERED BY ({', '.join(key_cols)}) INTO {index['buckets']} BUCKETS LOCATION '{location}'"
    )
    try:
        for partition_id in index["parts"]:
            spark.sql(
                f"ALTER TABLE {index_name} ADD PARTITION (part = '{partition_id}')"
            )
        if unindexed_folders:
            partition_id = uuid.uuid4().hex
            new_keys.repartition(index["buckets"], *key_cols).withColumn(
                "part", F.lit(partition_id)
            ).write.insertInto(index_name)
            index["covers"] += unindexed_folders
            index["parts"].append(partition_id)
        yield spark.table(index_name).select(key_cols)
    finally:
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        spark.sql(f"DROP TABLE {index_name}")


@contextmanager
def keeping_every_key(draft: Transaction, table: Table) -> Iterator[None]:
    """Keep the key index valid while the block rewrites table folders. The block must not remove any keys."""
    index = _get_valid_index(draft, table)
    yield
    if index:
        index["covers"] = sorted(set(index["covers"]) & set(draft.folders(table)))
