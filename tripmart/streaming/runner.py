"""Exactly-once processing of a stream into a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmart.storage.files import Folder
from tripmart.storage.warehouse import Transaction, Snapshot, Warehouse

# Snapshot metadata key for the number of committed batches.
_BATCHES_KEY = "batches"


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> Snapshot:
    """Process all data that has arrived since the last call, and return the resulting snapshot.

    Each micro-batch is committed as one version that also records the batch count. On restart, Spark replays
    its last batch: a committed batch is skipped, and an uncommitted one left no visible writes. Each
    warehouse supports a single stream and stores that stream's checkpoint.
    """

    def get_committed_batch_count() -> int:
        return warehouse.snapshot().notes.get(_BATCHES_KEY, 0)

    def commit_batch(batch: DataFrame, batch_count: int) -> None:
        with warehouse.transaction() as txn:
            process_batch(txn, batch)
            txn.notes[_BATCHES_KEY] = batch_count

    def commit_batch_if_new(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= get_committed_batch_count():
            commit_batch(batch, batch_id + 1)

    checkpoint_path = f"{warehouse.root}/_stream"
    if (
        get_committed_batch_count()
        and not Folder(warehouse.spark, checkpoint_path).exists()
    ):
        # Without the checkpoint, batch IDs would restart at 0 and new rows would be skipped as already committed.
        raise FileNotFoundError(
            f"the stream's checkpoint {checkpoint_path} is gone; restore it or fill a new warehouse"
        )

    writer = stream.writeStream.foreachBatch(commit_batch_if_new).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()

    if _BATCHES_KEY not in warehouse.snapshot().notes:
        # No data has arrived yet. Commit an empty batch so readers see empty tables instead of missing ones.
        commit_batch(warehouse.spark.createDataFrame([], stream.schema), 0)
    return warehouse.snapshot()
