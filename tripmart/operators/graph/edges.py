"""Edge table utilities and message passing between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import find_hot_keys, skew_safe_join, slice_rows
from tripmart.storage.scratch import checkpoint, checkpoint_with_metrics


class Graph:
    """An edge table that is checkpointed once and reused across iterations.

    Hubs (nodes with too many outgoing edges for one task) are also detected once, then salted in every iteration.
    """

    def __init__(self, edges: DataFrame):
        self.edges, metrics = checkpoint_with_metrics(edges, edges=F.count("*"))
        self._hubs = None
        if metrics["edges"] > slice_rows(edges):
            hubs = checkpoint(find_hot_keys(self.edges, ["source"]))
            self._hubs = None if hubs.isEmpty() else hubs

    def send(self, state: DataFrame) -> DataFrame:
        """Join each edge to the state of its source ``node``, returning messages with the target as ``node``."""
        source_state = state.withColumnRenamed("node", "source")
        if self._hubs is None:
            messages = self.edges.join(source_state, "source")
        else:
            messages = skew_safe_join(
                self.edges, source_state, ["source"], hot=self._hubs
            )
        return messages.withColumnRenamed("target", "node")


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints in a ``node`` column."""
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each connected pair in both directions, with ``weight`` summed over both directions."""
    bidirectional = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "weight"
    )
    return bidirectional.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop to every node, flagged by ``is_loop`` and with its other columns null.

    Each node then receives its own state along with its neighbours' messages. An iteration therefore reads the
    state only once, so the query plan grows linearly instead of doubling with each iteration.
    """
    loops = get_nodes(edges).selectExpr(
        "node AS source", "node AS target", "true AS is_loop"
    )
    return edges.withColumn("is_loop", F.lit(False)).unionByName(
        loops, allowMissingColumns=True
    )
