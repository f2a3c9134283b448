"""Community detection using synchronous, weighted label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.graph.edges import Graph, get_nodes, to_undirected
from tripmart.operators.joins import skew_safe_join
from tripmart.storage.scratch import checkpoint

_STEPS_PER_CHECKPOINT = 5


def propagate_labels(edges: DataFrame, num_steps: int) -> DataFrame:
    """Return each ``node``, its ``label`` and ``inside_share``, the fraction of its edge weight within its community.

    Every node starts with its own ID as its label. In each step, all nodes simultaneously adopt the label with
    the highest total weight among their neighbours. Ties go to the smallest label.
    """
    graph = Graph(to_undirected(edges))

    def sum_label_weights(labels: DataFrame) -> DataFrame:
        return (
            graph.send(labels)
            .groupBy("node", "label")
            .agg(F.sum("weight").alias("support"))
        )

    labels = get_nodes(graph.edges).selectExpr("node", "node AS label")
    for step in range(1, num_steps + 1):
        labels = (
            sum_label_weights(labels)
            .groupBy("node")
            .agg(F.expr("min(struct(-support, label)).label AS label"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == num_steps:
            labels = checkpoint(labels)

    neighbour_weights = sum_label_weights(labels).withColumnRenamed(
        "label", "neighbour_label"
    )
    return (
        skew_safe_join(neighbour_weights, labels, ["node"])
        .groupBy("node", "label")
        .agg(
            F.expr(
                "sum(if(neighbour_label = label, support, 0)) / sum(support) AS inside_share"
            )
        )
    )
