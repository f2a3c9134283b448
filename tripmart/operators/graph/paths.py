"""Shortest paths using Bellman-Ford relaxation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.graph.edges import Graph, with_self_loops
from tripmart.storage.scratch import checkpoint_with_metrics

_STEPS_PER_CHECKPOINT = 4


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from an origin with its minimum ``cost`` and the fewest ``hops`` at that cost.

    Edges are directed and must have a non-negative integer ``weight``. Only nodes that improved in the previous
    iteration propagate their cost.
    """
    graph = Graph(with_self_loops(edges.select("source", "target", "weight")))
    state = origins.selectExpr(
        "node", "named_struct('cost', 0L, 'hops', 0) AS best", "true AS improved"
    )
    candidate = F.expr(
        "if(is_loop, best, named_struct('cost', best.cost + weight, 'hops', best.hops + 1))"
    )
    previous_best = F.min(F.when(F.col("is_loop"), F.col("best")))
    relaxation_aggs = [
        F.min(candidate).alias("best"),
        (~F.min(candidate).eqNullSafe(previous_best)).alias("improved"),
    ]

    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = (
                graph.send(state)
                .filter("is_loop OR improved")
                .groupBy("node")
                .agg(*relaxation_aggs)
            )
        state, metrics = checkpoint_with_metrics(state, improved=F.count_if("improved"))
        if not metrics["improved"]:
            return state.select("node", "best.*")
