"""Weighted PageRank with a proven bound on every score's relative error.

The scores solve x = 1 + Ax, where A is the damped transition matrix, and are normalised to sum to 1. Dangling
nodes need no special handling in this form, since uniform teleportation only changes the scale. If one more
iteration changes no entry by more than e, every entry is within a factor of 1 +/- e of its limit.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.graph.edges import Graph, with_self_loops
from tripmart.operators.joins import skew_safe_join
from tripmart.storage.scratch import checkpoint, checkpoint_with_metrics

# Iterations between checkpoints. The node state holds the input in x0 and the iterates in x1 to x5.
_STEPS = range(1, 6)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Edges must have a positive ``weight``.

    Power iteration converges slowly when regions are barely connected. Every few steps, the iterates are therefore
    combined to minimise the residual (reduced rank extrapolation), which needs only a small Gram matrix.
    Extrapolation is disabled if it ever falls behind the guaranteed convergence rate of plain iteration.
    """
    graph = Graph(_build_transitions(checkpoint(edges)))
    state = graph.edges.filter("is_loop").select(
        F.col("source").alias("node"), F.lit(1 / (1 - damping)).alias("x0")
    )
    iterates = [F.col(f"x{step}") for step in _STEPS]
    metric_exprs = _convergence_metrics()

    residual_bound, use_extrapolation = math.inf, True
    while True:
        for step in _STEPS:
            state = _run_iteration(graph, state, step, damping)
        state, metrics = checkpoint_with_metrics(state, **metric_exprs)
        # Normalising by the total can double the relative error.
        if metrics["largest_change"] <= tolerance / (2 + tolerance):
            return state.select(
                "node", (iterates[-1] / (metrics["total"] or 1)).alias("score")
            )

        use_extrapolation = (
            use_extrapolation and metrics["total_change"] <= residual_bound
        )
        residual_bound = metrics["total_change"] * damping ** len(_STEPS)
        extrapolated = sum(
            weight * x
            for weight, x in zip(_extrapolation_weights(metrics["gram"]), iterates)
        )
        state = state.select(
            "node", (extrapolated if use_extrapolation else iterates[-1]).alias("x0")
        )


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Compute each edge's transition probability (``share``) and add a self-loop for each node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    joined = skew_safe_join(with_self_loops(edges), out_weights, ["source"], "left")
    return joined.selectExpr("source", "target", "is_loop", "weight / outflow AS share")


def _convergence_metrics() -> dict[str, Column]:
    """Build aggregates for the last delta's max and L1 norms, the score total and the Gram matrix of all deltas."""
    deltas = [f"(x{step} - x{step - 1})" for step in _STEPS]
    return {
        "largest_change": F.expr(f"zeroifnull(max(abs({deltas[-1]})))"),
        "total_change": F.expr(f"sum(abs({deltas[-1]}))"),
        "total": F.sum(f"x{_STEPS[-1]}"),
        "gram": F.array(
            *(F.expr(f"sum({left} * {right})") for left in deltas for right in deltas)
        ),
    }


def _run_iteration(
    graph: Graph, state: DataFrame, step: int, damping: float
) -> DataFrame:
    """Compute the iterate ``x<step>``, keeping the columns of previous iterates."""
    previous_iterates = (
        F.expr(f"max(x{i}) FILTER (WHERE is_loop) AS x{i}") for i in range(step)
    )
    next_iterate = F.expr(
        f"1 + {damping}D * zeroifnull(sum(share * x{step - 1})) AS x{step}"
    )
    return graph.send(state).groupBy("node").agg(*previous_iterates, next_iterate)


def _extrapolation_weights(gram: list[float]) -> list[float]:
    """Return weights that sum to 1 and minimise the norm of the weighted sum of deltas."""
    size = math.isqrt(len(gram))
    matrix = np.reshape(gram, (size, size))
    weights = np.linalg.solve(
        matrix / matrix.trace() + 1e-13 * np.eye(size), np.ones(size)
    )
    return (weights / weights.sum()).tolist()
