"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with
the logarithm of a component's size rather than with its diameter. A *link* is an edge directed from the
larger ID (``node``) to the smaller ID (``parent``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import Lookup, skew_safe_join, slice_rows
from tripmart.shipping import ship_package
from tripmart.storage.scratch import checkpoint, stage, stage_with_metrics


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column with the smallest ID reachable from each ``node``, treating edges as undirected.

    A leaf (one parent, no children) always belongs to its parent's component. Each iteration therefore prunes
    the leaves to shrink the graph, and they are reattached in reverse order at the end. Once the remaining
    link count is within the per-task row limit, a single task finishes the contraction.
    """
    links = edges.filter("source != target").selectExpr(
        "greatest(source, target) node", "least(source, target) parent"
    )
    links, link_count = _contract_partitions(links)
    pruned_leaves = []
    while (
        link_count > slice_rows(links)
        and not (inner_nodes := Lookup(_find_inner_nodes(links))).is_empty
    ):
        pruned_leaves.append(inner_nodes.not_matching(links, ["node"]))
        reparented = checkpoint(
            _large_star(checkpoint(inner_nodes.matching(links, ["node"])))
        )
        links, link_count = _contract_partitions(_small_star(reparented))
    if 1 < link_count <= slice_rows(links):
        links, _ = _contract_partitions(links.coalesce(1))
    for leaves in reversed(pruned_leaves):
        links = stage(links.union(_reparent_links(leaves, links)), "links")
    return (
        nodes.join(links, "node", "left")
        .withColumn("component", F.coalesce("parent", "node"))
        .drop("parent")
    )


def _find_inner_nodes(links: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and a child. If there are none, the links form stars."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    flagged = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS is_inner")
    )
    return flagged.filter("is_inner").selectExpr("id AS node")


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _reparent_links(links: DataFrame, parent_mapping: DataFrame) -> DataFrame:
    """Replace each link's parent using ``parent_mapping`` (at most one row per node), keeping unmapped parents."""
    joined = skew_safe_join(
        links, parent_mapping.toDF("parent", "onward"), ["parent"], "left"
    )
    return joined.select("node", F.coalesce("onward", "parent").alias("parent"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's smallest parent, if it has one."""
    return _reparent_links(links, _min_parents(links)).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach the node's other parents to it."""
    joined = skew_safe_join(links, _min_parents(links), ["node"])
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _contract_partitions(links: DataFrame) -> tuple[DataFrame, int]:
    """Contract each partition's links into stars, one chunk at a time. This map-side combine saves iterations.

    Returns the staged links and their count. They are written as a table because a checkpoint would retain the
    planner's size estimate, which each self-join squares until query planning stalls.
    """
    chunk_size = slice_rows(links)

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes = pa.concat_arrays(
            [batch.column(side) for side in (0, 1) for batch in batches]
        )
        ids, indices = np.unique(
            nodes.to_numpy(zero_copy_only=False), return_inverse=True
        )
        roots = min_reachable_nodes(indices.reshape(2, -1), len(ids))
        is_child = roots != np.arange(len(ids))
        return pa.record_batch(
            [pa.array(side[is_child], nodes.type) for side in (ids, ids[roots])],
            batches[0].schema,
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    ship_package(links.sparkSession)
    staged, metrics = stage_with_metrics(
        links.mapInArrow(contract_partition, links.schema), "links", links=F.count("*")
    )
    return staged, metrics["links"]


def min_reachable_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(num_nodes)``, given a 2 x N array of edges."""
    roots = np.arange(num_nodes)
    while (edges[0] != edges[1]).any():
        # Union-find: attach each edge's larger root to the smaller one, then compress the paths.
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots
