"""Candidate generation for a set similarity join using chosen-path trees.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree node samples its own
MinHash tokens and assigns its sets to child nodes by their values for those tokens. The branching factor is high
enough that a pair at the threshold is likely to collide in at least one branch at any depth, while the collision
probability of dissimilar pairs decays geometrically. All trees are built together, one Spark step per level.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import map_groups
from tripmart.llm.shingles import (
    TOKEN_BYTES,
    SIGNATURE_TOKENS,
    count_matching_tokens,
    unpack_sketches,
)
from tripmart.operators.graph.components import min_reachable_nodes
from tripmart.operators.joins import Lookup
from tripmart.storage.scratch import stage

# Minimum expected number of a node's branches in which a pair at the threshold collides. With a value near 1, the
# probability of sharing a leaf would decay with depth, and the number of trees would have to grow with the corpus.
_SHARED_BRANCHES = 2

# A node is split only if it holds at most half of its parent's sets, so this depth allows for billions of leaves.
_MAX_DEPTH = 32


@dataclass(frozen=True)
class Forest:
    """Forest parameters for ``sets`` sets. Each node has ``branches`` branches of ``tokens_per_branch`` tokens each."""

    sets: int
    threshold: float
    leaf_size: int
    trees: int
    branches: int
    tokens_per_branch: int
    least_agreement: int


def plan_forest(n_sets: int, threshold: float, recall: float, leaf_size: int) -> Forest:
    """Choose tree and branch counts so that a pair at ``threshold`` becomes a candidate with probability ``recall``.

    The bound holds at the maximum tree depth. Most pairs collide in a leaf near the root and have a much lower
    false negative rate.
    """
    if not (0.2 <= threshold <= 1 and 0 < recall < 1 and leaf_size >= 2):
        raise ValueError(
            "need 0.2 <= threshold <= 1, 0 < recall < 1 and leaf_size >= 2"
        )
    n_tokens = max(
        (count for count in range(1, 9) if threshold**count >= 0.5), default=1
    )

    match_counts = np.arange(SIGNATURE_TOKENS + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SIGNATURE_TOKENS, count)) for count in match_counts]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1.0 - threshold) ** (SIGNATURE_TOKENS - match_counts)
    )
    # Allow the sketch filter 0.1% of the false negative budget.
    min_matches = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 1000))

    for n_branches in itertools.count(
        math.ceil(_SHARED_BRANCHES / threshold**n_tokens)
    ):
        collision_prob = (match_counts >= min_matches).astype(float)
        for _ in range(_MAX_DEPTH):
            collision_prob = (
                1
                - (1 - (match_counts / SIGNATURE_TOKENS) ** n_tokens * collision_prob)
                ** n_branches
            )
        # Beyond this many trees, adding a branch improves recall at a lower cost.
        for n_trees in range(1, 2 * n_branches + 1):
            if match_pmf @ (1 - collision_prob) ** n_trees <= 1 - recall:
                return Forest(
                    n_sets,
                    threshold,
                    leaf_size,
                    n_trees,
                    n_branches,
                    n_tokens,
                    min_matches,
                )


def find_candidate_groups(summaries: DataFrame, forest: Forest) -> DataFrame:
    """Return groups of potentially similar sets as (``anchor``, ``id``) rows. The anchor is the group's minimum id.

    A node is split until it is either a *leaf* of at most ``leaf_size`` sets or a *dense node* (``is_crowd``), which
    holds over half of its parent's sets, meaning they are too similar to separate. A leaf compares its sketches
    pairwise and emits one group per connected component of candidate pairs; a dense node is emitted as one group.
    Groups with the same anchor are merged, so a near-duplicate cluster found by every tree is verified only a few times.
    """
    signatures = summaries.select("id", "signature")
    roots = F.explode(F.sequence(F.lit(1), F.lit(forest.trees)))
    assignments = _expand_nodes(
        signatures.withColumn("node", roots).withColumn("size", F.lit(forest.sets)),
        forest,
    )
    leaves, dense_groups = [], []
    while True:
        large_nodes = Lookup(
            _find_large_nodes(assignments, forest),
            growing=F.count_if(~F.col("is_crowd")),
        )
        leaves.append(
            large_nodes.not_matching(assignments, ["node"]).select("node", "id")
        )
        large_node_rows = large_nodes.join_to(assignments, ["node"], "inner")
        dense_groups.append(large_node_rows.filter("is_crowd").select("anchor", "id"))
        if not large_nodes.measured["growing"]:
            break
        frontier = large_node_rows.filter("NOT is_crowd").select("id", "node", "size")
        assignments = stage(
            _expand_nodes(frontier.join(signatures, "id"), forest), "nodes"
        )

    leaf_rows = reduce(DataFrame.union, leaves).withColumn(
        "size", F.count("*").over(Window.partitionBy("node"))
    )
    sketches = (
        leaf_rows.filter("size > 1")
        .drop("size")
        .join(summaries.select("id", "n_shingles", "sketch"), "id")
    )
    clusters = map_groups(
        sketches,
        ["node"],
        partial(_compare_leaves, forest=forest),
        "anchor bigint, id bigint",
    )
    return reduce(DataFrame.union, dense_groups, clusters).distinct()


def _expand_nodes(members: DataFrame, forest: Forest) -> DataFrame:
    """Assign each member of a ``node`` to one child per branch. The hash of the current path selects the next token."""
    paths = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(forest.branches)))
    )
    paths = paths.withColumn("node", F.xxhash64("node", "branch"))
    token = F.substring(
        "signature",
        (F.pmod("node", F.lit(SIGNATURE_TOKENS)) * TOKEN_BYTES + 1).cast("int"),
        TOKEN_BYTES,
    )
    for _ in range(forest.tokens_per_branch):
        paths = paths.withColumn("node", F.xxhash64("node", token))
    return paths.select("id", "node", F.col("size").alias("parent_size"))


def _find_large_nodes(assignments: DataFrame, forest: Forest) -> DataFrame:
    size = F.count("*")
    nodes = assignments.groupBy("node").agg(
        size.alias("size"),
        F.min("id").alias("anchor"),
        (2 * size > F.max("parent_size")).alias("is_crowd"),
    )
    return nodes.filter(F.col("size") > forest.leaf_size)


def _compare_leaves(batch: pa.RecordBatch, offsets: np.ndarray, forest: Forest) -> dict:
    """Compare all pairs of sets in each leaf by size and sketch, in vectorized passes over rows 1, 2, ... apart."""
    ids = batch["id"].to_numpy()
    sizes = batch["n_shingles"].to_numpy()
    sketches = unpack_sketches(batch["sketch"])
    leaf_sizes = np.diff(offsets)
    remaining_in_leaf = np.repeat(offsets[1:], leaf_sizes) - np.arange(len(ids)) - 1
    candidate_pairs = [np.empty((2, 0), np.int64)]
    for distance in range(1, leaf_sizes.max()):
        pairs = np.flatnonzero(remaining_in_leaf >= distance) + np.array(
            [[0], [distance]]
        )
        pairs = pairs[
            :,
            sizes[pairs].min(axis=0)
            >= np.floor(forest.threshold * sizes[pairs].max(axis=0)),
        ]
        candidate_pairs.append(
            pairs[:, count_matching_tokens(*sketches[pairs]) >= forest.least_agreement]
        )
    root = min_reachable_nodes(np.hstack(candidate_pairs), len(ids))
    has_candidate = np.bincount(root)[root] > 1
    return {"anchor": ids[root[has_candidate]], "id": ids[has_candidate]}
