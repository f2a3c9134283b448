"""Find near-duplicate embeddings using cross-polytope LSH candidates verified by exact cosine similarity."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import make_arrow_udf, map_groups
from tripmart.llm.cross_polytope import CrossPolytopeHasher, plan_hasher, unit_length
from tripmart.llm.tiles import assign_to_tiles, with_representative
from tripmart.operators.graph.components import (
    connected_components,
    min_reachable_nodes,
)
from tripmart.operators.joins import Lookup
from tripmart.storage.scratch import stage

_BUCKET_KEYS = ["label", "dimensions", "hash_table", "code"]
_IS_COMPARABLE = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""


def embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.99999,
    probes: int = 3,
    slice_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates, returning one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at least ``threshold``.
    ``n_links`` counts a row's direct links, ``component_id`` is the minimum id in its connected component, and the
    row with that id is kept. There are no false positives, and a pair exactly at the threshold is found with
    probability ``recall``.

    Exact duplicates are compared only once. Skewed buckets are split across tasks in slices of ``slice_size``
    vectors, and tasks return per-vector counts instead of pairs. Counting the links within a cluster of distinct
    near-duplicates still requires a matrix multiplication that is quadratic in the cluster size.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Rows with a null id are dropped, and repeated
    ids are deduplicated by keeping the greatest (embedding, label). Other columns are ignored, and empty input
    produces an empty result.
    """
    df = vectors.selectExpr(
        "bigint(vec_id) AS id",
        "label",
        f"if({_IS_COMPARABLE}, embedding, NULL) AS embedding",
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("embedding"), F.desc("label"))
    )
    df = (
        df.filter("id IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )
    fingerprint_cols = {
        "dimensions": F.array_size("embedding"),
        "hash": F.xxhash64("embedding"),
        "second_hash": F.xxhash64(F.lit(1), "embedding"),
    }
    df = stage(df.withColumns(fingerprint_cols), "vectors")
    n_vectors, dimensions = df.select(
        F.count("dimensions"), F.max("dimensions")
    ).first()
    hasher = plan_hasher(n_vectors, dimensions or 1, threshold, recall, probes, seed)

    exact_groups = with_representative(df, ["label", *fingerprint_cols])
    codes_udf = make_arrow_udf(
        vectors.sparkSession,
        partial(_compute_bucket_codes, hasher=hasher),
        "array<bigint>",
    )
    deduplicated = exact_groups.filter(
        "id = representative AND embedding IS NOT NULL"
    ).drop("hash", "second_hash")
    deduplicated = stage(
        deduplicated.withColumn("codes", codes_udf("embedding")), "codes"
    )

    tiles = assign_to_tiles(
        _bucket_entries(deduplicated, hasher), _BUCKET_KEYS, slice_size
    ).drop("weight")
    candidates = tiles.join(
        deduplicated.select("id", "copies", "embedding", "codes"), "id"
    )
    candidates = candidates.withColumn(
        "codes", F.slice("codes", 1, F.col("hash_table") * hasher.probes)
    )
    verify = partial(_verify_candidates, threshold=threshold, probes=hasher.probes)
    edges = map_groups(
        candidates,
        [*_BUCKET_KEYS, "tile"],
        verify,
        "source bigint, target bigint, links bigint",
    )
    edges = stage(edges, "links")

    nodes = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = connected_components(nodes, edges).withColumnRenamed(
        "node", "representative"
    )
    return (
        Lookup(nodes)
        .join_to(
            exact_groups.select("id", "representative", "copies"), ["representative"]
        )
        .selectExpr(
            "id AS vec_id",
            "copies - 1 + zeroifnull(links) AS n_links",
            "coalesce(component, representative) AS component_id",
            "id = coalesce(component, representative) AS kept",
        )
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _compute_bucket_codes(
    embeddings: pa.Array, hasher: CrossPolytopeHasher
) -> pa.Array:
    lengths = pc.list_value_length(embeddings).to_numpy()
    codes = np.empty((len(embeddings), hasher.tables, hasher.probes), np.int64)
    for length in np.unique(lengths):
        codes[lengths == length] = hasher.codes(
            unit_length(_to_matrix(embeddings.filter(lengths == length)))
        )
    return pa.ListArray.from_arrays(
        np.arange(len(codes) + 1) * codes[0].size, codes.ravel()
    )


def _bucket_entries(vectors: DataFrame, hasher: CrossPolytopeHasher) -> DataFrame:
    """Return one row per vector and probed bucket. ``is_active`` marks primary buckets; two inactive rows never pair."""
    entries = vectors.selectExpr(
        "id", "label", "dimensions", "posexplode(codes) AS (place, code)"
    )
    return entries.withColumns(
        {
            "hash_table": F.expr(f"int(place DIV {hasher.probes})"),
            "is_active": F.col("place") % hasher.probes == 0,
            "weight": F.lit(1),
        }
    ).drop("place")


def _verify_candidates(
    batch: pa.RecordBatch, offsets: np.ndarray, threshold: float, probes: int
) -> dict:
    """Return the linked row count and minimum reachable id for each vector with links first found in its tile."""
    ids, copies, slices, tables = (
        batch[name].to_numpy() for name in ("id", "copies", "slice", "hash_table")
    )
    is_primary = batch["is_active"].to_numpy(zero_copy_only=False)
    link_counts = np.zeros(len(ids), np.int64)
    component_ids = ids.copy()
    for start, end in pairwise(offsets.tolist()):
        tile = slice(start, end)
        # The smaller id probes the primary bucket of the larger, so a pair collides at most once per table.
        pair_mask = np.triu(
            np.broadcast_to(is_primary[tile], (end - start, end - start)), 1
        )
        if (slices[tile] != slices[start]).any():
            pair_mask &= slices[tile, None] != slices[tile]
        earlier_codes = _to_matrix(batch["codes"][tile]).reshape(
            end - start, tables[start], probes
        )
        pairs = _exclude_seen_pairs(np.array(np.nonzero(pair_mask)), earlier_codes)
        if pairs.size:
            unit_vectors = unit_length(_to_matrix(batch["embedding"][tile]))
            pairs = pairs[
                :, (unit_vectors @ unit_vectors.T)[pairs[0], pairs[1]] >= threshold
            ]
            link_counts[tile] = np.bincount(
                pairs.ravel(), copies[tile][pairs[::-1].ravel()], end - start
            )
            component_ids[tile] = ids[tile][min_reachable_nodes(pairs, end - start)]
    return {
        "source": ids[link_counts > 0],
        "target": component_ids[link_counts > 0],
        "links": link_counts[link_counts > 0],
    }


def _exclude_seen_pairs(pairs: np.ndarray, earlier_codes: np.ndarray) -> np.ndarray:
    """Drop pairs that already collided in an earlier table, so each link is counted exactly once."""
    for codes in earlier_codes.swapaxes(0, 1):
        if not pairs.size:
            break
        pairs = pairs[:, (codes[pairs[0]] != codes[pairs[1], :1]).all(axis=1)]
    return pairs
