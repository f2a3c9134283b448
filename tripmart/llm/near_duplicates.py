"""Near-duplicate detection using a chosen-path join over MinHash tokens, verified against the full shingle sets.

No step materializes all pairs in a group. Documents with identical sets are deduplicated first, the trees generate
candidate groups, and each group is compared exactly in tiles that emit only enough edges to connect similar documents.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import make_arrow_udf, map_groups
from tripmart.llm.chosen_path import find_candidate_groups, plan_forest
from tripmart.llm.shingles import (
    SUMMARY_SCHEMA,
    intersection_sizes,
    shingle_sets,
    summarise,
)
from tripmart.llm.tiles import assign_to_tiles, with_representative
from tripmart.operators.graph.components import (
    connected_components,
    min_reachable_nodes,
)
from tripmart.operators.joins import Lookup
from tripmart.storage.scratch import stage, stage_with_metrics

# When sizing slices, a document counts as one unit of weight per this many shingles, rounded up.
_SHINGLES_PER_WEIGHT = 1024


def near_duplicate_groups(
    docs: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    leaf_size: int = 256,
    slice_size: int = 384,
) -> DataFrame:
    """Group near duplicates, returning one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    Words are split on ASCII whitespace, with A to Z lowercased. Two documents are linked if their shingle sets have a
    Jaccard similarity of at least ``threshold``. ``component_id`` is the minimum id in the connected component, and
    that document is kept. There are no false positives, and a pair exactly at the threshold is found with probability
    at least ``recall``. ``leaf_size`` limits the size of tree nodes compared by sketch, and ``slice_size`` limits the
    number of documents compared exactly at one time.

    A text shorter than one shingle yields a single shingle. Null or blank texts have no shingles and are never linked.
    Rows with a null id are dropped. For duplicate ids, the row with the lowest text hash is used.
    Other columns are ignored. Empty input returns an empty result.
    """
    texts = docs.select(_id_column(), _version_column(), "text").filter(
        "id IS NOT NULL"
    )
    summary_udf = make_arrow_udf(
        docs.sparkSession,
        partial(summarise, words_per_shingle=words_per_shingle),
        SUMMARY_SCHEMA,
    )
    summaries = _keep_first_version(
        texts.select("id", "version", summary_udf("text").alias("summary"))
    )
    summaries = stage(summaries.select("id", "version", "summary.*"), "summaries")

    fingerprint_groups = with_representative(
        summaries.filter("n_shingles > 0"), ["fingerprint"]
    )
    unique_sets, metrics = stage_with_metrics(
        fingerprint_groups.filter("id = representative"), "sets", sets=F.count("*")
    )
    candidate_groups = find_candidate_groups(
        unique_sets, plan_forest(metrics["sets"], threshold, recall, leaf_size)
    )
    weights = unique_sets.select(
        "id",
        "version",
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight"),
    )
    candidates = stage(candidate_groups.join(weights, "id"), "candidates")

    candidate_texts = Lookup(candidates.select("id", "version").distinct()).matching(
        texts, ["id", "version"]
    )
    verify = partial(
        _verify_candidates,
        words_per_shingle=words_per_shingle,
        threshold=Fraction(threshold).limit_denominator(),
    )
    edges = _find_verified_links(
        candidates.drop("version"),
        _keep_first_version(candidate_texts).drop("version"),
        verify,
        slice_size,
    )
    exact_match_edges = fingerprint_groups.selectExpr(
        "id AS source", "representative AS target"
    )
    components = connected_components(
        summaries.selectExpr("id AS node", "n_shingles"), edges.union(exact_match_edges)
    )
    return components.selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "node = component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, with all columns unchanged.

    Rows with a null id or no words are retained, except that each non-null id appears at most once.
    """
    groups = near_duplicate_groups(docs, **options)
    keyed_docs = docs.select(
        _id_column(), _version_column(), F.struct("*").alias("row")
    )
    deduplicated = Lookup(groups.filter("NOT kept").select(_id_column())).not_matching(
        keyed_docs, ["id"]
    )
    duplicate_ids = Lookup(
        keyed_docs.filter("id IS NOT NULL")
        .groupBy("id")
        .count()
        .filter("count > 1")
        .select("id")
    )
    if not duplicate_ids.is_empty:
        first_versions = _keep_first_version(
            duplicate_ids.matching(deduplicated, ["id"]), F.to_json("row")
        )
        deduplicated = duplicate_ids.not_matching(deduplicated, ["id"]).union(
            first_versions
        )
    return deduplicated.select("row.*")


def _id_column() -> Column:
    return F.col("doc_id").cast("bigint").alias("id")


def _version_column() -> Column:
    return F.xxhash64("text").alias("version")


def _keep_first_version(df: DataFrame, *tie_breakers: Column) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy("version", *tie_breakers)
    )
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _find_verified_links(
    candidates: DataFrame, texts: DataFrame, verify: partial, slice_size: int
) -> DataFrame:
    """Return edges that yield the same connected components as all similar pairs within the candidate groups.

    The first pass compares documents within slices, each of which includes the group's anchor. This fully resolves
    small groups and connects large near-duplicate clusters at linear cost. In groups with multiple slices, only members
    still outside the largest component are then compared with all other members.
    """

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        tiles_with_text = tiles.select("anchor", "tile", "id").join(texts, "id")
        return map_groups(
            tiles_with_text, ["anchor", "tile"], verify, "source bigint, target bigint"
        )

    slice_counts = candidates.groupBy("anchor").agg(
        F.ceil(F.sum("weight") / slice_size).alias("slices")
    )
    large_groups = Lookup(slice_counts.filter("slices > 1"))
    if large_groups.is_empty:
        return compare_tiles(candidates.withColumn("tile", F.lit(0)))

    texts = stage(texts, "texts")
    slice_ids = F.expr(
        "explode(if(id = anchor, sequence(0, slices - 1), array(pmod(xxhash64(anchor, id), slices))))"
    )
    tiled_candidates = (
        large_groups.join_to(candidates, ["anchor"])
        .fillna({"slices": 1})
        .withColumn("tile", slice_ids)
    )
    edges = stage(compare_tiles(tiled_candidates), "links")

    components = connected_components(
        large_groups.matching(candidates, ["anchor"]).withColumnRenamed("id", "node"),
        edges,
    )
    component_sizes = components.groupBy("anchor", "component").count()
    group_stats = component_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("components"),
    )
    unresolved_groups = Lookup(group_stats.filter("components > 1"))
    if unresolved_groups.is_empty:
        return edges
    members = unresolved_groups.join_to(components, ["anchor"], "inner")
    members = members.selectExpr(
        "anchor", "node AS id", "weight", "component != largest AS is_active"
    )
    return edges.union(compare_tiles(assign_to_tiles(members, ["anchor"], slice_size)))


def _verify_candidates(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    words_per_shingle: int,
    threshold: Fraction,
) -> dict:
    """Link each document to the minimum id in its connected component per tile, using exact Jaccard similarity."""
    ids = batch["id"].to_numpy()
    component_ids = ids.copy()
    for start, end in pairwise(offsets.tolist()):
        intersection = intersection_sizes(
            *shingle_sets(batch["text"][start:end], words_per_shingle)
        )
        union = (
            intersection.diagonal() + intersection.diagonal()[:, None] - intersection
        )
        is_similar = threshold.denominator * intersection >= threshold.numerator * union
        component_ids[start:end] = ids[
            start
            + min_reachable_nodes(
                np.array(np.nonzero(np.triu(is_similar))), end - start
            )
        ]
    return {
        "source": ids[ids != component_ids],
        "target": component_ids[ids != component_ids],
    }
