"""Exact top-k BM25 search over a document-sharded inverted index.

A term's postings are never collected on a single node, however frequent the term is. Every shard scores with global
corpus statistics, so merging the per-shard results gives the exact global top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    Batches,
    make_arrow_udf,
    map_batches,
    offsets_to_segment_ids,
    chunk_bounds,
    run_offsets,
)
from tripmart.llm.wand import SCORE_UNIT, Searcher, Shard, count_terms
from tripmart.operators.joins import Lookup
from tripmart.storage.scratch import stage, stage_with_metrics

_SHARD_SCHEMA = "n_docs bigint, n_terms bigint, first_id bigint, terms array<bigint>, list_sizes array<bigint>, postings binary"
_HIT_SCHEMA = "query_id bigint, doc_id bigint, points bigint"
_SAMPLING_BUCKETS = 2**30
_WAVE_GROWTH = 8
# Maximum number of queries, and approximate maximum number of terms, per batch run against a shard.
_BATCH_QUERIES = 2**12
_BATCH_TERMS = 2**20


def build_index(
    docs: DataFrame, output_dir: str, postings_per_shard: int = 3_000_000
) -> DataFrame:
    """Index the full ``text`` of every row into a new Parquet directory and return the index. Requires no shuffle.

    Each index row is a shard of about ``postings_per_shard`` postings. Terms are lowercased alphanumeric runs,
    identified by a 64-bit hash. A null or empty text counts as a document but never matches, duplicate rows are
    indexed as separate documents, and rows with a null ``doc_id`` are dropped. Other columns are ignored.
    """
    valid_docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    shards = map_batches(
        valid_docs,
        lambda batches: _build_shards(batches, postings_per_shard),
        _SHARD_SCHEMA,
    )
    # Write one row group per shard, so scans can split files at any shard and skip shards by sampling bucket ("lot").
    write_options = {
        "parquet.block.size": "1048576",
        "parquet.page.size.row.check.min": "1",
        "parquet.enable.dictionary": "false",
    }
    shards = shards.withColumn(
        "lot", F.pmod(F.xxhash64("first_id"), F.lit(_SAMPLING_BUCKETS))
    )
    shards.write.options(**write_options).parquet(output_dir)
    return docs.sparkSession.read.schema(shards.schema).parquet(output_dir)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top ``k`` documents for each query, as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    A query is the set of distinct terms in its ``text``. Each term adds ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b +
    b * length / mean length))``, rounded up to a millionth, where ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``.
    Ties are broken by ascending ``doc_id``. Queries are broadcast in blocks of about ``block_terms`` terms, so there
    is no limit on their number.

    Only documents matching at least one term are returned, so a query may have fewer than ``k`` rows, and a null or
    empty query has none. Rows with the same ``query_id`` are merged into one query, and null ids are dropped.
    """
    if k < 1 or not 0 <= k1 <= 10 or not 0 <= b <= 1:
        raise ValueError("need k >= 1, 0 <= k1 <= 10 and 0 <= b <= 1")
    terms_udf = make_arrow_udf(index.sparkSession, _distinct_terms, "array<bigint>")
    valid_queries = queries.filter("query_id IS NOT NULL")
    tokenized_queries = valid_queries.select(
        F.col("query_id").cast("bigint"), terms_udf("text").alias("terms")
    )
    tokenized_queries, metrics = stage_with_metrics(
        tokenized_queries, "queries", terms=F.sum(F.array_size("terms"))
    )
    num_shards, num_docs, num_terms = index.select(
        F.count("*"), F.sum("n_docs"), F.sum("n_terms")
    ).first()
    scoring = _ScoringParams(
        num_docs or 0, num_terms / num_docs if num_terms else 1.0, k, k1, b
    )

    shard_freqs = index.select(F.inline(F.arrays_zip("terms", "list_sizes"))).toDF(
        "term", "docs"
    )
    query_terms = Lookup(
        tokenized_queries.select(F.explode("terms").alias("term")).distinct()
    )
    doc_freqs = (
        shard_freqs.join(query_terms.hinted, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("docs").alias("docs"))
    )
    doc_freqs = stage(doc_freqs, "frequencies")

    num_blocks = max(math.ceil((metrics["terms"] or 0) / block_terms), 1)
    results = []
    for block_id in range(num_blocks):
        block_queries = tokenized_queries.filter(
            F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)) == block_id
        )
        results.append(
            _search_in_waves(
                index,
                num_shards,
                _collect_query_block(block_queries, doc_freqs, scoring),
                scoring,
            )
        )
    return reduce(DataFrame.union, results).select(
        "query_id",
        "rank",
        "doc_id",
        (F.col("points") / round(1 / SCORE_UNIT)).alias("score"),
    )


@dataclass(frozen=True)
class _ScoringParams:
    docs: int
    mean_length: float
    k: int
    k1: float
    b: float


@dataclass(frozen=True)
class _QueryBlock:
    """Queries sorted by id. ``terms`` holds indices into the sorted ``vocabulary`` and the parallel ``idf`` array."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray
    thresholds: np.ndarray


def _distinct_terms(texts: pa.Array) -> pa.Array:
    term_counts = count_terms(texts)
    return pa.ListArray.from_arrays(term_counts.offsets, term_counts.terms)


def _build_shards(batches: Batches, postings_per_shard: int) -> Batches:
    def build_shard_batch() -> pa.RecordBatch:
        shard = Shard.build(np.concatenate(doc_ids), term_counts)
        row = {
            "n_docs": len(shard.doc_ids),
            "n_terms": shard.lengths.sum(),
            "first_id": shard.doc_ids.min(),
            "terms": shard.terms,
            "list_sizes": shard.list_sizes,
            "postings": shard.postings_as_bytes(),
        }
        return pa.record_batch({name: [value] for name, value in row.items()})

    doc_ids, term_counts, shard_size = [], [], 0
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], min(postings_per_shard, 2**18)):
            doc_ids.append(batch["doc_id"][start:end].to_numpy().copy())
            term_counts.append(count_terms(batch["text"][start:end]))
            shard_size += len(term_counts[-1].terms) + end - start
            if shard_size >= postings_per_shard:
                yield build_shard_batch()
                doc_ids, term_counts, shard_size = [], [], 0
    if term_counts:
        yield build_shard_batch()


def _collect_query_block(
    queries: DataFrame, doc_freqs: DataFrame, scoring: _ScoringParams
) -> _QueryBlock:
    query_terms = queries.select("query_id", F.explode("terms").alias("term"))
    matched_terms = (
        doc_freqs.join(query_terms.select("term").distinct(), "term")
        .toArrow()
        .sort_by("term")
    )
    vocabulary = matched_terms["term"].to_numpy()
    doc_counts = matched_terms["docs"].to_numpy()
    idf = np.log1p((scoring.docs - doc_counts + 0.5) / (doc_counts + 0.5))

    query_keys, terms = (column.to_numpy() for column in query_terms.toArrow().columns)
    term_indices = _lookup_indices(vocabulary, terms)
    ids, query_keys = np.unique(query_keys[term_indices >= 0], return_inverse=True)
    pair_keys = np.sort(query_keys * len(vocabulary) + term_indices[term_indices >= 0])
    query_keys, term_indices = np.divmod(
        pair_keys[run_offsets(pair_keys)[:-1]], max(len(vocabulary), 1)
    )
    return _QueryBlock(
        ids,
        run_offsets(query_keys),
        term_indices.astype(np.int32),
        vocabulary,
        idf,
        np.zeros(len(ids), np.int64),
    )


def _lookup_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_values, values)
    return np.where(
        (indices < len(sorted_values))
        & (np.append(sorted_values, 0)[indices] == values),
        indices,
        -1,
    )


def _search_in_waves(
    index: DataFrame, num_shards: int, block: _QueryBlock, scoring: _ScoringParams
) -> DataFrame:
    """Search increasingly large random subsets of the shards, using the k-th best scores so far as thresholds.

    Later shards can then prune immediately and return very few rows instead of ``k`` per query.
    """
    sc = index.sparkSession.sparkContext
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("points"), "doc_id")
    )
    top_hits = None
    start = 0
    end = _SAMPLING_BUCKETS * 2 * sc.defaultParallelism // max(num_shards, 1) + 1
    while True:
        broadcast_block = sc.broadcast(block)
        wave_shards = index.filter(F.col("lot").between(start, end - 1)).select(
            "terms", "list_sizes", "postings"
        )
        hits = map_batches(
            wave_shards,
            lambda batches: _search_shards(batches, broadcast_block.value, scoring),
            _HIT_SCHEMA,
        )
        hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
        top_hits = stage(
            hits.withColumn("rank", rank).filter(F.col("rank") <= scoring.k), "hits"
        )
        broadcast_block.destroy()
        if end >= _SAMPLING_BUCKETS:
            return top_hits
        kth_hits = top_hits.filter(F.col("rank") == scoring.k).toArrow()
        thresholds = np.zeros(len(block.ids), np.int64)
        thresholds[np.searchsorted(block.ids, kth_hits["query_id"].to_numpy())] = (
            kth_hits["points"].to_numpy()
        )
        block = replace(block, thresholds=thresholds)
        start = end
        end = end * _WAVE_GROWTH


def _search_shards(
    batches: Batches, block: _QueryBlock, scoring: _ScoringParams
) -> Batches:
    for batch in batches:
        for terms, list_sizes, postings in zip(*batch.columns, strict=True):
            shard = Shard.restore(
                terms.values.to_numpy(), list_sizes.values.to_numpy(), postings.as_py()
            )
            term_to_list = _lookup_indices(shard.terms, block.vocabulary)
            if (term_to_list < 0).all():
                continue
            idf = np.zeros(len(shard.terms))
            idf[term_to_list[term_to_list >= 0]] = block.idf[term_to_list >= 0]
            searcher = Searcher(shard, idf, scoring.mean_length, scoring.k1, scoring.b)
            for start, end in _batch_bounds(block.offsets):
                list_ids = term_to_list.take(
                    block.terms[block.offsets[start] : block.offsets[end]]
                )
                query_indices = offsets_to_segment_ids(block.offsets[start : end + 1])[
                    list_ids >= 0
                ]
                hits = searcher.best_of_each(
                    list_ids[list_ids >= 0],
                    query_indices,
                    scoring.k,
                    block.thresholds[start:end],
                )
                columns = [block.ids[start + hits.queries], hits.doc_ids, hits.scores]
                yield pa.record_batch(columns, names=["query_id", "doc_id", "points"])


def _batch_bounds(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split queries, given their term offsets, into (start, end) ranges sized for one searcher call."""
    starts = offsets[:-1] + np.arange(len(offsets) - 1) * (
        _BATCH_TERMS // _BATCH_QUERIES
    )
    return pairwise(run_offsets(starts // _BATCH_TERMS).tolist())
