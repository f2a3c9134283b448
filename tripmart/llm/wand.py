"""An inverted index shard with exact top-k search using block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). A document is fully scored only
if the block-level upper bounds of its terms sum to at least the current threshold. The paper finds those documents
by advancing one cursor at a time; here the same checks are vectorized over arrays of blocks and documents.

A full-document query has so many terms that many blocks survive pruning. Each posting therefore also has its own
upper bound, quantized to a few bits, and these are summed as bytes before any exact score is read. Queries are
batched so that many of them process a block while it is in the CPU cache.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from tripmart.llm.words import split_words

# Term scores are integer multiples of this unit, so sums are identical in any order and on any shard.
SCORE_UNIT = 1e-6

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_BLOCK_DOCS = 256
_COMMON_TERMS = 32
# Skip posting lists only up to this fraction of the threshold. Higher values let too many documents pass the bound.
_SKIPPED_SHARE = 0.1
# Quantized bounds are capped so that their sum over this many posting lists fits in a byte.
_LISTS_PER_SUM = 8
_QUANTIZATION_LEVELS = 255 // _LISTS_PER_SUM
_LISTS_PER_READ = 8192


class TermCounts(NamedTuple):
    """Distinct term hashes and counts per text, with each text's offsets and length in terms."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count the terms in each text, where a term is a lowercased run of letters, marks and digits."""
    words = split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " ")),
        _SEPARATORS,
    )
    terms = words.hashes.view(np.int64)
    for start, end in pairwise(words.offsets.tolist()):
        terms[start:end].sort()
    is_boundary = np.zeros(len(terms) + 1, bool)
    is_boundary[run_offsets(terms)] = is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    offsets = np.searchsorted(boundaries, words.offsets)
    return TermCounts(
        terms[boundaries[:-1]],
        _downcast(np.diff(boundaries)),
        offsets,
        np.diff(words.offsets),
    )


class Shard(NamedTuple):
    """Posting lists for sorted ``terms``, concatenated in ``docs`` and ``counts`` with sizes in ``list_sizes``.

    Documents are numbered by their dominant common term, which tends to separate languages, and then by length.
    Documents in a block therefore have similar terms and scores, which keeps the bounds tight.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, doc_ids: np.ndarray, chunks: Sequence[TermCounts]) -> Shard:
        lengths = np.concatenate([chunk.lengths for chunk in chunks])
        sizes = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
        terms = np.concatenate([chunk.terms for chunk in chunks])
        term_order = np.argsort(terms)
        terms = terms[term_order]
        counts = np.concatenate([chunk.counts for chunk in chunks])[term_order]
        docs = np.repeat(_downcast(np.arange(len(sizes))), sizes)[term_order]
        offsets = run_offsets(terms)
        doc_order = np.lexsort(
            (lengths, _dominant_term_ranks(offsets, docs, counts, len(sizes)))
        )
        docs = _downcast(np.argsort(doc_order))[docs]
        return cls(
            doc_ids[doc_order],
            lengths[doc_order],
            terms[offsets[:-1]],
            np.diff(offsets),
            docs,
            counts,
        )

    def postings_as_bytes(self) -> bytes:
        """Serialize all fields except ``terms`` and ``list_sizes``, which Spark needs to read directly."""
        buffer = io.BytesIO()
        for values in (self.doc_ids, self.lengths, self.docs, self.counts):
            np.save(buffer, values)
        return buffer.getvalue()

    @classmethod
    def restore(
        cls, terms: np.ndarray, list_sizes: np.ndarray, postings: bytes
    ) -> Shard:
        buffer = io.BytesIO(postings)
        doc_ids, lengths, docs, counts = (np.load(buffer) for _ in range(4))
        return cls(doc_ids, lengths, terms, list_sizes, docs, counts)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _dominant_term_ranks(
    offsets: np.ndarray, docs: np.ndarray, counts: np.ndarray, n_docs: int
) -> np.ndarray:
    """Return, per document, the rank of the common term that maximizes in-document count times shard-wide count."""
    totals = np.add.reduceat(counts, offsets[:-1], dtype=np.int64)
    ranks = np.zeros(n_docs, np.int64)
    max_weights = np.zeros(n_docs, np.int64)
    for rank, i in enumerate(np.argsort(-totals)[:_COMMON_TERMS], start=1):
        term_docs = docs[offsets[i] : offsets[i + 1]]
        weights = counts[offsets[i] : offsets[i + 1]] * totals[i]
        is_higher = weights > max_weights[term_docs]
        ranks[term_docs[is_higher]], max_weights[term_docs[is_higher]] = (
            rank,
            weights[is_higher],
        )
    return ranks


class Hits(NamedTuple):
    """Search results as parallel arrays of query indices, document ids and scores."""

    queries: np.ndarray
    doc_ids: np.ndarray
    scores: np.ndarray


class _Runs(NamedTuple):
    """A ragged array stored as consecutive runs of values."""

    values: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, run_ids: np.ndarray, n_runs: int) -> _Runs:
        """Build ``n_runs`` runs from values that are already sorted by run id."""
        sizes = np.bincount(run_ids, minlength=n_runs)
        return cls(values, lengths_to_offsets(sizes), sizes)

    def chosen(self, run_ids: np.ndarray) -> _Runs:
        sizes = self.sizes.take(run_ids)
        return _Runs(
            self.values.take(concat_ranges(self.offsets.take(run_ids), sizes)),
            lengths_to_offsets(sizes),
            sizes,
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, given one per value, within each run."""
        sums = np.zeros(len(self.sizes), np.int64)
        non_empty = np.flatnonzero(self.sizes)
        sums[non_empty] = np.add.reduceat(
            weights, self.offsets[non_empty], dtype=np.int64
        )
        return sums


class _Block(NamedTuple):
    """Postings for a block of consecutive documents.

    Long-list postings are ``cells`` of a matrix with a row per list and a column per document. Each has an exact
    score in ``impacts`` and a bound of ``steps`` times its document's ``step``. Short-list postings are kept separately.
    """

    doc_ids: np.ndarray
    maxima: np.ndarray
    cells: np.ndarray
    impacts: np.ndarray
    steps: np.ndarray
    step: np.ndarray
    short_lists: np.ndarray
    short_docs: np.ndarray
    short_impacts: np.ndarray

    def short_scores(self, queries_by_list: _Runs, n_queries: int) -> np.ndarray:
        """Return the score contribution of the short lists for each query and document."""
        matched = np.flatnonzero(queries_by_list.sizes.take(self.short_lists))
        queries = queries_by_list.chosen(self.short_lists.take(matched))
        postings = np.repeat(matched, queries.sizes)
        scores = np.zeros(n_queries * _BLOCK_DOCS, np.int64)
        cells = queries.values * _BLOCK_DOCS + self.short_docs.take(postings)
        np.add.at(scores, cells, self.short_impacts.take(postings))
        return scores.reshape(-1, _BLOCK_DOCS)


class Searcher:
    """Search a shard using BM25 scores and upper bounds precomputed from corpus-wide statistics.

    A *long* posting list averages at least one posting per block and stores per-block and overall maxima. In a
    short list, each posting is its own bound. ``evaluated`` counts the fully scored documents.
    """

    def __init__(
        self, shard: Shard, idf: np.ndarray, mean_length: float, k1: float, b: float
    ):
        self.evaluated = 0
        length_norm = k1 * (1 - b + b * shard.lengths / mean_length)
        impacts = np.repeat(idf * ((k1 + 1) / SCORE_UNIT), shard.list_sizes)
        impacts *= shard.counts / (shard.counts + length_norm[shard.docs])
        impacts = np.ceil(impacts, out=impacts).astype(np.int64)

        block_starts = np.arange(0, len(shard.doc_ids), _BLOCK_DOCS)
        long_lists = np.flatnonzero(
            (shard.list_sizes >= max(len(block_starts), 2)) & (idf > 0)
        )
        maxima = np.maximum.reduceat(
            impacts, lengths_to_offsets(shard.list_sizes)[:-1]
        )[long_lists]
        long_lists = long_lists[np.argsort(maxima)]
        self._list_maxima = np.sort(maxima)
        self._row_of = np.full(len(shard.terms), -1, np.int32)
        self._row_of[long_lists] = np.arange(len(long_lists))

        list_ids = np.repeat(_downcast(np.arange(len(shard.terms))), shard.list_sizes)
        block_ids = _downcast(np.arange(len(shard.doc_ids)) // _BLOCK_DOCS)[shard.docs]
        by_block = _Runs.of(
            np.argsort(block_ids, kind="stable"), block_ids, len(block_starts)
        )
        blocks = [
            self._block(
                shard.doc_ids[start : start + _BLOCK_DOCS],
                list_ids[idx],
                shard.docs[idx] - start,
                impacts[idx],
            )
            for start, idx in zip(
                block_starts,
                np.split(by_block.values, by_block.offsets[1:-1]),
                strict=True,
            )
        ]
        # Long documents tend to score highest, so processing them first raises the thresholds early.
        self._blocks = [
            blocks[block_id] for block_id in np.argsort(-shard.lengths[block_starts])
        ]

    def _block(
        self,
        doc_ids: np.ndarray,
        list_ids: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ) -> _Block:
        rows = self._row_of.take(list_ids).astype(np.int64)
        long_idx = np.flatnonzero(rows >= 0)
        short_idx = np.flatnonzero(rows < 0)
        short_fields = (
            list_ids[short_idx],
            _downcast(docs[short_idx]),
            impacts[short_idx],
        )
        rows = rows[long_idx]
        docs = docs[long_idx]
        impacts = impacts[long_idx]
        maxima = np.zeros(len(self._list_maxima), np.int64)
        step = np.ones(_BLOCK_DOCS, np.int64)
        np.maximum.at(maxima, rows, impacts)
        np.maximum.at(step, docs, -(-impacts // _QUANTIZATION_LEVELS))
        steps = np.ceil(impacts / step[docs]).astype(np.uint8)
        return _Block(
            doc_ids,
            maxima,
            rows * _BLOCK_DOCS + docs,
            impacts.astype(np.int32),
            steps,
            step,
            *short_fields,
        )

    def best(
        self, list_ids: np.ndarray, k: int, threshold: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run :meth:`best_of_each` for a single query and return the document ids and scores."""
        return self.best_of_each(
            list_ids, np.zeros(len(list_ids), np.int64), k, np.array([threshold])
        )[1:]

    def best_of_each(
        self, list_ids: np.ndarray, queries: np.ndarray, k: int, thresholds: np.ndarray
    ) -> Hits:
        """Return the top ``k`` documents per query in rank order, breaking ties by lowest id.

        ``list_ids`` and ``queries`` are parallel arrays pairing each posting list with a query index. A query's
        threshold is a score that ``k`` documents elsewhere are known to reach, or 0.
        """
        thresholds = np.maximum(thresholds, 1)
        rows = self._row_of.take(list_ids)
        long_idx = np.flatnonzero(rows >= 0)
        short_idx = np.flatnonzero(rows < 0)
        by_list = _Runs.of(
            queries[short_idx][np.argsort(list_ids[short_idx])],
            list_ids[short_idx],
            len(self._row_of),
        )
        query_rows, skipped, essential = self._parted_at_pivot(
            rows[long_idx], queries[long_idx], thresholds
        )
        # The last row stays zero and is used to pad the query batches.
        steps = np.zeros((len(self._list_maxima) + 1, _BLOCK_DOCS), np.uint8)
        impacts = np.zeros(steps.size, np.int32)
        batches = list(_batch_queries(essential, filling=len(steps) - 1))

        hits = Hits(*np.empty((3, 0), np.int64))
        for block in self._blocks:
            partial = block.short_scores(by_list, len(thresholds))
            skipped_max, essential_max = (
                runs.sums(block.maxima.take(runs.values))
                for runs in (skipped, essential)
            )
            # A query reads the block only if the summed maxima of all its lists reach its threshold.
            is_active = partial.max(axis=1) + skipped_max + essential_max >= thresholds
            if not len(active := np.flatnonzero(is_active)):
                continue
            steps.ravel()[block.cells], impacts[block.cells] = (
                block.steps,
                block.impacts,
            )
            bounds = _sum_quantized_bounds(steps, batches, is_active) * block.step
            bounds += partial.take(active, axis=0)
            competitive = np.flatnonzero(
                bounds.max(axis=1) >= (thresholds - skipped_max)[active]
            )
            bounds = bounds.take(competitive, axis=0)
            active = active[competitive]
            for limit in (k, _BLOCK_DOCS):
                positions, docs = _pop_candidates(
                    bounds, (thresholds - skipped_max)[active], limit
                )
                positions = positions[docs < len(block.doc_ids)]
                docs = docs[docs < len(block.doc_ids)]
                qids = active[positions]
                term_rows = query_rows.chosen(active[positions])
                cells = term_rows.values * _BLOCK_DOCS + np.repeat(
                    docs, term_rows.sizes
                )
                new_hits = Hits(
                    qids,
                    block.doc_ids[docs],
                    partial[qids, docs] + term_rows.sums(impacts.take(cells)),
                )
                hits = _merge_top_k(hits, new_hits, k, thresholds)
                self.evaluated += len(docs)
            steps.ravel()[block.cells] = impacts[block.cells] = 0
        return hits

    def _parted_at_pivot(
        self, rows: np.ndarray, queries: np.ndarray, thresholds: np.ndarray
    ) -> list[_Runs]:
        """Return each query's long lists by ascending maximum: all lists, those before the pivot, and the rest.

        Lists before the pivot cannot reach the threshold on their own, so pruning reads only their block maxima.
        """
        pairs = np.sort(queries << 32 | rows)
        queries, rows = pairs >> 32, pairs & (2**32 - 1)
        by_query = _Runs.of(rows, queries, len(thresholds))
        cumsum = lengths_to_offsets(self._list_maxima.take(rows))
        limits = cumsum[by_query.offsets[:-1]] + (thresholds * _SKIPPED_SHARE).astype(
            np.int64
        )
        is_skipped = cumsum[1:] < np.repeat(limits, by_query.sizes)
        return [
            by_query,
            *(
                _Runs.of(rows[mask], queries[mask], len(thresholds))
                for mask in (is_skipped, ~is_skipped)
            ),
        ]


def _batch_queries(
    rows: _Runs, filling: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar-sized queries and their rows, one column per query, padded to a multiple of ``_LISTS_PER_SUM``."""
    pending = np.argsort(-rows.sizes)[: np.count_nonzero(rows.sizes)]
    while len(pending):
        positions = np.arange(
            -(-rows.sizes[pending[0]] // _LISTS_PER_SUM) * _LISTS_PER_SUM
        )[:, None]
        queries, pending = np.split(
            pending, [max(_LISTS_PER_READ // len(positions), 1)]
        )
        row_matrix = rows.values.take(rows.offsets[queries] + positions, mode="clip")
        yield queries, np.where(positions < rows.sizes[queries], row_matrix, filling)


def _sum_quantized_bounds(
    steps: np.ndarray,
    batches: list[tuple[np.ndarray, np.ndarray]],
    is_active: np.ndarray,
) -> np.ndarray:
    """Sum each active query's rows of ``steps``."""
    positions = np.cumsum(is_active) - 1
    sums = np.zeros((positions[-1] + 1, _BLOCK_DOCS), np.uint32)
    buffer = np.empty(
        (max((rows.size for _, rows in batches), default=0), _BLOCK_DOCS), np.uint8
    )
    for queries, rows in batches:
        (active,) = is_active.take(queries).nonzero()
        if len(active):
            active_rows = rows.take(active, axis=1).ravel()
            cells = steps.take(
                active_rows, axis=0, out=buffer[: len(active_rows)], mode="clip"
            )
            # No byte can overflow, so eight documents can be summed at once as a single uint64.
            partial = np.add.reduce(
                cells.view(np.uint64).reshape(_LISTS_PER_SUM, -1)
            ).view(np.uint8)
            dtype = np.uint16 if len(rows) * _QUANTIZATION_LEVELS < 2**16 else np.uint32
            sums[positions[queries[active]]] = np.add.reduce(
                partial.reshape(-1, len(active), _BLOCK_DOCS), dtype=dtype
            )
    return sums


def _pop_candidates(
    bounds: np.ndarray, thresholds: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of each row's top ``limit`` bounds that reach its threshold, and zero them in place."""
    rows, columns = np.divmod(
        np.flatnonzero(bounds >= thresholds[:, None]), _BLOCK_DOCS
    )
    is_over_limit = np.bincount(rows, minlength=len(bounds)) > limit
    if len(over_limit := np.flatnonzero(is_over_limit)):
        top_cols = np.argpartition(bounds[over_limit], -limit)[:, -limit:]
        keep_mask = ~is_over_limit[rows]
        rows = np.append(rows[keep_mask], np.repeat(over_limit, limit))
        columns = np.append(columns[keep_mask], top_cols)
    bounds[rows, columns] = 0
    return rows, columns


def _merge_top_k(hits: Hits, new_hits: Hits, k: int, thresholds: np.ndarray) -> Hits:
    """Merge hits into each query's ranked top ``k``, raising ``thresholds`` in place for queries with ``k`` hits."""
    meets_threshold = new_hits.scores >= thresholds[new_hits.queries]
    if not meets_threshold.any():
        return hits
    queries, doc_ids, scores = (
        np.append(old, new[meets_threshold])
        for old, new in zip(hits, new_hits, strict=True)
    )
    order = np.lexsort((doc_ids, -scores, queries))
    ranks = (
        np.arange(len(order)) - lengths_to_offsets(np.bincount(queries))[queries[order]]
    )
    kth = order[ranks == k - 1]
    top_k = order[ranks < k]
    thresholds[queries[kth]] = scores[kth]
    return Hits(queries[top_k], doc_ids[top_k], scores[top_k])
