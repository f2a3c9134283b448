import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, VOCABULARY, random_text, table
from tests.support.compare import assert_same_rows
from tripmart.llm.search import build_index, search
from tripmart.llm.wand import Searcher, Shard, count_terms


def terms(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force(docs, queries, k):
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None
    ]
    doc_freq = Counter(term for _, tf in term_counts for term in tf)
    avg_doc_length = sum(tf.total() for _, tf in term_counts) / len(term_counts)

    def compute_scaled_bm25(tf, query_terms):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        idf = {
            term: math.log1p(
                (len(term_counts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in query_terms
        }
        return sum(
            math.ceil(1e6 * idf[term] * tf[term] * 2.2 / (tf[term] + length_norm))
            for term in query_terms
        )

    expected = []
    for query_id, text in queries:
        top_k = sorted(
            (-compute_scaled_bm25(tf, tf.keys() & terms(text)), doc_id)
            for doc_id, tf in term_counts
        )[:k]
        expected += [
            (query_id, rank, doc_id, -score / 1e6)
            for rank, (score, doc_id) in enumerate(top_k, 1)
            if score
        ]
    return expected


@pytest.mark.parametrize(
    "k, shard_postings, block_terms", [(10, 10**6, 10**6), (3, 300, 400)]
)
def test_sharded_top_k_matches_brute_force(
    spark, tmp_path, k, shard_postings, block_terms
):
    rng = random.Random(k)
    texts = [random_text(rng, rng.choice([3, 30, 200])) for _ in range(600)]
    texts += [*[texts[0]] * 30, *EDGE_CASE_TEXTS, random_text(rng, 20_000)]
    docs = [
        *zip(rng.sample(range(10**6), len(texts)), texts),
        (-1, "twice"),
        (-1, "twice"),
        (None, "twice"),
    ]
    queries = list(
        enumerate(
            [*texts[:12], *EDGE_CASE_TEXTS, VOCABULARY[0], "twice unheard", "unheard"]
        )
    )

    conflicting_cols_df = table(spark, docs).withColumns(
        {name: F.lit(name) for name in ("terms", "lot", "score")}
    )
    index = build_index(conflicting_cols_df, str(tmp_path / "index"), shard_postings)
    queries_df = table(
        spark, [*queries, queries[0], (None, "twice")], "query_id bigint, text string"
    )
    assert_same_rows(
        search(index, queries_df, k, block_terms=block_terms),
        brute_force(docs, queries, k),
    )


@pytest.mark.parametrize("query_words", [2, 8, 100])
def test_pruning_skips_full_scoring_for_most_documents(query_words):
    rng = random.Random(query_words)
    texts, query = [
        random_text(rng, rng.randrange(20, 200)) for _ in range(3000)
    ], random_text(rng, query_words)
    term_counts = count_terms(pa.array(texts))
    shard = Shard.build(np.arange(len(texts)), [term_counts])
    idf = np.log1p((len(texts) - shard.list_sizes + 0.5) / (shard.list_sizes + 0.5))
    searcher = Searcher(shard, idf, term_counts.lengths.mean(), 1.2, 0.75)

    query += f" {VOCABULARY[0]}"
    ids, _ = searcher.best(
        np.flatnonzero(np.isin(shard.terms, count_terms(pa.array([query])).terms)), 10
    )
    assert ids.tolist() == [
        doc_id
        for _, _, doc_id, _ in brute_force(list(enumerate(texts)), [(0, query)], 10)
    ]
    assert searcher.evaluated < len(texts) / 5


def test_full_document_queries_need_few_exact_evaluations():
    rng = random.Random(0)
    texts = [random_text(rng, rng.randrange(200, 400)) for _ in range(1500)]
    texts[::3] = [text.replace(" ", "x ") for text in texts[::3]]
    term_counts = count_terms(pa.array(texts))
    shard = Shard.build(np.arange(len(texts)), [term_counts])
    idf = np.log1p((len(texts) - shard.list_sizes + 0.5) / (shard.list_sizes + 0.5))
    searcher = Searcher(shard, idf, term_counts.lengths.mean(), 1.2, 0.75)

    expected = brute_force(list(enumerate(texts)), list(enumerate(texts[:3])), 10)
    for query_index, text in enumerate(texts[:3]):
        top_k = [
            (doc_id, round(score * 1e6))
            for query_id, _, doc_id, score in expected
            if query_id == query_index
        ]
        posting_list_ids = np.flatnonzero(
            np.isin(shard.terms, count_terms(pa.array([text])).terms)
        )
        assert (
            list(zip(*searcher.best(posting_list_ids, 10, threshold=top_k[-1][1])))
            == top_k
        )
    assert searcher.evaluated < 3 * 80
