"""Test the named jobs and the corpus pipeline on the sample corpus, edge-case rows and empty tables."""

import hashlib
import math
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    table,
)
from tests.support import plain
from tests.support.compare import assert_matches_sql, sorted_rows
from tripmart.cli import discover_jobs
from tripmart.llm import queries, recipe, sql
from tripmart.storage.scratch import stage

EXPECTED = {
    queries.near_duplicate_documents: sql.NEAR_DUPLICATE_GROUPS,
    queries.similar_documents: sql.BEST_MATCHES,
    queries.near_duplicate_embeddings: sql.EMBEDDING_GROUPS,
    queries.deduplicated_lines: sql.TEXTS_WITHOUT_REPEATED_LINES,
}
CLASSIFIERS = {queries.document_quality: "quality", queries.document_toxicity: "toxic"}
COLUMNS = {
    "documents": DOCUMENTS,
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in COLUMNS.items():
        table(spark, tables.get(name, []), schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def collect_row_counts(spark, corpus_dir):
    jobs = {**discover_jobs(queries), "pipeline": corpus_pipeline.run}
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                jobs,
                pool.map(
                    lambda job: len(job(spark, corpus_dir).collect()), jobs.values()
                ),
            )
        )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert assert_matches_sql(query(spark, sample_dir), EXPECTED[query], sample_dir) > 0


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path, query):
    labels, docs = (
        plain.read_table_rows(sample_dir, name) for name in ("labels", "documents")
    )
    scored = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    assert len(scored) == len(docs) and all(
        row.held_out == is_held_out(row.doc_id) for row in scored.values()
    )
    held_out = [row for row in labels if is_held_out(row["doc_id"])]
    for label in (0, 1):
        is_correct = [
            scored[row["doc_id"]].predicted == label
            for row in held_out
            if row[CLASSIFIERS[query]] == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0

    text_only_docs = [(row["doc_id"], row["text"], None, None, None) for row in docs]
    training_labels = [tuple(row.values()) for row in labels if row not in held_out]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=text_only_docs, labels=training_labels
    )
    assert sorted_rows(query(spark, corpus_dir)) == sorted_rows(scored.values())


def test_empty_tables_produce_empty_results(spark, tmp_path):
    assert set(collect_row_counts(spark, write_corpus(spark, tmp_path)).values()) == {0}


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None, None]], ids=["odd texts", "only nulls"]
)
def test_per_row_jobs_preserve_row_count_on_edge_cases(spark, tmp_path, texts):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(50 * n, text, None, None, None) for n, text in enumerate(texts)],
        labels=[(50 * n, 1, n % 2 or None) for n in range(len(texts))],
        embeddings=[
            (n, [None, [math.nan], [1.0]][n % 3], n or None) for n in range(len(texts))
        ],
    )
    counts = collect_row_counts(spark, corpus_dir)
    per_row_jobs = counts.keys() - {"similar_documents", "source_mixture", "pipeline"}
    assert {name: counts[name] for name in per_row_jobs} == dict.fromkeys(
        per_row_jobs, len(texts)
    )


def test_encode_documents_round_trips_every_text(spark):
    encoded_df = corpus_pipeline.encode_documents(
        spark, table(spark, enumerate(EDGE_CASE_TEXTS)), ""
    )
    assert encoded_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    expected = [
        hashlib.sha256((text or "").encode()).hexdigest() for text in EDGE_CASE_TEXTS
    ]
    assert [row.decoded_sha256 for row in sorted(encoded_df.collect())] == expected


def test_each_pipeline_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(5)
    texts = dict(
        enumerate("\n".join(random_text(rng, 60) for _ in range(4)) for _ in range(100))
    )
    footer = "\nall rights\nare hereby\nreserved"
    texts |= {0: texts[0] + footer, 1: texts[1] + footer, 3: random_text(rng, 300)}
    clean_ids = set(texts)
    texts |= {100: texts[2], 101: replace_random_words(rng, texts[3], 2)}
    spam = {
        doc_id: random_text(rng, 80).upper().replace(" ", "!! ")
        for doc_id in range(200, 240)
    }
    rows = [
        (doc_id, text, "en", f"src{doc_id % 2}", len(text))
        for doc_id, text in (texts | spam).items()
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows,
        labels=[(row[0], int(row[0] in texts), 0) for row in rows],
    )

    docs = table(spark, [*rows, rows[5]], DOCUMENTS)
    docs = input_df = docs.withColumns(
        {
            name: F.lit(name)
            for name in ("document", "domain", "n_lines", "epoch", "a.b")
        }
    )
    stage_outputs = []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, corpus_dir), name)
        stage_outputs.append(docs.collect())
    filtered, line_deduped, near_deduped, mixed, _ = stage_outputs

    assert {row.doc_id for row in filtered} == set(texts)
    expected = {doc_id: text for doc_id, text in texts.items() if doc_id != 100} | {
        1: texts[1].removesuffix(footer)
    }
    assert {row.doc_id: row.text for row in line_deduped} == expected and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(clean_ids)
    assert set(mixed) < set(near_deduped) and len(mixed) == pytest.approx(
        recipe.BUDGET_SHARE * len(clean_ids), abs=3
    )
    decoded_df = docs.select(
        "doc_id", recipe.load_byte_pair_codec(spark).decode("token_ids").cast("string")
    )
    assert sorted_rows(decoded_df) == sorted_rows([row[:2] for row in mixed])
    assert sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)["doc_id", "token_ids"]
    ) == sorted_rows(docs["doc_id", "token_ids"])
