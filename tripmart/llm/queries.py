"""Queries that apply each operator to the tables in a corpus folder: ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import recipe
from tripmart.llm.corpus import is_held_out, read_corpus_table, read_documents
from tripmart.llm.embedding_duplicates import embedding_duplicate_groups
from tripmart.llm.line_dedup import remove_repeated_lines
from tripmart.llm.near_duplicates import near_duplicate_groups
from tripmart.llm.quality import fit_quality_model, score_quality
from tripmart.llm.search import build_index, search
from tripmart.llm.secret_scan import (
    RULES,
    label_candidates_by_rule,
    fit_secret_model,
    scan_secrets,
)
from tripmart.llm.token_files import read_token_files, write_token_files
from tripmart.llm.toxicity import fit_lexicon, score_toxicity
from tripmart.storage.scratch import new_folder


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a word-bigram Jaccard similarity of at least 0.8, and flag the one to keep per group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), words_per_shingle=2, threshold=0.8
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of each document whose id is a multiple of 50."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter("doc_id % 50 = 0").selectExpr("doc_id AS query_id", "text")
    return search(build_index(docs, new_folder(spark, "index")), queries, k=10)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = recipe.load_byte_pair_codec(spark, tokenizer_dir)
    round_tripped = read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        F.array_size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("coded.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(
    spark: SparkSession, data_dir: str, reviewed: DataFrame | None = None
) -> DataFrame:
    """Return each document's secret spans, match counts per rule and a digest of the rule-matched spans.

    The model is trained on rule-based findings from the corpus. Optional ``reviewed`` findings provide examples of
    other secret types and of non-secrets. Without them, every candidate that matches no rule is a negative example.
    """
    docs = read_documents(spark, data_dir)
    findings = label_candidates_by_rule(docs)
    model = (
        fit_secret_model(findings)
        if reviewed is None
        else fit_secret_model(reviewed, unreviewed=findings)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return scan_secrets(docs, model).select(
        "doc_id",
        *(
            F.array_size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lexicon on the 80% training split and predict the probability that each document is toxic."""
    docs = read_documents(spark, data_dir)
    lexicon = fit_lexicon(docs, recipe.read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(score_toxicity(docs, lexicon, "score"), 0.5)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, duplicate group and keep flag, matching within labels at cosine similarity 0.98."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the 80% training split and predict the probability that each document is high quality."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, recipe.read_training_labels(spark, data_dir, "quality")
    )
    return _to_predictions(
        score_quality(docs, model, "score"), recipe.QUALITY_THRESHOLD
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any sequence of three or more lines that occurs earlier in the corpus."""
    return remove_repeated_lines(read_documents(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as range-coded token ids, read it back and return each document's offset, length and CRC32."""
    output = output or new_folder(spark, "tokens")
    # This tokenizer drops whitespace and splits letters from punctuation, so it can be applied word by word.
    tokenizer = recipe.resolve_tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output,
        tokenizer,
        end_id=1,
        by_word=True,
    )
    tokenized_docs = read_token_files(spark, output)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for each epoch to match the target domain, language and source weights."""
    return recipe.build_mixture(read_documents(spark, data_dir)).drop("document")


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
