"""Build a tokenized training mixture from raw documents: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every stage except the
last preserves its input columns. Edge cases are handled as documented by the operators in :mod:`tripmart.llm`, and
every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import recipe
from tripmart.llm.corpus import read_documents
from tripmart.llm.line_dedup import remove_repeated_lines
from tripmart.llm.near_duplicates import drop_near_duplicates
from tripmart.llm.quality import drop_low_quality, fit_quality_model
from tripmart.storage.scratch import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Keep all if no labels are usable."""
    model = fit_quality_model(
        docs, recipe.read_training_labels(spark, sf_dir, "quality")
    )
    return drop_low_quality(docs, model, recipe.QUALITY_THRESHOLD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and update ``n_chars``. Drop a document only if the removal leaves it blank."""
    deduped_df = remove_repeated_lines(
        docs.select(
            "doc_id", "text", F.struct("*").dropFields("text").alias("document")
        )
    )
    is_unchanged = F.col("n_removed_lines") == 0
    document = F.col("document")
    n_chars = F.when(is_unchanged, document["n_chars"]).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    updated_df = filtered_df.select(
        document.withField("n_chars", n_chars).alias("document"), "text"
    )
    return updated_df.select("document.*", "text").to(docs.schema.toNullable())


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on five-word shingles, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample by the recipe's domain, language and source weights. Documents in low-resource groups may appear twice."""
    return recipe.build_mixture(docs).select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count ``n_tokens``, and a digest of the decoded text.

    ``decoded_sha256`` matches the original text's digest if the round trip is lossless. Null text is treated as empty.
    """
    encoded_df = docs.withColumn(
        "text", recipe.load_byte_pair_codec(spark).round_trip("text")
    )
    ids = F.col("text.ids")
    decoded = F.col("text.decoded")
    output_cols = {
        "token_ids": ids,
        "n_tokens": F.array_size(ids).cast("bigint"),
        "decoded_sha256": F.sha2(decoded, 256),
    }
    return encoded_df.withColumns(output_cols).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_near_duplicate),
    ("mixing", mix_to_target_weights),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_transform) = STAGES
    for name, transform in intermediate_stages:
        docs = stage(transform(spark, docs, sf_dir), name)
    return final_transform(spark, docs, sf_dir)
