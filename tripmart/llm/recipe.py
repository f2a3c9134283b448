"""Configuration shared by the named jobs and the corpus pipeline. Edit or copy this module for another corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bpe import BytePairCodec
from tripmart.llm.corpus import is_held_out, read_corpus_table
from tripmart.llm.mixing import Level, mix_sources

# Dropping a good document costs more than keeping a bad one, so only filter out those that are likely junk.
QUALITY_THRESHOLD = 0.3

# Sources for each curated domain. All other sources count as general web text.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8",),
}
DEFAULT_DOMAIN = "web"

MIXTURE = (
    Level("domain", {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1}),
    Level("lang", {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, default=0.05),
    Level("source"),
)
BUDGET_SHARE = 0.6
MAX_EPOCHS = 2


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the ``labels`` table as ``label``, excluding held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", F.col(column).alias("label"))


def build_mixture(docs: DataFrame) -> DataFrame:
    """Mix documents by domain, language and source. The ``document`` struct preserves each full input row."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    domain = F.coalesce(*domain_cases, F.lit(DEFAULT_DOMAIN))
    tagged_df = docs.select(
        "doc_id",
        domain.alias("domain"),
        "lang",
        "source",
        "text",
        F.struct("*").alias("document"),
    )
    return mix_sources(
        tagged_df, MIXTURE, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS
    ).drop("text")


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to the local ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def load_byte_pair_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the multilingual byte-level BPE codec."""
    return BytePairCodec(
        spark, resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
