"""Read corpus tables and sample labelled examples for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.storage.files import Folder
from tripmart.storage.scratch import stage_with_metrics

_SMALL_FILE_BYTES = 64 * 2**20
_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a Parquet file or directory named ``<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a single small file across all cores to avoid a single task."""
    docs = read_corpus_table(spark, data_dir, "documents")
    files = docs.inputFiles()
    if (
        len(files) == 1
        and Folder(spark, f"{data_dir}/documents.parquet").size() <= _SMALL_FILE_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a vocabulary, from any file system that Spark supports."""
    folder, _, name = path.rpartition("/")
    return Folder(spark, folder or ".").read_text(name)


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return true for the 20% of documents held out for model evaluation, selected by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % _FOLDS == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, int]:
    """Stage up to ``max_examples`` rows of ``doc_id``, ``text`` and ``label`` (0 or 1); return them and their count.

    The ids with the smallest hashes are selected, so the sample is independent of partitioning and row order.
    Repeated ids in either table are deduplicated. Null labels and conflicting labels are ignored.
    """
    label = F.col("label").cast("int")
    by_doc = labels.filter(label.isin(0, 1)).groupBy("doc_id")
    consistent = (
        by_doc.agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .filter("label = most")
        .drop("most")
    )
    sampled_labels = consistent.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    staged, metrics = stage_with_metrics(examples, "examples", examples=F.count("*"))
    return staged, metrics["examples"]
