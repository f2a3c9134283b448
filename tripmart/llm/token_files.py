"""Read and write a corpus as compressed token ids in document order.

The files are Parquet with one row per block of whole documents, so Spark can commit them safely on any file
system and readers can select blocks by id:

    part            index of the document range partition, in ascending order
    start_in_part   token offset of this block within its partition
    n_ids           number of token ids in this block
    doc_ids         ids of the documents in this block
    lengths         token count of each document, including the end id
    block           the token ids, encoded by :mod:`tripmart.llm.range_coder`
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import Batches, map_batches, lengths_to_offsets, chunk_bounds
from tripmart.llm.corpus import read_small_file
from tripmart.llm.range_coder import (
    ID_DTYPE,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tripmart.llm.tokenizing import TextEncoder, ids_as_bytes
from tripmart.operators.joins import Lookup

_BLOCK_SCHEMA = "part int, start_in_part bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
_CHUNK_BYTES = 2**22


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    block_ids: int = 2**21,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids by ascending ``doc_id`` to a new directory.

    ``tokenizer_file`` is a JSON file from the tokenizers library; no special tokens are added. Set ``by_word`` if
    the tokenizer drops whitespace and splits both on whitespace and on punctuation after a letter. Each word is then
    encoded once and cached, which yields the same ids several times faster. A block ends with the document that
    brings its token count to at least ``block_ids``.

    A null or empty text yields only the end id. Every row is written: null ids sort first, and duplicate ids are
    ordered by a hash of their text. Other columns are ignored, and empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    encoder_bc = spark.sparkContext.broadcast(
        TextEncoder(read_small_file(spark, tokenizer_file), end_id, by_word)
    )
    hashed = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("version")
    )
    ordered = hashed.repartitionByRange("doc_id", "version").sortWithinPartitions(
        "doc_id", "version"
    )
    with_part = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    blocks = map_batches(
        with_part,
        lambda batches: _encode_blocks(batches, encoder_bc.value, block_ids),
        _BLOCK_SCHEMA,
    )
    # Rows are large and already compressed, so have the writer check the page size after every row.
    options = {
        "compression": "none",
        "parquet.page.size.row.check.min": "1",
        "parquet.enable.dictionary": "false",
    }
    blocks.write.options(**options).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Token ids are packed as little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    # There is only one part per write task, so a single-partition window over their sizes is safe.
    part_sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    with_offsets = blocks.join(
        Lookup(part_sizes.select("part", part_start.alias("part_start"))).hinted, "part"
    )
    with_offsets = with_offsets.selectExpr(
        "part_start + start_in_part AS start", "doc_ids", "lengths", "block"
    )
    return map_batches(
        with_offsets,
        _decode_blocks,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def _encode_blocks(batches: Batches, encoder: TextEncoder, block_ids: int) -> Batches:
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in chunk_bounds(batch["text"], _CHUNK_BYTES)
    )
    encoded = (
        chunk.drop_columns("text").append_column("ids", encoder.encode(chunk["text"]))
        for chunk in chunks
    )
    start = 0
    for rows in _rebatch_by_token_count(encoded, block_ids):
        ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), ID_DTYPE)
        block = {
            "part": rows["part"][:1],
            "start_in_part": [start],
            "n_ids": [len(ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "lengths": [_token_counts(rows)],
            "block": [encode_block(ids)],
        }
        yield pa.record_batch(block)
        start += len(ids)


def _token_counts(batch: pa.RecordBatch) -> np.ndarray:
    return (
        pc.binary_length(batch["ids"]).to_numpy().astype(np.int64) // ID_DTYPE.itemsize
    )


def _rebatch_by_token_count(
    batches: Batches, target_tokens: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        while (
            end := np.searchsorted(np.cumsum(_token_counts(rows)), target_tokens) + 1
        ) <= len(rows):
            yield rows[:end]
            rows = rows[end:]
        pending = [rows] if len(rows) else []
    yield from pending


def _decode_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
            ids = decode_block(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the lengths of a block's documents do not add up to its ids"
                )
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                lengths.values,
                ids_as_bytes(ids, offsets),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "n_tokens", "token_ids"]
            )
