"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The updates are FTRL-Proximal, from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    make_arrow_udf,
    map_groups,
    offsets_to_segment_ids,
    chunk_bounds,
    run_offsets,
)
from tripmart.llm.corpus import sample_labelled_docs
from tripmart.llm.learning import sigmoid
from tripmart.llm.words import Words, ngrams, mix64, split_words

_BUCKET_BITS = 20
_BUCKETS = 2**_BUCKET_BITS
_NGRAM_LENGTHS = (1, 2)


def _byte_class(byte: int) -> int:
    char = chr(byte)
    return (
        0
        if byte >= 128 or char.islower()
        else 1 if char.isupper() else 2 if char.isdigit() else 3
    )


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``, L1/L2 penalties and epochs."""

    alpha: float = 1.0
    beta: float = 0.3
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 8


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash bucket and a bias term."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        dot_products = np.bincount(
            features.texts, self.weights[features.buckets] * features.values, len(texts)
        )
        return pa.array(sigmoid(dot_products + self.bias))


class _SparseFeatures(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format, sorted by text index."""

    texts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    shard_examples: int = 2_000,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a classifier on ``docs`` using ``labels`` (``doc_id``, ``label``), where 1 is the positive class.

    Samples at most ``max_examples`` full texts and hash-partitions them into shards of about ``shard_examples``. One
    model is trained per shard, and the weights are averaged. If there are no usable labels, every text scores 0.5.
    """
    examples, n_examples = sample_labelled_docs(docs, labels, max_examples)
    n_shards = max(math.ceil(n_examples / shard_examples), 1)
    training_data = examples.select(
        F.xxhash64(F.lit(1), "doc_id").alias("id"), "text", "label"
    )
    training_data = training_data.withColumn("shard", F.pmod("id", F.lit(n_shards)))
    shard_weights = map_groups(
        training_data,
        ["shard"],
        partial(_train_shards, ftrl=ftrl),
        "bucket bigint, weight double",
    )
    # Sum as decimals so the result does not depend on aggregation order.
    total_weight = F.sum(F.col("weight").cast("decimal(18, 10)")).cast("double")
    weight_sums = (
        shard_weights.groupBy("bucket").agg(total_weight.alias("weight")).toArrow()
    )
    weights = np.zeros(_BUCKETS + 1, np.float32)
    weights[weight_sums["bucket"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return QualityModel(weights[:_BUCKETS], float(weights[_BUCKETS]))


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the full ``text`` is high quality, without a shuffle.

    Null or blank texts are scored using only the bias. Identical texts get identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.scores(texts), "double"
    )
    return docs.withColumn(output_col, score_udf("text"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows with a quality score of at least ``threshold``, with all columns unchanged."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("quality") >= threshold).select("row.*")


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    """Extract hashed word and word-shape n-grams, weighted by the square root of their length-normalized frequency."""
    words = split_words(texts)
    keys = []
    for hashes in (words.hashes, _word_shapes(words)):
        for length in _NGRAM_LENGTHS:
            ngram_hashes, offsets = ngrams(hashes, words.offsets, length)
            keys.append(
                offsets_to_segment_ids(offsets) << _BUCKET_BITS
                | (ngram_hashes >> 64 - _BUCKET_BITS).view(np.int64)
            )
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    text_indices = keys[runs[:-1]] >> _BUCKET_BITS
    buckets = keys[runs[:-1]] & _BUCKETS - 1
    return _SparseFeatures(
        text_indices,
        buckets,
        np.sqrt(np.diff(runs) / np.diff(words.offsets)[text_indices]),
    )


def _word_shapes(words: Words) -> np.ndarray:
    """Hash each word's shape: its length, boundary character classes and whether it repeats the previous word.

    These features capture all-caps text, symbol sequences and word repetition independently of vocabulary.
    """
    lengths = words.ends - words.starts
    is_repeat = np.zeros(len(lengths) + 1, bool)
    is_repeat[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_repeat[words.offsets] = False
    shapes = np.where(is_repeat[:-1], 0, np.minimum(lengths + 2, 12) // 3)
    for position in (words.starts, words.ends - np.minimum(lengths, 2), words.ends - 1):
        shapes = shapes * 4 + _BYTE_CLASSES[words.content[position]]
    return mix64(shapes.view(np.uint64) + np.uint64(1))


def _train_shards(batch: pa.RecordBatch, offsets: np.ndarray, ftrl: FtrlParams) -> dict:
    """Train one model per shard and return the nonzero weights. The bias is stored after the last bucket."""
    models = [
        _train(batch[start:end], ftrl) for start, end in zip(offsets, offsets[1:])
    ]
    return {
        "bucket": np.concatenate([np.flatnonzero(model) for model in models]),
        "weight": np.concatenate([model[model != 0] for model in models]),
    }


def _train(shard: pa.RecordBatch, ftrl: FtrlParams) -> np.ndarray:
    examples, labels = [], shard["label"].to_numpy()
    for start, end in chunk_bounds(shard["text"]):
        features = _extract_features(shard["text"][start:end])
        splits = np.searchsorted(features.texts, np.arange(1, end - start))
        for buckets, values in zip(
            np.split(features.buckets, splits),
            np.split(features.values, splits),
            strict=True,
        ):
            examples.append((np.append(buckets, _BUCKETS), np.append(values, 1.0)))

    # Notation follows the paper: z accumulates adjusted gradients, and n accumulates squared gradients.
    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -ftrl.l1, ftrl.l1) - z) / (
            (ftrl.beta + sqrt_n) / ftrl.alpha + ftrl.l2
        )

    all_z, all_sqrt_n = np.zeros((2, _BUCKETS + 1))
    rng = np.random.default_rng(0)
    for _ in range(ftrl.epochs):
        for index in rng.permutation(len(examples)):
            buckets, values = examples[index]
            z, sqrt_n = all_z[buckets], all_sqrt_n[buckets]
            weights = compute_weights(z, sqrt_n)
            gradient = (sigmoid(weights @ values) - labels[index]) * values
            all_sqrt_n[buckets] = new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
            all_z[buckets] = z + gradient - (new_sqrt_n - sqrt_n) / ftrl.alpha * weights
    return compute_weights(all_z, all_sqrt_n)
