"""Run NumPy code in Spark tasks, on chunks sized independently of the session's Arrow settings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
_CHUNK_SIZE = 2**18

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_bounds(
    values: pa.Array, size: int = _CHUNK_SIZE
) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds for chunks of about ``size`` string bytes or list elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_func(values).fill_null(0).to_numpy() + 1)[:-1]
    return pairwise(run_offsets(starts // size).tolist())


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size in bytes, unless a limit is already set."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow and NumPy memory, which reused workers would otherwise hold during later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = _CHUNK_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a string or array column and returns ``return_type``."""

    def apply(values: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(values[start:end]) for start, end in chunk_bounds(values, chunk_size)]
        )
        _release_memory()
        return result

    _prepare_session(spark)
    # The UDF is deterministic. The flag only stops the optimizer from re-evaluating it for each reference.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups and their offsets. It must return arrays keyed by column name.

    Each group is sorted by ``id``, and the caller must bound the group size. Unlike ``applyInArrow``, this handles
    thousands of small groups in a single call.
    """

    def apply(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            changed = [
                pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                    zero_copy_only=False
                )
                for key in keys
            ]
            group_starts = np.flatnonzero(
                np.concatenate([[True], np.any(changed, axis=0)])
            )
            pending = [batch.slice(group_starts[-1])]
            if len(group_starts) > 1:
                yield pa.record_batch(
                    func(batch.slice(0, group_starts[-1]), group_starts)
                )
        for last_group in pending:
            yield pa.record_batch(func(last_group, np.array([0, len(last_group)])))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, "id"), apply, schema
    )
