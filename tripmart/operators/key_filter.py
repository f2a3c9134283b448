"""Bloom filter for pre-filtering rows without a shuffle when the key set is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.storage.scratch import checkpoint

_ROW_BYTES = 24
_BITS_PER_KEY = 4
# The false positive rate is about 1 in 200 at the target density and 1 in 11 at the maximum.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 12


class BloomFilter:
    """A Bloom filter of ``num_keys`` keys, built lazily as a table of 64-bit words within ``max_bytes``.

    There are no false negatives, even for null keys, but false positives are possible, so an exact check must
    follow. If there are too many keys for the size limit, ``is_sharp`` is false and all rows pass.
    """

    def __init__(self, keys: DataFrame, num_keys: int, max_bytes: int):
        self._keys = keys
        self._words = min(num_keys // _KEYS_PER_WORD + 1, max_bytes // _ROW_BYTES)
        self._table, self._lock = None, Lock()
        self.is_sharp = num_keys < self._words * _MOST_KEYS_PER_WORD

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Key types must match those of the filter."""
        if not self.is_sharp:
            return df, df.limit(0)
        with self._lock:
            if self._table is None:
                hashed_keys = self._placed(self._keys, self._keys.columns)
                self._table = checkpoint(
                    hashed_keys.groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
                )
        joined = self._placed(df, keys).join(F.broadcast(self._table), "_word", "left")
        might_contain = F.expr("_bits & _mask <=> _mask")
        return joined.filter(might_contain).select(df.columns), joined.filter(
            ~might_contain
        ).select(df.columns)

    def _placed(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        key_hash = F.xxhash64(*keys)
        shifts = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)
            for shift in shifts
        )
        word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % self._words
        return df.withColumns(
            {
                "_word": word_index,
                "_mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
            }
        )
