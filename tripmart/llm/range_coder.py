"""Compress blocks of token ids with an adaptive, context-mixing range coder.

Three models predict each id: order 0 uses symbol frequencies, order 1 uses the previous id as context, and order 2
uses the previous two. Their distributions are mixed with weights learned separately for each confidence level, and
the mixed distribution drives the range coder. All state is reset per block and uses integer arithmetic, so every
block can be decoded independently and on any machine.

A block is split into *lanes* of consecutive ids. Each lane has its own coder state, but all lanes advance in lockstep
and share the models, so NumPy can vectorize each step across lanes. The binary layout (little-endian) is:

    "TMRC", CRC-32 of the remaining bytes, CRC-32 of the ids, id count, lane count, directory size    (4 bytes each)
    zlib-compressed directory: word count per lane, then the delta-encoded distinct ids               (4 bytes each)
    the 32-bit words of each lane, in lane order
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tripmart.llm.batches import lengths_to_offsets

ID_DTYPE = np.dtype("<u4")

_MAGIC = b"TMRC"
_SEAL = struct.Struct("<4sI")
_HEADER = struct.Struct("<IIII")
_MAX_ID = 2**20 - 1
_LEAST_LANE_IDS, _MOST_LANES = 256, 4096
_WORD_BITS, _RANGE_BITS, _WEIGHT_BITS = 32, 62, 8
_KEPT_BITS = _RANGE_BITS - _WORD_BITS
# Order-2 contexts are hashed into a table small enough to fit in the CPU cache.
_PAIR_BITS = 17
_CONFIDENCE_BITS = 2
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
_NUM_MIXER_CONTEXTS = 2 * 4**_CONFIDENCE_BITS


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def _negative_mask(values: np.ndarray) -> np.ndarray:
    """Return an all-ones bitmask for negative int32 values, else zero. Unlike a boolean mask, it needs no cast."""
    return values >> 31


def _look_up(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` using NumPy's fastest path. The indices must be in bounds."""
    return table.take(indices, mode="wrap")


class _SuccessorPredictor:
    """Predicts the next symbol per context, with a saturating confidence counter updated on hits and misses."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        entries = _look_up(self._table, self._contexts)
        self.expected, self.confidence = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )

    def learn(self, symbols: np.ndarray, hit: np.ndarray) -> None:
        counter = self.confidence + hit + hit - 1
        # On underflow, replace the prediction with the observed symbol. The shift then clamps the counter at both ends.
        expected = self.expected + (symbols - self.expected & _negative_mask(counter))
        self._table[self._contexts] = (
            (expected << _CONFIDENCE_BITS) + counter - (counter >> _CONFIDENCE_BITS)
        )


class _MixtureModel:
    """The mixed next-symbol distribution for every lane. Each symbol maps to an interval within ``[0, 2**bits)``.

    The interval's width is the weighted order-0 frequency plus the mass of each higher order that predicts the symbol.
    """

    def __init__(self, alphabet_size: int, num_lanes: int, num_steps: int):
        self._frequency_bits = max(alphabet_size.bit_length() + 1, 16)
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self._pair_mask = 2 ** min((num_lanes * num_steps).bit_length(), _PAIR_BITS) - 1
        self._order_1, self._order_2 = _SuccessorPredictor(
            alphabet_size
        ), _SuccessorPredictor(self._pair_mask + 1)
        self._last = self._pair = np.zeros(num_lanes, np.int32)
        self._counts = np.ones(alphabet_size, np.int64)
        self._outcomes = np.zeros((_NUM_MIXER_CONTEXTS, 4), np.int64)
        self._unseen, self._steps = [], 0
        self._refresh()

    def predict(self) -> None:
        order_1, order_2 = self._order_1, self._order_2
        order_1.predict(self._last)
        order_2.predict(self._pair)
        self._situation = (
            order_1.confidence << _CONFIDENCE_BITS | order_2.confidence
        ) << 1 | (order_1.expected == order_2.expected)
        weights = _look_up(self._weights, self._situation)
        weight_1 = weights >> _WEIGHT_BITS
        weight_2 = weights & 2**_WEIGHT_BITS - 1
        self._weight_0 = 2**_WEIGHT_BITS - weight_1 - weight_2
        self._mass_1, self._mass_2 = (
            weight_1 << self._frequency_bits,
            weight_2 << self._frequency_bits,
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Invert the CDF at each point: subtract the higher-order masses, then look up the symbol in order 0."""
        pred_1 = self._order_1.expected
        pred_2 = self._order_2.expected
        pred_2_is_lower = _negative_mask(pred_2 - pred_1)
        start_1 = self._weight_0 * _look_up(self._starts, pred_1) + (
            self._mass_2 & pred_2_is_lower
        )
        start_2 = self._weight_0 * _look_up(self._starts, pred_2) + (
            self._mass_1 & ~pred_2_is_lower
        )
        mass_below_1 = np.minimum(np.maximum(points, start_1) - start_1, self._mass_1)
        mass_below_2 = np.minimum(np.maximum(points, start_2) - start_2, self._mass_2)
        # For 32-bit values, truncated float64 division is exact and much faster than integer division.
        return _look_up(
            self._symbol_of,
            ((points - mass_below_1 - mass_below_2) / self._weight_0).astype(np.intp),
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval, and update the models with the symbols."""
        pred_1 = self._order_1.expected
        pred_2 = self._order_2.expected
        indices = symbols.astype(np.intp)
        hit_1 = (pred_1 == symbols).astype(np.int32)
        hit_2 = (pred_2 == symbols).astype(np.int32)
        start = self._weight_0 * _look_up(self._starts, indices) + (
            self._mass_1 & _negative_mask(pred_1 - symbols)
        )
        start += self._mass_2 & _negative_mask(pred_2 - symbols)
        width = (
            self._weight_0 * _look_up(self._frequencies, indices)
            + self._mass_1 * hit_1
            + self._mass_2 * hit_2
        )

        self._order_1.learn(symbols, hit_1)
        self._order_2.learn(symbols, hit_2)
        self._last, self._pair = (
            symbols,
            (self._last * 1021 + symbols) & self._pair_mask,
        )
        self._unseen.append((indices, (self._situation << 1 | hit_2) << 1 | hit_1))
        self._steps += 1
        # Frequencies and weights converge over time, so recompute them at increasing intervals.
        if len(self._unseen) > min(self._steps // 4, 31):
            self._refresh()
        return start, width

    def _refresh(self) -> None:
        for symbols, outcomes in self._unseen:
            np.add.at(self._counts, symbols, 1)
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
        self._unseen = []

        total = 2**self._frequency_bits
        frequencies = (
            1 + self._counts * (total - len(self._counts)) // self._counts.sum()
        )
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        self._frequencies, self._starts = frequencies.astype(
            np.int32
        ), lengths_to_offsets(frequencies).astype(np.int32)
        self._symbol_of = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )

        # Weight each order by its recent hit rate in the mixer context, splitting the credit when both hit.
        _, only_1, only_2, both = self._outcomes.T
        hits = 2 * np.array([only_1, only_2]) + both
        trials = 2 * self._outcomes.sum(axis=1) + 4
        weight_1, weight_2 = hits * (2**_WEIGHT_BITS - 1) // trials
        self._weights = (weight_1 << _WEIGHT_BITS | weight_2).astype(np.int32)
        self._outcomes -= self._outcomes >> 2


def encode_block(ids: np.ndarray) -> bytes:
    """Encode ``ids`` as one block. Every id must be in ``[0, 2**20)``."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= _MAX_ID:
        raise ValueError(f"token ids must lie between 0 and {_MAX_ID}")
    ids = np.ascontiguousarray(ids, ID_DTYPE)
    is_present = np.bincount(ids, minlength=1) > 0
    is_present[0] = True
    num_lanes = min(max(len(ids) // _LEAST_LANE_IDS, 1), _MOST_LANES)
    symbols = (np.cumsum(is_present, dtype=np.int32) - 1).take(
        np.pad(ids, (0, -len(ids) % num_lanes))
    )
    words, lengths = _encode_lanes(
        symbols.reshape(num_lanes, -1).T.copy(), np.count_nonzero(is_present)
    )

    directory = zlib.compress(
        np.concatenate([lengths, np.diff(np.flatnonzero(is_present))]).astype(ID_DTYPE)
    )
    body = (
        _HEADER.pack(zlib.crc32(ids), len(ids), num_lanes, len(directory))
        + directory
        + words.astype(ID_DTYPE).tobytes()
    )
    return _SEAL.pack(_MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises :class:`CorruptBlockError` if either checksum fails."""
    body = block[_SEAL.size :]
    if len(body) < _HEADER.size or _SEAL.unpack_from(block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("a block of token ids is damaged")
    checksum, num_ids, num_lanes, directory_size = _HEADER.unpack_from(body)
    directory = np.frombuffer(
        zlib.decompress(body[_HEADER.size :][:directory_size]), ID_DTYPE
    )
    words = np.frombuffer(body[_HEADER.size + directory_size :], ID_DTYPE)
    alphabet = lengths_to_offsets(directory[num_lanes:])

    symbols = _decode_lanes(
        words, directory[:num_lanes], -(-num_ids // num_lanes), len(alphabet)
    )
    ids = alphabet.astype(ID_DTYPE).take(symbols.T.ravel()[:num_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            "a block of token ids does not decode to what was written"
        )
    return ids


def _encode_lanes(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a (step, lane) symbol array. Return the words in lane order and the word count per lane."""
    num_steps, num_lanes = symbols.shape
    mixture = _MixtureModel(int(alphabet_size), num_lanes, num_steps)
    low = np.zeros(num_lanes, np.int64)
    span = np.full(num_lanes, 2**_RANGE_BITS - 1)
    words = np.zeros((num_steps + 2, num_lanes), np.int64)
    cursor = np.arange(num_lanes)
    for step_symbols in symbols:
        mixture.predict()
        start, width = mixture.advance(step_symbols)
        scale = span >> mixture.bits
        low += scale * start
        span = scale * width
        renorm_lanes = np.flatnonzero(span < 2**_KEPT_BITS)
        renorm_low = _look_up(low, renorm_lanes)
        positions = _look_up(cursor, renorm_lanes)
        words.ravel()[positions], cursor[renorm_lanes] = (
            renorm_low >> _KEPT_BITS,
            positions + num_lanes,
        )
        low[renorm_lanes] = (renorm_low & 2**_KEPT_BITS - 1) << _WORD_BITS
        span[renorm_lanes] = _look_up(span, renorm_lanes) << _WORD_BITS
    words.ravel()[cursor] = low >> _KEPT_BITS
    words.ravel()[cursor + num_lanes] = (
        low & 2**_KEPT_BITS - 1
    ) << _WORD_BITS - _KEPT_BITS

    # An emitted word may carry into earlier words. Propagate all carries in one final pass.
    lengths = cursor // num_lanes + 2
    words = words[: lengths.max()]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> _WORD_BITS
    return words.astype(ID_DTYPE).T[np.arange(len(words)) < lengths[:, None]], lengths


def _decode_lanes(
    words: np.ndarray, lengths: np.ndarray, num_steps: int, alphabet_size: int
) -> np.ndarray:
    num_lanes = len(lengths)
    spare_bits = _WORD_BITS - _KEPT_BITS
    mixture = _MixtureModel(alphabet_size, num_lanes, num_steps)
    words = words.astype(np.int64)
    cursor = lengths_to_offsets(lengths)[:-1]
    code = words[cursor] << _KEPT_BITS | words[cursor + 1] >> spare_bits
    span = np.full(num_lanes, 2**_RANGE_BITS - 1)
    # The range is slightly narrower than two words, so each refill straddles a word boundary.
    refills = (words[1:-1] << _KEPT_BITS | words[2:] >> spare_bits) & 2**_WORD_BITS - 1
    symbols = np.empty((num_steps, num_lanes), np.int32)
    for step_symbols in symbols:
        mixture.predict()
        scale = span >> mixture.bits
        step_symbols[:] = mixture.symbols_at((code // scale).astype(np.int32))
        start, width = mixture.advance(step_symbols)
        code -= scale * start
        span = scale * width
        renorm_lanes = np.flatnonzero(span < 2**_KEPT_BITS)
        positions = _look_up(cursor, renorm_lanes)
        code[renorm_lanes], cursor[renorm_lanes] = (
            _look_up(code, renorm_lanes) << _WORD_BITS | _look_up(refills, positions),
            positions + 1,
        )
        span[renorm_lanes] = _look_up(span, renorm_lanes) << _WORD_BITS
    return symbols
