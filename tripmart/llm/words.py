"""Vectorized 64-bit hashing of words and word n-grams, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripmart.llm.batches import lengths_to_offsets

WHITE_SPACE = b" \t\n\x0b\x0c\r"


class Words(NamedTuple):
    """The words of a batch of texts, in order. Text ``i`` spans words ``offsets[i]`` up to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on the bytes in ``separators``, which must include a space. Null texts yield no words."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    content = b" ".join([b"", *encoded, b" " * 8])
    in_word = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return Words(
        _hash_spans(content, starts, ends),
        offsets,
        np.frombuffer(content, np.uint8),
        starts,
        ends,
    )


def _hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte chunks, each mixed with the number of bytes remaining in the span."""
    chunk_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    positions = 8 * np.arange(chunk_offsets[-1]) + np.repeat(
        starts - 8 * chunk_offsets[:-1], chunk_counts
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - positions).view(np.uint64)
    trimmed_chunks = chunk_view[positions] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64(mix64(trimmed_chunks) + remaining_bytes)),
        ]
    )
    return np.diff(prefix_sums[chunk_offsets])


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets. A non-empty text shorter than ``n`` words is a single n-gram."""
    word_counts = np.diff(offsets)
    remaining_words = np.repeat(offsets[1:], word_counts) - np.arange(len(hashes))
    combined = hashes
    for shift in range(1, n):
        combined = mix64(combined)
        combined[:-shift] += hashes[shift:] * (remaining_words[:-shift] > shift)
    is_complete = remaining_words >= np.repeat(np.minimum(word_counts, n), word_counts)
    return mix64(combined[is_complete]), lengths_to_offsets(
        np.maximum(word_counts - n + 1, word_counts > 0)
    )
