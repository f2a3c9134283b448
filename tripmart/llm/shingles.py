"""Compute word shingle sets, their MinHash summaries, and their exact intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmart.llm.batches import lengths_to_offsets, offsets_to_segment_ids, run_offsets
from tripmart.llm.words import ngrams, mix64, split_words

SIGNATURE_TOKENS = 128
TOKEN_BYTES = 2
SUMMARY_SCHEMA = (
    "struct<fingerprint: binary, n_shingles: bigint, signature: binary, sketch: binary>"
)

_SKETCH_BITS = 4
_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_CELLS = 2**22


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes and their offsets. Lowercasing is ASCII-only."""
    words = split_words(pc.ascii_lower(texts))
    shingles, offsets = ngrams(words.hashes, words.offsets, words_per_shingle)
    is_first = np.ones(len(shingles), bool)
    for start, end in pairwise(offsets.tolist()):
        doc_shingles = shingles[start:end]
        doc_shingles.sort()
        is_first[start + 1 : end] = doc_shingles[1:] != doc_shingles[:-1]
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def summarise(texts: pa.Array, words_per_shingle: int) -> pa.StructArray:
    """Compute a ``SUMMARY_SCHEMA`` struct for each text.

    Identical shingle sets have the same 128-bit ``fingerprint``. The ``signature`` holds the MinHash tokens, each of
    which matches between two sets with probability equal to their Jaccard similarity. The ``sketch`` holds the low
    bits of every token (b-bit MinHash).
    """
    shingles, offsets = shingle_sets(texts, words_per_shingle)
    sizes = np.diff(offsets)
    non_empty = np.flatnonzero(sizes)
    hashes32 = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    min_hashes = np.zeros((len(texts), SIGNATURE_TOKENS), np.uint64)
    min_hashes[non_empty] = np.stack(
        [np.minimum.reduceat(hashes32 * factor, starts) for factor in _MULTIPLIERS],
        axis=1,
    )
    tokens = mix64(min_hashes).astype(f"<u{TOKEN_BYTES}")
    bit_planes = np.hstack(
        [np.packbits(tokens >> bit & 1, axis=1) for bit in range(_SKETCH_BITS)]
    )
    fields = {
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        "n_shingles": sizes,
        "signature": [row.tobytes() for row in tokens],
        "sketch": [row.tobytes() for row in bit_planes],
    }
    return pa.record_batch(fields).to_struct_array()


def unpack_sketches(sketches: pa.Array) -> np.ndarray:
    """Unpack sketches into a uint64 array indexed by (set, bit plane, group of 64 tokens)."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        len(sketches), _SKETCH_BITS, -1
    )


def count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count matching tokens for each aligned pair of unpacked sketches. This is an upper bound on the true count."""
    return SIGNATURE_TOKENS - np.bitwise_count(
        np.bitwise_or.reduce(left ^ right, axis=1)
    ).sum(axis=1)


def intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact pairwise intersection sizes of the shingle sets as a square matrix."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    # Shingles in all sets or only one need no column in the membership matrix, which keeps it small for near-duplicates.
    needs_column = (doc_freqs > 1) & (doc_freqs < num_sets)
    rows = offsets_to_segment_ids(offsets)[order[np.repeat(needs_column, doc_freqs)]]
    column_offsets = lengths_to_offsets(doc_freqs[needs_column])
    intersections = np.full(
        (num_sets, num_sets), np.count_nonzero(doc_freqs == num_sets)
    )
    chunk_width = max(_MATRIX_CELLS // num_sets, 1)
    for start in range(0, len(column_offsets) - 1, chunk_width):
        chunk_offsets = column_offsets[start : start + chunk_width + 1]
        membership = np.zeros((num_sets, len(chunk_offsets) - 1), np.float32)
        membership[
            rows[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_segment_ids(chunk_offsets),
        ] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    np.fill_diagonal(intersections, np.diff(offsets))
    return intersections
