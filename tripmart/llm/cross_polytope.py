"""Multi-probe cross-polytope LSH for unit vectors.

See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each vector is randomly rotated and
hashed to the nearest signed axis. Three rounds of sign flips and fast Hadamard transforms approximate the rotation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from tripmart.llm.words import mix64

_ROUNDS = 3
# Shorter vectors are zero-padded, because the rounds approximate a random rotation poorly in fewer dimensions.
_MIN_WIDTH = 64
_RUNNERS_UP = 2
_TRIAL_PAIRS = 2000
_MAX_TRIAL_WIDTH = 4096


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """LSH with ``tables`` hash tables, ``hashes`` hashes per bucket code and ``probes`` buckets probed per table."""

    tables: int
    hashes: int
    probes: int
    seed: int

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes indexed by (vector, table, probe). Each table's first probe is the primary bucket."""
        padded = np.zeros(
            (_padded_width(unit_vectors.shape[1]), len(unit_vectors)), np.float32
        )
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        return np.stack(
            [self._table_codes(padded, table) for table in range(self.tables)], axis=1
        ).view(np.int64)

    def _table_codes(self, padded: np.ndarray, table: int) -> np.ndarray:
        """Return the primary code, then probe codes that swap one axis for a next-nearest one, smallest margin first."""
        base_seed = (self.seed * 2**16 + table) * self.hashes
        rotation_seeds = mix64(
            np.arange(base_seed + 1, base_seed + self.hashes + 1, dtype=np.uint64)
        )
        primary, code_deltas, margins = 0, [], []
        for rotation_seed in rotation_seeds:
            axes, magnitudes = _nearest_axes(_rotate(padded, rotation_seed))
            axis_hashes = mix64(axes + rotation_seed)
            primary = primary + axis_hashes[0]
            code_deltas.extend(axis_hashes[1:] - axis_hashes[0])
            margins.extend(magnitudes[0] - magnitudes[1:])
        probe_order = np.argsort(margins, axis=0, kind="stable")[: self.probes - 1]
        return np.vstack(
            [
                primary,
                primary
                + np.take_along_axis(np.array(code_deltas), probe_order, axis=0),
            ]
        ).T


def plan_hasher(
    vectors: int,
    dimensions: int,
    threshold: float,
    recall: float,
    probes: int,
    seed: int,
) -> CrossPolytopeHasher:
    """Build a hasher with far more buckets than ``vectors`` and enough tables to reach ``recall`` at ``threshold``.

    The per-table collision probability has no closed form. It is estimated from random pairs at exactly that cosine
    similarity, then reduced by two standard errors.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and probes >= 1):
        raise ValueError("need 0 < threshold <= 1, 0 < recall < 1 and probes >= 1")
    width = min(_padded_width(dimensions), _MAX_TRIAL_WIDTH)
    n_hashes = math.ceil(math.log(8 * probes * max(vectors, 1), 2 * width))
    trial_hasher = CrossPolytopeHasher(
        1, n_hashes, min(probes, 1 + _RUNNERS_UP * n_hashes), seed
    )

    first, orthogonal = (
        unit_length(x)
        for x in np.random.default_rng(seed).normal(size=(2, _TRIAL_PAIRS, width))
    )
    orthogonal = unit_length(
        orthogonal - first * np.sum(first * orthogonal, axis=1, keepdims=True)
    )
    second = threshold * first + math.sqrt(1 - threshold**2) * orthogonal
    hit_rate = (
        (trial_hasher.codes(first) == trial_hasher.codes(second)[:, :, :1])
        .any(axis=2)
        .mean()
    )
    collision_prob = hit_rate - 2 * math.sqrt(
        (hit_rate * (1 - hit_rate) + 1 / _TRIAL_PAIRS) / _TRIAL_PAIRS
    )
    if collision_prob <= 0:
        raise ValueError(f"a cosine of {threshold} is too low to be found by hashing")
    return replace(
        trial_hasher,
        tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
    )


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width = len(columns)
    for _ in range(width.bit_length() - 1):
        even, odd = columns[::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns / math.sqrt(width)


def _padded_width(dimensions: int) -> int:
    return max(1 << (dimensions - 1).bit_length(), _MIN_WIDTH)


def _rotate(columns: np.ndarray, rotation_seed: np.uint64) -> np.ndarray:
    flips = (
        mix64(np.arange(_ROUNDS * len(columns), dtype=np.uint64) + rotation_seed) & 1
    )
    for signs in (1 - 2 * flips.astype(np.float32)).reshape(_ROUNDS, -1, 1):
        columns = hadamard(columns * signs)
    return columns


def _nearest_axes(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's nearest signed axes, closest first, and the magnitude of its projection onto each."""
    abs_values = np.abs(columns)
    column_indices = np.arange(columns.shape[1])
    axes, magnitudes = [], []
    for _ in range(1 + _RUNNERS_UP):
        axis = abs_values.argmax(axis=0)
        axes.append(2 * axis + (columns[axis, column_indices] < 0))
        magnitudes.append(abs_values[axis, column_indices])
        abs_values[axis, column_indices] = -1
    return np.array(axes, np.uint64), np.array(magnitudes)
