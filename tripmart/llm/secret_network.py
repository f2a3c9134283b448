"""A character-level CNN that distinguishes real secrets from false positives.

The input is a candidate value with its left and right context. The layers are a character embedding, a convolution,
pooling over each of the three segments, and two dense layers. A long candidate is split into several windows and
gets the maximum of their scores.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripmart.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from tripmart.llm.learning import Adam, platt_scaling, sigmoid

BEFORE, AFTER = 24, 8
_WINDOW = 48
_PARTS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + _WINDOW),
    slice(BEFORE + _WINDOW, BEFORE + _WINDOW + AFTER),
)
_CHARACTERS = 128
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_TRAINING_BATCH = 64
_SCORING_BATCH = 512
_STEPS = 600

# A candidate uses the threshold of the narrowest alphabet it matches, since false positives differ by alphabet.
_ALPHABETS = tuple(
    map(re.compile, ("[0-9]*", "[0-9A-Fa-f]*", "[0-9A-Za-z]*", "(?s).*"))
)

Weights = dict[str, np.ndarray]


class Candidate(NamedTuple):
    """A potential secret and its surrounding context."""

    before: str
    value: str
    after: str

    @property
    def alphabet(self) -> int:
        return next(
            i for i, pattern in enumerate(_ALPHABETS) if pattern.fullmatch(self.value)
        )


@dataclass(frozen=True)
class SecretModel:
    """Network weights, Platt scaling parameters, and a decision threshold per alphabet."""

    weights: Weights
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return sigmoid(self.slope * _logits(self.weights, candidates) + self.intercept)

    def accepts(self, candidate: Candidate, probability: float) -> bool:
        return probability >= self.thresholds[candidate.alphabet]


def train(
    candidates: Sequence[Candidate],
    is_secret: np.ndarray,
    is_reviewed: np.ndarray,
    needs_network: np.ndarray,
    recall: float,
    seed: int = 0,
) -> SecretModel:
    """Train the network on 75% of the values, and fit the calibration and thresholds on the held-out 25%.

    Calibration uses only reviewed values if they include both classes. Thresholds use only the secrets flagged by
    ``needs_network``. If either split is missing a class, return an untrained model that rejects every candidate.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    is_holdout = np.array(
        [zlib.crc32(candidate.value.encode()) % 4 == 0 for candidate in candidates],
        bool,
    )
    if len(set(zip(is_holdout, is_secret))) < 4:
        return SecretModel(weights, 0.0, 0.0, (math.inf,) * len(_ALPHABETS))

    windows, offsets = encode(
        [
            candidate
            for candidate, held_out in zip(candidates, is_holdout)
            if not held_out
        ]
    )
    targets = is_secret[~is_holdout][offsets_to_segment_ids(offsets)]
    optimizer = Adam(weights)
    for learning_rate in np.linspace(0.02, 0, _STEPS).tolist():
        batch_indices = rng.integers(len(offsets) - 1, size=_TRAINING_BATCH)
        batch_indices = rng.integers(offsets[batch_indices], offsets[batch_indices + 1])
        optimizer.step(
            gradients(weights, windows[batch_indices], targets[batch_indices]),
            learning_rate,
        )

    if len(set(is_secret[is_holdout & is_reviewed])) == 2:
        is_holdout &= is_reviewed
    held_out = [
        candidate for candidate, held_out in zip(candidates, is_holdout) if held_out
    ]
    labels = is_secret[is_holdout]
    logits = _logits(weights, held_out)
    slope, intercept = platt_scaling(logits, labels)
    recall_mask = labels & needs_network[is_holdout]
    secret_probs = sigmoid(slope * logits + intercept)[recall_mask]
    alphabets = np.array([candidate.alphabet for candidate in held_out])[recall_mask]
    thresholds = tuple(
        recall_threshold(secret_probs[alphabets == i], recall)
        for i in range(len(_ALPHABETS))
    )
    return SecretModel(weights, slope, intercept, thresholds)


def recall_threshold(probabilities: np.ndarray, recall: float) -> float:
    """Return the threshold, capped at 0.5, expected to achieve ``recall`` given the scores of known secrets.

    A new secret scores below the k-th lowest of n known secrets with probability k / (n + 1). If there are too few
    samples for the target recall, the lowest score is used.
    """
    rank = max(math.floor((1 - recall) * (len(probabilities) + 1)), 1)
    return float(np.sort(probabilities)[rank - 1 :].min(initial=0.5))


def encode(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Encode candidates as zero-padded windows of ASCII codes. Return the windows and per-candidate offsets."""
    windows, counts = [], []
    for before, value, after in candidates:
        last_start = max(len(value) - _WINDOW, 0)
        starts = [*range(0, last_start, _WINDOW), last_start]
        before, after = before[-BEFORE:].rjust(BEFORE, "\0"), after[:AFTER].ljust(
            AFTER, "\0"
        )
        windows.extend(
            before + value[start : start + _WINDOW].ljust(_WINDOW, "\0") + after
            for start in starts
        )
        counts.append(len(starts))
    codes = np.frombuffer("".join(windows).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, _PARTS[-1].stop), lengths_to_offsets(counts)


def init_weights(rng: np.random.Generator) -> Weights:
    shapes = {
        "kernel": (_EMBEDDING * _KERNEL, _FILTERS),
        "hidden": (4 * _FILTERS, _HIDDEN),
        "output": (_HIDDEN, 1),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()}
    # Give characters of the same class similar initial embeddings, so the network generalizes from few examples.
    weights["embedding"] = rng.normal(0, 0.3, (_CHARACTERS, _EMBEDDING))
    predicates = (str.isdigit, str.islower, str.isupper, str.isprintable)
    weights["embedding"][:, : len(predicates)] = [
        [predicate(chr(code)) for predicate in predicates]
        for code in range(_CHARACTERS)
    ]
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run the forward pass and return the intermediate activations, followed by the logits."""
    embedded = weights["embedding"][_pad_windows(windows)]
    patches = sliding_window_view(embedded, (_KERNEL, _EMBEDDING), axis=(1, 2)).reshape(
        windows.size, -1
    )
    conv = np.maximum(patches @ weights["kernel"] + weights["kernel_bias"], 0).reshape(
        *windows.shape, _FILTERS
    )
    pooled = np.hstack(
        [
            *(conv[:, part].max(axis=1) for part in _PARTS),
            conv[:, _PARTS[1]].mean(axis=1),
        ]
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return (
        patches,
        conv,
        pooled,
        hidden,
        (hidden @ weights["output"] + weights["output_bias"]).ravel(),
    )


def gradients(weights: Weights, windows: np.ndarray, targets: np.ndarray) -> Weights:
    """Backpropagate the mean cross-entropy loss. Each ``d_`` array is the gradient of a layer's pre-activations."""
    patches, conv, pooled, hidden, logits = forward(weights, windows)
    d_output = (sigmoid(logits) - targets)[:, None] / len(windows)
    d_hidden = d_output @ weights["output"].T * (hidden > 0)
    *d_max_pools, d_mean_pool = np.split(
        (d_hidden @ weights["hidden"].T)[:, None], 4, axis=2
    )
    d_conv = np.zeros_like(conv)
    for part, d_max_pool in zip(_PARTS, d_max_pools, strict=True):
        np.put_along_axis(
            d_conv[:, part],
            conv[:, part].argmax(axis=1, keepdims=True),
            d_max_pool,
            axis=1,
        )
    d_conv[:, _PARTS[1]] += d_mean_pool / _WINDOW
    d_conv = (d_conv * (conv > 0)).reshape(-1, _FILTERS)

    codes = _pad_windows(windows)
    d_patches = (d_conv @ weights["kernel"].T).reshape(
        *windows.shape, _KERNEL, _EMBEDDING
    )
    d_embedded = np.zeros((*codes.shape, _EMBEDDING), d_patches.dtype)
    for shift in range(_KERNEL):
        d_embedded[:, shift : shift + windows.shape[1]] += d_patches[:, :, shift]
    char_grads = [
        np.bincount(codes.ravel(), column, _CHARACTERS)
        for column in d_embedded.reshape(codes.size, -1).T
    ]

    grads = {"embedding": np.column_stack(char_grads)}
    layers = {
        "kernel": (patches, d_conv),
        "hidden": (pooled, d_hidden),
        "output": (hidden, d_output),
    }
    for name, (inputs, d_layer) in layers.items():
        grads[name], grads[f"{name}_bias"] = inputs.T @ d_layer, d_layer.sum(axis=0)
    return grads


def _pad_windows(windows: np.ndarray) -> np.ndarray:
    return np.pad(windows, ((0, 0), (_KERNEL // 2, _KERNEL // 2)))


def _logits(weights: Weights, candidates: Sequence[Candidate]) -> np.ndarray:
    windows, offsets = encode(candidates)
    logits = np.empty(len(windows))
    for start in range(0, len(windows), _SCORING_BATCH):
        logits[start : start + _SCORING_BATCH] = forward(
            weights, windows[start : start + _SCORING_BATCH]
        )[-1]
    return np.maximum.reduceat(logits, offsets[:-1])
