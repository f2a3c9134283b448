import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import connected_components, table
from tests.support.compare import sorted_rows
from tripmart.llm.cross_polytope import hadamard, plan_hasher, unit_length
from tripmart.llm.embedding_duplicates import embedding_duplicate_groups
from tripmart.operators.joins import BROADCAST_BYTES_SETTING

COLUMNS = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows):
    valid_rows = [
        (vec_id, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and any(vector)
        and np.isfinite(vector).all()
    ]
    edges = [
        (a, b)
        for (a, x, key_a), (b, y, key_b) in permutations(valid_rows, 2)
        if key_a == key_b and x @ y >= 0.98
    ]
    components = connected_components([row[0] for row in rows], edges)
    source_ids = [a for a, _ in edges]
    return sorted_rows(
        [
            (vec_id, source_ids.count(vec_id), root, vec_id == root)
            for vec_id, root in components.items()
        ]
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_hasher_meets_target_recall_and_multiprobe_needs_fewer_tables(dimensions):
    vectors, orthogonal = map(
        unit_length, np.random.default_rng(7).normal(size=(2, 2000, dimensions))
    )
    orthogonal = unit_length(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    hasher = plan_hasher(10**6, dimensions, 0.98, 0.99, probes=3, seed=0)
    collisions = (
        hasher.codes(vectors)
        == hasher.codes(0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal)[:, :, :1]
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.98
    assert (
        hasher.tables
        < plan_hasher(10**6, dimensions, 0.98, 0.99, probes=1, seed=0).tables
    )
    assert (hasher.codes(vectors) == hasher.codes(orthogonal)[:, :, :1]).mean() < 0.001


@pytest.mark.parametrize("slice_size, broadcast_bytes", [(512, 2**25), (12, -1)])
def test_edge_counts_and_groups_match_brute_force(
    spark, settings, slice_size, broadcast_bytes
):
    settings({BROADCAST_BYTES_SETTING: str(broadcast_bytes)})
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 48))
    perturbed = [
        centroids[n % 30 * (n > 120)] + rng.normal(0, rng.choice([0.05, 0.15, 0.2]), 48)
        for n in range(240)
    ]
    vectors = [
        (vector.tolist(), int(rng.random() < 0.2))
        for vector in [*perturbed, *[centroids[0]] * 40, 5 * centroids[0]]
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1e300, 1e300],
        [1e-300] * 2,
        [2.0],
    ]
    vectors += (
        [(vector, 0) for vector in edge_cases * 2]
        + [([1.0, 1.0], None)] * 2
        + [([1.0, 1.0, 0.0], 0)]
    )
    rows = [
        (vec_id, *vector)
        for vec_id, vector in zip(rng.permutation(len(vectors)).tolist(), vectors)
    ]
    assert sorted_rows(
        embedding_duplicate_groups(table(spark, rows, COLUMNS), slice_size=slice_size)
    ) == brute_force(rows)


def test_counts_duplicate_rows_once_and_ignores_extra_columns(spark):
    vectors_df = table(
        spark, [(vec_id, [1.0, 2.0], 0) for vec_id in (1, 1, 2, None)], COLUMNS
    )
    conflicting_cols_df = vectors_df.withColumns(
        {name: F.lit(name) for name in ("id", "codes", "copies", "kept")}
    )
    assert sorted_rows(embedding_duplicate_groups(conflicting_cols_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
