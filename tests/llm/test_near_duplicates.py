import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    connected_components,
    replace_random_words,
    random_text,
    table,
)
from tests.support.compare import sorted_rows
from tests.support.plans import FORCE_LARGE_TABLE_CONF
from tripmart.llm.chosen_path import plan_forest
from tripmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tripmart.llm.shingles import (
    SIGNATURE_TOKENS,
    intersection_sizes,
    shingle_sets,
    summarise,
)
from tripmart.operators.joins import ROWS_PER_SALT_SETTING


def shingles(text, length):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force(rows, words_per_shingle):
    sets = {doc_id: shingles(text, words_per_shingle) for doc_id, text in rows}
    pairs = combinations((doc_id for doc_id in sets if sets[doc_id]), 2)
    components = connected_components(
        sets,
        [
            (a, b)
            for a, b in pairs
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        ],
    )
    return sorted_rows(
        [
            (
                doc_id,
                len(sets[doc_id]),
                components[doc_id],
                doc_id == components[doc_id],
            )
            for doc_id in sets
        ]
    )


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-50, 10**6), len(texts)), texts))


@pytest.mark.parametrize("length", [1, 2, 5])
def test_hashed_intersection_sizes_match_raw_shingles(length):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "b a",
        "a b a b",
        "ab",
        "É",
        "é",
        "abcdefgh",
        "abcdefgh\0",
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(30)]
    sets = [shingles(text, length) for text in texts]
    assert intersection_sizes(*shingle_sets(pa.array(texts), length)).tolist() == [
        [len(a & b) for b in sets] for a in sets
    ]


def test_signature_match_counts_have_binomial_mean_and_stddev():
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(start, start + 90))
        for pair in range(1000)
        for start in (0, 10)
    ]
    signatures = b"".join(summarise(pa.array(texts), 1).field("signature").to_pylist())
    left, right = (
        np.frombuffer(signatures, np.uint16)
        .reshape(-1, 2, SIGNATURE_TOKENS)
        .swapaxes(0, 1)
    )
    match_counts = (left == right).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * SIGNATURE_TOKENS, abs=0.5)
    assert match_counts.std() == pytest.approx(
        (0.8 * 0.2 * SIGNATURE_TOKENS) ** 0.5, rel=0.1
    )


def test_tree_count_grows_with_recall_but_not_corpus_size():
    small, large = (
        [plan_forest(n_sets, 0.8, recall, 256).trees for recall in (0.99, 0.9999)]
        for n_sets in (100, 10**10)
    )
    assert small == large and small[0] < small[1] < 10


@pytest.mark.parametrize("length", [2, 5])
def test_groups_match_brute_force(spark, length):
    rng = random.Random(length)
    originals = [random_text(rng, rng.choice([8, 60, 300])) for _ in range(40)] + [
        random_text(rng, 20_000)
    ]
    variants = [
        replace_random_words(rng, text, n_edits)
        for text in originals
        for n_edits in (0, 1, 3, 6)
    ]
    chain = [random_text(rng, 150)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 2))
    rows = assign_random_ids(
        rng, [*originals, *variants, *chain, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    assert sorted_rows(
        near_duplicate_groups(table(spark, rows), length)
    ) == brute_force(rows, length)


def test_matches_pairs_at_threshold_but_not_below(spark):
    def make_text(pair, n_words):
        return " ".join(f"w{pair}x{n}" for n in range(n_words))

    rows = [
        (2 * pair + n, make_text(pair, size))
        for pair in range(600)
        for n, size in enumerate((100, 80 - pair % 2))
    ]
    matched_pairs = [
        row.doc_id // 2
        for row in near_duplicate_groups(table(spark, rows), 1)
        .filter("NOT kept")
        .collect()
    ]
    assert (
        all(pair % 2 == 0 for pair in matched_pairs)
        and len(matched_pairs) >= 0.99 * 300
    )


def test_splitting_oversized_buckets_preserves_outlier_edges(spark, settings):
    settings(FORCE_LARGE_TABLE_CONF | {ROWS_PER_SALT_SETTING: "150"})
    rng = random.Random(3)
    original = random_text(rng, 120)
    prefix = random_text(rng, 60)
    cluster = [
        replace_random_words(rng, original, rng.choice([1, 2, 4])) for _ in range(120)
    ]
    outliers = [replace_random_words(rng, member, 6) for member in cluster[:25]]
    prefixed = [f"{prefix} {random_text(rng, 25)}" for _ in range(60)]
    rows = assign_random_ids(
        rng,
        [
            *[original] * 160,
            *cluster,
            *outliers,
            *prefixed,
            *(replace_random_words(rng, t, 2) for t in prefixed[:9]),
        ],
    )
    assert sorted_rows(
        near_duplicate_groups(table(spark, rows), 2, leaf_size=8, slice_size=16)
    ) == brute_force(rows, 2)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(4), 200)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (4, None),
        (None, text),
        (None, text),
        (5, "a"),
    ]
    conflicting_cols = {
        name: F.lit(name)
        for name in ("id", "row", "version", "place", "kept", "_key", "a.b")
    }
    docs = table(spark, [*rows, (5, "b")]).withColumns(
        conflicting_cols | {"tags": F.create_map(F.lit(1), F.lit(2))}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted_rows(deduped_df["doc_id", "row"]) == [
        (doc_id, "row") for doc_id in (1, 3, 4, 5, None, None)
    ]
