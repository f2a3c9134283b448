import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import table
from tests.support.compare import sorted_rows
from tests.support.plans import FORCE_LARGE_TABLE_CONF, get_executed_plan
from tripmart.llm.mixing import Level, mix_sources

COLUMNS = "doc_id bigint, domain string, lang string, source string, text string"
LEVELS = (
    Level("domain", {"web": 3, "books": 1, "spam": 0}),
    Level("lang", {"en": 2}),
    Level("source"),
)


def make_corpus(tokens_by_leaf):
    """Generate one single-word document per requested token for each domain/lang/source leaf."""
    leaves = [
        leaf.split("/")
        for leaf, n_tokens in tokens_by_leaf.items()
        for _ in range(n_tokens)
    ]
    return [(doc_id, *leaf, "word") for doc_id, leaf in enumerate(leaves)]


@pytest.mark.parametrize(
    "supplies, max_epochs, expected",
    [
        pytest.param([200, 200, 200, 200], 1, [30, 30, 30, 30], id="by weight"),
        pytest.param([10, 200, 200, 200], 1, [10, 50, 30, 30], id="a sibling steps in"),
        pytest.param(
            [10, 20, 200, 200], 1, [10, 20, 60, 30], id="then the parent's sibling"
        ),
        pytest.param(
            [5, 10, 15, 200],
            2,
            [10, 20, 30, 60],
            id="then another domain, after all epochs",
        ),
        pytest.param([5, 5, 5, 5], 3, [15, 15, 15, 15], id="too little everywhere"),
    ],
)
def test_token_shortfall_is_reallocated_at_lowest_possible_level(
    spark, supplies, max_epochs, expected
):
    leaves = ["web/en/a", "web/en/b", "web/de/a", "books/en/c"]
    docs = table(
        spark, make_corpus({**dict(zip(leaves, supplies)), "spam/en/d": 50}), COLUMNS
    )
    mixed_df = mix_sources(docs, LEVELS, budget_tokens=120, max_epochs=max_epochs)
    assert Counter(
        f"{row.domain}/{row.lang}/{row.source}" for row in mixed_df.collect()
    ) == dict(zip(leaves, expected))


@pytest.mark.parametrize("seed, session", [(0, {}), (1, FORCE_LARGE_TABLE_CONF)])
def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(
    spark, settings, seed, session
):
    settings(session)
    rng = random.Random(seed)
    leaves = [("web", "en", "hot")] * 40 + [
        ("web", "en", None),
        ("web", None, "null"),
        (None, "de", "b"),
    ]
    rows = [
        (n, *rng.choice(leaves), rng.choice([None, " ", "a\tb\n" * rng.randrange(40)]))
        for n in range(900)
    ]
    docs = table(spark, rows, COLUMNS)
    mixed_df = mix_sources(docs, LEVELS, budget_share=0.3, max_epochs=3, seed=seed)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed_df))

    budgets = {row[1:4]: row.leaf_budget for row in mixed_df.collect()}
    assert sum(budgets.values()) == int(
        0.3 * sum(len((row[-1] or "").split()) for row in rows)
    )
    epochs_df = docs.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    expected, sampled_tokens = [], defaultdict(int)
    for row in epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    ).collect():
        if (n_tokens := len((row.text or "").split())) and sampled_tokens[
            row[1:4]
        ] < budgets[row[1:4]]:
            sampled_tokens[row[1:4]] += n_tokens
            expected.append((*row, n_tokens, budgets[row[1:4]]))
    assert sorted_rows(mixed_df) == sorted_rows(expected) and any(
        row[5] for row in expected
    )


def test_samples_duplicate_rows_together_and_preserves_extra_columns(spark):
    extra_cols = ("id", "row", "leaf", "budget", "turn", "a.b")
    docs = table(spark, make_corpus({"web/en/a": 5}) * 2, COLUMNS)
    docs = docs.withColumns(
        {**{name: F.lit(name) for name in (*extra_cols, "epoch")}, "tokens": F.lit(10)}
    )
    mixed_rows = mix_sources(
        docs, LEVELS, budget_tokens=25, tokens=F.col("tokens")
    ).collect()
    assert sorted(Counter(row.doc_id for row in mixed_rows).values()) == [2, 2]
    assert {row[5:] for row in mixed_rows} == {(*extra_cols, 0, 10, 10, 25)}
