"""Weighted source mixing using only built-in DataFrame functions.

A token budget is allocated top-down over a hierarchy of columns, such as domain, language and source. Each leaf samples
its documents in a new seeded order per epoch until it reaches its budget. Texts are never sorted: the ordering is
computed on a table of token counts and reduced to one cutoff per leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import Lookup
from tripmart.storage.scratch import stage

# Weights are scaled to integer millionths to avoid rounding errors in budget allocation.
_WEIGHT_UNITS = 10**6


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a column and the weight of each value relative to its siblings.

    Unlisted values, including null, use the ``default`` weight. A weight of 0 excludes the entire subtree.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight <= 1000 for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must lie between 0 and 1000")

    def weight(self, value: Column) -> Column:
        map_args = [
            F.lit(item)
            for name, weight in self.weights.items()
            for item in (name, float(weight))
        ]
        configured_weight = (
            F.try_element_at(F.create_map(*map_args), value)
            if map_args
            else F.lit(None)
        )
        return F.round(
            F.coalesce(configured_weight, F.lit(float(self.default))) * _WEIGHT_UNITS
        ).cast("bigint")


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace to estimate tokens without a tokenizer. Null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("bigint")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    *,
    budget_tokens: int | None = None,
    budget_share: float | None = None,
    max_epochs: int = 1,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a weighted mixture, returning one row per sampled document and epoch with all input columns.

    The budget is either ``budget_tokens`` or ``budget_share`` times the total token count. ``tokens`` gives each
    document's token count and defaults to its word count. A leaf is sampled for at most ``max_epochs`` epochs. Any
    shortfall is redistributed to its siblings by weight, and to the parent's siblings only once those are exhausted.
    A budget above the total capacity selects everything.

    Adds or replaces ``epoch`` (zero-based), ``n_tokens`` and ``leaf_budget``. Documents are never truncated, so each
    leaf includes the whole document that reaches its budget. Null is treated as an ordinary value in level columns and
    ids. Documents without tokens are never sampled, and rows with the same id within a leaf are sampled together.
    Empty input returns an empty result.
    """
    if (budget_tokens is None) == (budget_share is None):
        raise ValueError("give either budget_tokens or budget_share")
    if not levels or max_epochs < 1 or (budget_tokens or budget_share or 0) < 0:
        raise ValueError("need a level, an epoch and a budget that is not negative")
    path = F.array(*(F.col(level.column).cast("string") for level in levels))
    keyed_docs = docs.select(
        F.to_json(path).alias("leaf"),
        F.col("doc_id").alias("id"),
        (count_words("text") if tokens is None else tokens.cast("bigint")).alias(
            "tokens"
        ),
        F.struct("*").alias("row"),
    )
    token_counts = stage(keyed_docs.drop("row"), "sizes").filter("tokens > 0")
    leaves = token_counts.groupBy("leaf").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("documents")
    )
    leaves = stage(leaves, "leaves")
    if budget_tokens is None:
        budget_tokens = int(
            budget_share * (leaves.select(F.sum("supply")).first()[0] or 0)
        )

    plans = (
        _allocate_leaf_budgets(leaves, levels, budget_tokens, max_epochs)
        .join(leaves, "leaf")
        .selectExpr(
            "leaf",
            "budget",
            "int(budget DIV supply) AS last_epoch",
            "budget % supply AS remainder",
            "int(64 - greatest(ceil(log2(documents) / 2), 1)) AS bucket_shift",
        )
    )
    plans = Lookup(plans)
    sort_key = F.xxhash64(F.lit(seed), "last_epoch", "id")
    cutoffs = _compute_epoch_cutoffs(
        plans.join_to(token_counts, ["leaf"], "inner").withColumn("turn", sort_key)
    )
    docs_with_plan = Lookup(plans.table.join(cutoffs, "leaf", "left")).join_to(
        keyed_docs, ["leaf"], "inner", counted=token_counts
    )

    n_epochs = F.col("last_epoch") + F.when(
        sort_key <= F.col("last_turn"), 1
    ).otherwise(0)
    # Defer the token check until here to avoid recounting tokens for unsampled documents.
    sampled = docs_with_plan.filter(n_epochs > 0).select(
        "row", "budget", "tokens", n_epochs.alias("readings")
    )
    epoch_rows = sampled.withColumn(
        "epoch", F.expr("explode(if(tokens > 0, sequence(0, readings - 1), NULL))")
    )
    row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("n_tokens", F.col("tokens"))
    )
    return epoch_rows.select(
        row.withField("leaf_budget", F.col("budget")).alias("row")
    ).select("row.*")


def _allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[Level], budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget level by level, capping each node at the total capacity of its eligible leaves."""
    eligible_leaves = leaves.withColumn("path", F.from_json("leaf", "array<string>"))
    for depth, level in enumerate(levels):
        eligible_leaves = eligible_leaves.filter(level.weight(F.col("path")[depth]) > 0)
    budgets = None
    for depth, level in enumerate(levels):
        nodes = eligible_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("node")
        ).agg((F.sum("supply") * max_epochs).alias("capacity"))
        nodes = nodes.withColumns(
            {
                "parent": F.slice("node", 1, depth),
                "weight": level.weight(F.col("node")[depth]),
            }
        )
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", F.lit(budget).cast("bigint"))
        else:
            nodes = nodes.join(budgets.toDF("parent", "parent_budget"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return budgets.select(F.to_json("node").alias("leaf"), "budget")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate each ``node`` a ``budget`` by weight, capping it at its capacity and redistributing the excess.

    Siblings are ordered by capacity-to-weight ratio, so a single pass finds the saturated nodes. Shares are computed as
    differences of rounded running totals, so they add up exactly.
    """
    sibling_window = "PARTITION BY parent"
    window_prefix = f"{sibling_window} ORDER BY capacity / weight, node ROWS BETWEEN"
    cumulative_window = f"{window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW"
    remaining_window = f"{window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING"
    flagged_nodes = nodes.selectExpr(
        "*",
        f"""CAST(capacity AS DECIMAL(19)) * sum(weight) OVER ({remaining_window})
            <= CAST(parent_budget + capacity - sum(capacity) OVER ({cumulative_window}) AS DECIMAL(19)) * weight AS runs_out""",
    )
    totals = flagged_nodes.selectExpr(
        "*",
        f"CAST(parent_budget - sum(if(runs_out, capacity, 0)) OVER ({sibling_window}) AS DECIMAL(19)) AS rest",
        f"sum(if(runs_out, 0, weight)) OVER ({cumulative_window}) AS weight_so_far",
        f"sum(if(runs_out, 0, weight)) OVER ({sibling_window}) AS all_weight",
    )
    share_expr = "(rest * weight_so_far) DIV all_weight - (rest * (weight_so_far - weight)) DIV all_weight"
    return totals.selectExpr("node", f"if(runs_out, capacity, {share_expr}) AS budget")


def _compute_epoch_cutoffs(token_counts: DataFrame) -> DataFrame:
    """Return each leaf's partial-epoch cutoff, ``last_turn``: the sort key of the document that reaches the remainder.

    A running total over an entire leaf would sort it in a single task. Instead, its n sort keys are split into about
    sqrt(n) buckets. One running total finds the cutoff bucket, and a second finds the cutoff within that bucket.
    """
    bucketed = token_counts.withColumn(
        "bucket", F.expr("shiftright(turn, bucket_shift)")
    )
    cutoff_buckets = Lookup(_find_cutoff_step(bucketed, "bucket"))
    cutoff_bucket_rows = cutoff_buckets.join_to(
        bucketed.drop("remainder"), ["leaf", "bucket"], "inner"
    )
    return _find_cutoff_step(cutoff_bucket_rows, "turn").selectExpr(
        "leaf", "turn AS last_turn"
    )


def _find_cutoff_step(token_counts: DataFrame, step_col: str) -> DataFrame:
    """Find the step at which each leaf's cumulative tokens reach ``remainder``, and the budget left before it."""
    step_totals = token_counts.groupBy("leaf", "remainder", step_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(step_col)
    ) - F.col("tokens")
    remaining_budgets = step_totals.withColumn(
        "remainder", F.col("remainder") - preceding_tokens
    )
    return remaining_budgets.filter("remainder BETWEEN 1 AND tokens").select(
        "leaf", step_col, "remainder"
    )
