"""Pairwise comparison within skewed groups, where a single group may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import Lookup


def with_representative(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the minimum ``id`` of each ``keys`` group as ``representative`` and its row count as ``copies``.

    Only representatives need to be compared. A row with a null key is its own representative.
    """
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    duplicates = grouped.agg(
        F.min("id").alias("representative"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = Lookup(duplicates).join_to(df, keys)
    return joined.withColumn(
        "representative", F.coalesce("representative", "id")
    ).fillna({"copies": 1})


def assign_to_tiles(df: DataFrame, keys: Sequence[str], slice_weight: int) -> DataFrame:
    """Replicate each group's rows across tiles of bounded weight so that every candidate pair shares a tile.

    Rows have an ``id``, a ``weight`` and an ``is_active`` flag; a pair is a candidate if either row is active. A
    group within ``slice_weight`` forms one tile. A heavier group is hashed into slices of about that weight, with
    active and inactive rows in separate slices, and gets a tile for each active slice alone and paired with each
    other slice. The cost is therefore linear for a group with few active rows. Adds ``slice`` and ``tile``, both
    numbered within the group: a pair belongs to the one tile made up of exactly its rows' slices.
    """
    weight = F.col("weight")
    is_active = F.col("is_active")
    group_weights = df.groupBy(*keys).agg(
        F.sum(weight).alias("weight"),
        F.sum(F.when(is_active, weight).otherwise(0)).alias("active_weight"),
    )
    skewed_groups = group_weights.filter(weight > slice_weight).select(
        *keys,
        F.ceil(F.col("active_weight") / slice_weight).alias("active"),
        F.ceil((weight - F.col("active_weight")) / slice_weight).alias("passive"),
    )
    with_slice_counts = (
        Lookup(skewed_groups)
        .join_to(df, keys)
        .fillna({"active": 1, "passive": 0})
        .filter("active > 0")
    )
    slice_expr = "if(is_active OR passive = 0, pmod(xxhash64(id), active), active + pmod(xxhash64(id), passive))"
    sliced = with_slice_counts.withColumn("slice", F.expr(slice_expr))
    paired = sliced.withColumn(
        "other",
        F.expr("explode(sequence(0, active + if(slice < active, passive, 0) - 1))"),
    )
    tiled = paired.withColumn(
        "tile", F.expr("greatest(slice, other) * active + least(slice, other)")
    )

    tile_window = Window.partitionBy(*keys, "tile")
    has_pair = (F.count("*").over(tile_window) > 1) & F.bool_or(is_active).over(
        tile_window
    )
    candidates = tiled.withColumn("has_pair", has_pair).filter("has_pair")
    return candidates.select(*df.columns, "slice", "tile")
