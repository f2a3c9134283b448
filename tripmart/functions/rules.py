"""Evaluate named rules and report which ones match. A null condition is treated as no match."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
