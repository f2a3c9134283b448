"""The warehouse's placeholder for missing string values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName
from tripmart.schema import UNKNOWN


def fill_unknown(text: ColumnOrName) -> Column:
    """Replace nulls with ``Unknown``."""
    return F.coalesce(text, F.lit(UNKNOWN))
