"""Date and time arithmetic on timezone-naive timestamps.

Trip times are wall-clock values (``timestamp_ntz``). ``date_trunc`` and ``timestampdiff`` convert
them through the session time zone, which shifts values that fall in a daylight-saving gap. These
expressions avoid that conversion, so results are independent of the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName, as_column
from tripmart.functions.rules import any_of
from tripmart.schema import UNKNOWN

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_SECONDS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800

# Above this many months, a single set lookup is cheaper than one range predicate per month.
_MAX_MONTH_RANGES = 48


def timestamp_literal(value: str | date) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO string, a date or a naive datetime."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds(num_seconds: int | Column) -> Column:
    """Convert a whole number of seconds to an interval."""
    return F.lit(num_seconds).cast("interval second")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    # The cast truncates toward zero, so measure from year 1 to keep the interval non-negative.
    return (as_column(time) - timestamp_literal("0001-01-01")).cast(
        "bigint"
    ) - _SECONDS_FROM_YEAR_ONE_TO_1970


def from_epoch_seconds(num_seconds: ColumnOrName) -> Column:
    """Convert seconds since the Unix epoch to a timestamp; the inverse of :func:`epoch_seconds`."""
    return timestamp_literal("1970-01-01") + seconds(as_column(num_seconds))


def time_bucket(time: ColumnOrName, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the Unix epoch."""
    return F.floor(epoch_seconds(time) / width_seconds)


def abs_diff_micros(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute difference between two timestamps in microseconds."""
    return (
        F.abs(as_column(left) - as_column(right)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.hour(time).cast("interval hour")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month, a cheaper grouping key than :func:`month_label`."""
    return F.trunc(F.to_date(time), "month")


def month_label(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``, or return ``Unknown`` if it is null."""
    return F.coalesce(F.date_format(F.to_date(time), "yyyy-MM"), F.lit(UNKNOWN))


def day_label(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``, or return ``Unknown`` if it is null."""
    return F.coalesce(F.to_date(time).cast("string"), F.lit(UNKNOWN))


def month_set(time: ColumnOrName) -> Column:
    """Aggregate the distinct month labels. The result size is bounded by the number of calendar months."""
    return F.collect_set(month_label(time))


def in_month(time: str, month: str) -> Column:
    """Build a filter for one month (``yyyy-MM`` or ``Unknown``) that supports predicate pushdown."""
    if month == UNKNOWN:
        return F.isnull(time)
    if not re.fullmatch(r"[+-]?\d{4,6}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"expected a month as yyyy-MM, not {month!r}")
    start = timestamp_literal(f"{month}-01")
    return (F.col(time) >= start) & (F.col(time) < start + F.expr("INTERVAL 1 MONTH"))


def in_months(time: str, months: Collection[str]) -> Column:
    """Build a filter matching any of the given months. See :func:`in_month`."""
    if 0 < len(months) <= _MAX_MONTH_RANGES:
        return any_of(in_month(time, month) for month in sorted(months))
    return month_label(time).isin(*months)


def day_of_week(time: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(time) + 1


def is_weekend(time: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null timestamps."""
    return F.coalesce(day_of_week(time).isin(6, 7), F.lit(False))


def calendar_parts(time: ColumnOrName, prefix: str = "") -> dict[str, Column]:
    """Return year, month, day-of-month and hour expressions, keyed by column name."""
    extractors = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}
    return {prefix + name: extract(time) for name, extract in extractors.items()}


def descending_time_key(time: ColumnOrName) -> Column:
    """Return a sort key that reverses time order, for use in a struct, whose fields always sort ascending."""
    return timestamp_literal("1970-01-01") - as_column(time)
