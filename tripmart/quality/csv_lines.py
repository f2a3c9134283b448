"""Validate raw CSV lines to catch errors that the permissive reader would silently convert to nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.csv_fields import (
    header_names,
    is_blank,
    split_fields,
    trip_field_texts,
    typed_trip_columns,
)
from tripmart.functions.rules import any_of, first_matching_rule
from tripmart.schema import TRIP_FIELDS, Table
from tripmart.storage.scratch import staged
from tripmart.storage.warehouse import Warehouse

_LINE_KEY = ("file_name", "line_no")

ACCEPTED_LINES = Table("accepted_lines", key=_LINE_KEY)
QUARANTINED_LINES = Table("quarantined_lines", key=_LINE_KEY)


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & ~is_blank("line_text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed row with its ``field_count`` and first rejection ``reason``, if any."""
    raw_values = trip_field_texts("fields")

    def has_cast_failure(target_type: str) -> Column:
        fields = (
            (raw, name)
            for raw, (name, dtype) in zip(raw_values, TRIP_FIELDS.items())
            if dtype == target_type
        )
        return any_of((raw != "") & F.isnull(name) for raw, name in fields)

    rejection_rules = {
        "too_few_fields": F.size("fields") < len(TRIP_FIELDS),
        "too_many_fields": F.size("fields") > len(TRIP_FIELDS),
        "bad_timestamp": has_cast_failure("timestamp_ntz"),
        "bad_number": has_cast_failure("double"),
    }
    return (
        lines.filter(_is_data_line())
        .select(*_LINE_KEY, "line_text", split_fields("line_text").alias("fields"))
        .select("*", *typed_trip_columns(raw_values))
        .withColumns(
            {
                "field_count": F.size("fields"),
                "reason": first_matching_rule(rejection_rules),
            }
        )
        .drop("fields")
    )


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store valid lines as typed rows and quarantine invalid lines as raw text, parsing each line once.

    Returns the quarantined lines.
    """
    is_rejected = F.isnotnull("reason")
    with staged(
        validate_lines(lines).withColumn(
            "line_text", F.when(is_rejected, F.col("line_text"))
        ),
        "lines",
    ) as checked_df:
        tables = {
            ACCEPTED_LINES: checked_df.filter(~is_rejected).select(
                *_LINE_KEY, *TRIP_FIELDS
            ),
            QUARANTINED_LINES: checked_df.filter(is_rejected).select(
                *_LINE_KEY, "line_text", "field_count", "reason"
            ),
        }
        return warehouse.publish(tables)[QUARANTINED_LINES]


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's first line with the trip schema, ignoring case, padding and any byte order mark.

    The ``status`` is ``ok``, ``reordered``, ``no_header`` or ``different``.
    """
    counts = lines.groupBy("file_name").agg(
        F.count_if(_is_data_line()).alias("data_lines")
    )
    headers = lines.filter("line_no = 1").select(
        "file_name", header_names("line_text").alias("names")
    )

    expected = F.lit(list(TRIP_FIELDS))
    actual = F.coalesce("names", F.array())
    status_rules = {
        "ok": actual == expected,
        "reordered": F.sort_array(actual) == F.sort_array(expected),
        "no_header": ~F.arrays_overlap(actual, expected),
        "different": F.lit(True),
    }
    return counts.join(headers, "file_name", "left").select(
        "file_name",
        first_matching_rule(status_rules).alias("status"),
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        "data_lines",
    )
