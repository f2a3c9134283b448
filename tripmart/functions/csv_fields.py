"""Column expressions for splitting CSV lines and casting their fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName, as_column
from tripmart.schema import TRIP_FIELDS

# Accepted format for each type. Spark's casts alone would also accept "2024", "1d" or "NaN".
_LAYOUTS = {
    "timestamp_ntz": r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?\z",
    "double": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}

# Matches a quoted section and captures its content. An unclosed quote extends to the end of the line.
_QUOTED = r'"((?:[^"]++|"")*+)"?'


def is_blank(line: ColumnOrName) -> Column:
    """Return true if the line is empty or contains only whitespace."""
    return ~as_column(line).rlike(r"\S")


def split_fields(line: ColumnOrName) -> Column:
    """Split an RFC 4180 line into an array of unquoted, untrimmed fields.

    ``from_csv`` is unsuitable because it pads or truncates rows to fit a schema, which hides the field count.
    """
    line = as_column(line)

    def unquote(field: Column) -> Column:
        content = F.replace(
            F.regexp_replace(field, f"^{_QUOTED}", "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), content).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",((?:{_QUOTED})?+[^,]*+)"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def header_names(line: ColumnOrName) -> Column:
    """Return the trimmed, lowercase column names of a header line, with any byte order mark removed."""
    return F.transform(
        split_fields(F.regexp_replace(line, r"^\x{FEFF}", "")),
        lambda name: F.lower(F.trim(name)),
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or unparsable."""
    if data_type == "string":
        return F.when(text != "", text)
    return F.when(text.rlike(_LAYOUTS[data_type]), text.try_cast(data_type))


def typed_trip_columns(texts: Sequence[Column]) -> list[Column]:
    """Parse 13 string fields into the trip columns by position. A malformed field does not affect the others."""
    return [
        parse_field(text, dtype).alias(name)
        for text, (name, dtype) in zip(texts, TRIP_FIELDS.items(), strict=True)
    ]


def trip_field_texts(fields: ColumnOrName) -> list[Column]:
    """Extract the 13 trip fields from a split line. Extra fields are dropped and missing ones are null."""
    return [F.get(fields, position) for position in range(len(TRIP_FIELDS))]
