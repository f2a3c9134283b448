"""DuckDB reference queries over the input tables, used in tests to verify the CSV reader."""

from tripmart.schema import TRIP_FIELDS

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
IS_DATA_LINE = r"line_no > 1 AND regexp_matches(line_text, '\S')"


def split_fields(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields."""
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda f: if(starts_with(f, '"'), replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f))"""


def cast_field(position: int, dtype: str) -> str:
    """Return SQL that casts ``fields[position]`` (1-based) to ``dtype``, or null if missing, empty or invalid."""
    field_expr = f"fields[{position}]"
    if dtype == "string":
        return f"nullif({field_expr}, '')"
    pattern, sql_type = (
        (NUMBER_PATTERN, "DOUBLE")
        if dtype == "double"
        else (TIMESTAMP_PATTERN, "TIMESTAMP")
    )
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {sql_type}) END"


SPLIT_LINES = f"SELECT *, {split_fields('line_text')} AS fields FROM trip_csv_lines WHERE {IS_DATA_LINE}"

TYPED_COLUMNS = ", ".join(
    f"{cast_field(n, dtype)} AS {name}"
    for n, (name, dtype) in enumerate(TRIP_FIELDS.items(), 1)
)

CSV_RECORDS = (
    f"SELECT {TYPED_COLUMNS}, file_name AS source_file, landed_at FROM ({SPLIT_LINES})"
)

TYPED_CSV_LINES = f"SELECT file_name, {TYPED_COLUMNS} FROM ({SPLIT_LINES})"
