"""Read trip CSV files as typed rows, and export a table of lines to CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.csv_fields import (
    split_fields,
    trip_field_texts,
    typed_trip_columns,
)
from tripmart.operators.joins import Lookup
from tripmart.schema import TRIP_FIELDS
from tripmart.storage.files import Folder
from tripmart.storage.scratch import new_folder

HEADER = ",".join(TRIP_FIELDS)

# Spark's CSV reader is only used to split files into lines and skip headers and blank lines. The separator cannot
# occur within a line, so each line is read whole and parsed by the same rules as lines from tables and archives.
_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "sep": "\x01\n",
    "quote": "",
    "recursiveFileLookup": "true",
}

# Matches lines that Spark's CSV reader treats as blank, allowing for the BOM it strips from the start of a file.
_BLANK_LINE_PATTERN = r"\A\x{FEFF}?[\x00-\x20]*+\z"


def _parse_trip_lines(lines: DataFrame, lineage: dict[str, Column]) -> DataFrame:
    aliased = [column.alias(name) for name, column in lineage.items()]
    line = F.when(
        F.col("line").endswith("\r"), F.left("line", F.length("line") - 1)
    ).otherwise(F.col("line"))
    # The generator blocks predicate pushdown, so downstream filters do not each re-evaluate the split.
    parsed = lines.select(*aliased, line.alias("line")).withColumn(
        "fields", F.explode(F.array(split_fields("line")))
    )
    return parsed.select(*lineage, *typed_trip_columns(trip_field_texts("fields")))


def read_trip_files(
    spark: SparkSession, path: str, headerless_prefix: str = "", /, **lineage: Column
) -> DataFrame:
    """Read typed trip rows from a folder, file or glob of CSV files with LF or CRLF line endings.

    Headers and blank lines are skipped. Missing, empty or unparsable fields become null, so a malformed
    line never fails the read. ``lineage`` adds leading columns computed from the reader's
    ``_metadata``, such as ``file_name=F.col("_metadata.file_name")``.

    The first non-blank line is treated as the header. Files whose names start with the single letter
    ``headerless_prefix`` have a blank line instead of a header, so all their non-blank lines are kept.
    """

    def read(**options: str) -> DataFrame:
        return _parse_trip_lines(
            spark.read.schema("line string").options(**_OPTIONS | options).csv(path),
            lineage,
        )

    if not headerless_prefix:
        return read()
    return read(pathGlobFilter=f"[!{headerless_prefix}]*").union(
        read(pathGlobFilter=f"{headerless_prefix}*", header="false")
    )


def stream_trip_files(
    spark: SparkSession, path: str, batch_bytes: int | None = None, /, **lineage: Column
) -> DataFrame:
    """Stream trip rows like :func:`read_trip_files`, processing each file once, oldest first.

    Each micro-batch reads about ``batch_bytes`` of files, or all available files if no limit is set.
    """
    options = _OPTIONS | ({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {})
    return _parse_trip_lines(
        spark.readStream.schema("line string").options(**options).csv(path), lineage
    )


def export_trip_files(
    lines: DataFrame, folder: str, lines_per_piece: int = 100_000
) -> None:
    """Export a table of landed lines to CSV files, skipping files that already exist in the folder.

    Large files are written in chunks by multiple tasks. Each chunk starts with a header line, so readers
    skip only line 1 of the original. A chunk's path contains a hash of the source file name, which may be
    arbitrarily long, and its landing timestamp; see :func:`read_exported_files` and :func:`_KEEP`.
    """
    spark = lines.sparkSession
    encoded_landed_at = F.translate(F.col("landed_at").cast("string"), " :", "T_")
    chunk_key = (
        _file_key(),
        encoded_landed_at,
        F.floor(F.col("line_no") / lines_per_piece),
    )
    lines = lines.select(
        F.concat_ws("~", *chunk_key).alias("origin"), "line_no", "line_text"
    )
    if Folder(spark, folder).exists():
        existing_files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(folder)
        )
        lines = Lookup(
            existing_files.select(_origin("path").alias("origin"))
        ).not_matching(lines, ["origin"])

    is_chunk_start = (
        F.row_number().over(Window.partitionBy("origin").orderBy("line_no")) == 1
    )
    text = (
        F.when(
            is_chunk_start & (F.col("line_no") > 1),
            F.concat(F.lit(HEADER + "\n"), "line_text"),
        )
        .when(is_chunk_start & F.col("line_text").rlike(_BLANK_LINE_PATTERN), HEADER)
        .otherwise(F.col("line_text"))
    )
    (
        lines.select("origin", "line_no", text.alias("text"))
        .sortWithinPartitions("origin", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("origin")
        .text(folder)
    )


def export_to_scratch(lines: DataFrame) -> str:
    """Export landed lines to a new folder in the shared scratch space and return its path."""
    folder = new_folder(lines.sparkSession, "csv")
    export_trip_files(lines, folder)
    return folder


def read_exported_files(lines: DataFrame, folder: str) -> DataFrame:
    """Read an export of ``lines`` as typed rows, with the source ``file_name`` as the first column."""
    file_names = Lookup(
        lines.select("file_name").distinct().withColumn("file_key", _file_key())
    )
    trips = read_trip_files(lines.sparkSession, folder, file_key=_export_path_part(1))
    return file_names.join_to(trips, ["file_key"]).select("file_name", *TRIP_FIELDS)


def _KEEP() -> Column:
    """Parse the landing timestamp from the file path of rows read from an export."""
    return F.translate(_export_path_part(2), "_", ":").cast("timestamp_ntz")


def _file_key() -> Column:
    return F.sha2("file_name", 224)


def _origin(path_column: str) -> Column:
    return F.substring_index(F.substring_index(path_column, "/origin=", -1), "/", 1)


def _export_path_part(position: int) -> Column:
    return F.substring_index(
        F.substring_index(_origin("_metadata.file_path"), "~", position), "~", -1
    )
