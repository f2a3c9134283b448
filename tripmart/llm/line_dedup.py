"""Corpus-wide deduplication of repeated line sequences, such as boilerplate and quoted passages.

Duplicate detection shuffles only window hashes. The texts are then read again to remove the duplicate lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.words import WHITE_SPACE
from tripmart.operators.joins import Lookup
from tripmart.storage.scratch import stage

_DOCUMENT_KEYS = ["id", "version"]
_WINDOW_KEYS = ["hash", "second_hash"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every line covered by a duplicate of an earlier window of consecutive lines.

    Lines are split on line feeds and trimmed for comparison. The sliding windows skip blank lines, which are removed
    only when inside a duplicate window. The first occurrence, ordered by ``doc_id`` and then position, removes nothing,
    whether or not its duplicates are in the same document. Returns every row, adding or replacing ``n_lines`` (the
    original line count) and ``n_removed_lines``. Other columns are unchanged.

    A null text stays null and has zero lines, a text shorter than one window is unchanged, and a text with all lines
    removed becomes empty. Null ids sort last. Rows with the same id are ordered by text hash; rows with the same id
    and hash are treated as one document and get the same result. Empty input returns an empty result.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    keyed_docs = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )
    windows = stage(_hash_line_windows(keyed_docs, window_lines), "windows")
    duplicate_spans = Lookup(_merge_spans(_find_duplicate_windows(windows)))
    docs_with_spans = duplicate_spans.join_to(
        keyed_docs, _DOCUMENT_KEYS, counted=windows
    )

    # Split in a separate projection: inside a lambda, Spark would re-evaluate the split for every element.
    deduplicated = docs_with_spans.select(
        "row", "starts", "ends", _split_lines().alias("lines")
    ).selectExpr(
        "row",
        "zeroifnull(array_size(lines)) AS n_lines",
        """flatten(zip_with(
            array_prepend(ends, 0), array_append(starts, array_size(lines)),
            (gap_start, gap_end) -> slice(lines, gap_start + 1, gap_end - gap_start)
        )) AS kept""",
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.array_join("kept", "\n"), "row.text")
    )
    row = row.withField("n_lines", F.col("n_lines").cast("bigint"))
    row = row.withField(
        "n_removed_lines",
        F.zeroifnull(F.col("n_lines") - F.array_size("kept")).cast("bigint"),
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _split_lines() -> Column:
    return F.split("row.text", "\n")


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return a 128-bit hash and the half-open line range ``[start, end)`` for each sliding window."""

    def index_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.btrim(line, F.lit(WHITE_SPACE.decode())).alias("content"),
        )

    def hash_window(first_line: Column, index: Column) -> Column:
        lines = [F.col("lines")[index + offset] for offset in range(window_lines)]
        contents = [line["content"] for line in lines]
        return F.struct(
            F.xxhash64(*contents).alias("hash"),
            F.xxhash64(F.lit(1), *contents).alias("second_hash"),
            first_line["number"].alias("start"),
            (lines[-1]["number"] + 1).alias("end"),
        )

    nonblank_lines = F.filter(
        F.transform(_split_lines(), index_line), lambda line: line["content"] != ""
    )
    first_lines = F.slice(
        "lines", 1, F.greatest(F.array_size("lines") - window_lines + 1, F.lit(0))
    )
    return docs.select(*_DOCUMENT_KEYS, nonblank_lines.alias("lines")).select(
        *_DOCUMENT_KEYS, F.inline(F.transform(first_lines, hash_window))
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = F.struct(*_DOCUMENT_KEYS, "start")
    window_stats = windows.groupBy(*_WINDOW_KEYS).agg(
        F.min(position).alias("first"), F.count("*").alias("occurrences")
    )
    first_occurrences = window_stats.filter("occurrences > 1").select(
        *_WINDOW_KEYS, "first.*"
    )
    first_occurrence_lookup = Lookup(
        first_occurrences.toDF(
            *_WINDOW_KEYS, "first_id", "first_version", "first_start"
        )
    )
    repeated_windows = first_occurrence_lookup.join_to(windows, _WINDOW_KEYS, "inner")
    return repeated_windows.filter(
        "id != first_id OR version != first_version OR start != first_start"
    )


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into disjoint spans, as ``starts`` and ``ends`` arrays."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    merges_with_previous = F.lag("end").over(window_spec) >= F.col("start")
    merges_with_next = F.lead("start").over(window_spec) <= F.col("end")
    boundaries = (
        windows.select(*_DOCUMENT_KEYS, "start", "end")
        .distinct()
        .select(
            *_DOCUMENT_KEYS,
            F.when(merges_with_previous, None).otherwise(F.col("start")).alias("start"),
            F.when(merges_with_next, None).otherwise(F.col("end")).alias("end"),
        )
    )
    return boundaries.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
