"""DataFrame operations to validate, read and extract downloaded zip archives.

A download has an ``archive_name`` and a ``download_id`` that increases when the archive is fetched again. Its
content is either a ``zip_bytes`` column, unpacked by the task that reads it, or a file that tasks open
directly; see :func:`read_downloads`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.functions.csv_fields import (
    is_blank,
    split_fields,
    trip_field_texts,
    typed_trip_columns,
)
from tripmart.sources import unzip
from tripmart.storage.files import Folder

# Serialize the helpers with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)

DOWNLOAD_KEY = ("archive_name", "download_id")

# Keep batches small, since one row may hold a megabyte of decompressed text.
_ROWS_PER_BATCH = 64


def read_downloads(
    spark: SparkSession, path: str, prefix: str = "", share_bytes: int = 128 * 2**20
) -> DataFrame:
    """Build a downloads DataFrame from the zip files in a folder or glob whose names start with ``prefix``.

    An overwritten file counts as a newer download. Files are only listed here, so filtered-out files are
    never opened and no file has to fit in memory. Each file gets one row per ``share_bytes`` of its size.
    Each row represents a shard of its members, so a large archive can be unpacked in parallel.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"{prefix}*.zip", recursiveFileLookup="true"
    )
    files = reader.load(path).select(
        F.substring_index("path", "/", -1).alias("archive_name"),
        F.unix_millis("modificationTime").alias("download_id"),
        F.col("path").alias("zip_path"),
        (F.floor(F.col("length") / share_bytes) + 1).alias("shares"),
    )
    shards = files.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    # Set the partition count explicitly, or AQE would coalesce these small but expensive-to-process rows.
    return shards.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def _is_file_based(downloads: DataFrame) -> bool:
    return "zip_path" in downloads.columns


def _unpack(
    downloads: DataFrame,
    extract_rows: Callable[[str, int, unzip.Archive], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``extract_rows`` to each download, emitting its rows in bounded batches, prefixed with its name and ID."""
    schema = StructType.fromDDL(
        f"archive_name string, download_id bigint, {output_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for values in zip(*batch.columns):
                name, download_id, *args = (value.as_py() for value in values)
                yield from (
                    (name, download_id, *row)
                    for row in extract_rows(name, download_id, unzip.Archive(*args))
                )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), schema=arrow_schema)

    columns = (
        ("zip_path", "share", "shares")
        if _is_file_based(downloads)
        else ("zip_bytes", "0 AS share", "1 AS shares")
    )
    return downloads.selectExpr(*DOWNLOAD_KEY, *columns).mapInArrow(
        unpack_batches, schema
    )


def check_downloads(downloads: DataFrame) -> DataFrame:
    """Return one row per download, with a null ``damage`` if it is a complete zip with valid checksums."""
    checked = _unpack(
        downloads,
        lambda _name, _id, archive: [(unzip.detect_corruption(archive),)],
        "damage string",
    )
    return (
        checked.groupBy(*DOWNLOAD_KEY).agg(F.max("damage").alias("damage"))
        if _is_file_based(downloads)
        else checked
    )


def select_latest_valid_downloads(checked: DataFrame) -> DataFrame:
    """Return the latest valid download of each archive. A corrupt download never supersedes a valid one."""
    return (
        checked.where("damage IS NULL")
        .groupBy("archive_name")
        .agg(F.max("download_id").alias("download_id"))
    )


def extract_csv_fields(downloads: DataFrame) -> DataFrame:
    """Extract the data lines of valid downloads and split each into string ``fields``.

    Python only decompresses the members. The text is then rebalanced in blocks, so the more expensive
    splitting and parsing of a very large member is distributed across the cluster.
    """
    blocks = _unpack(
        downloads,
        lambda _name, _id, archive: zip(unzip.iter_data_blocks(archive)),
        "block string",
    )
    lines = blocks.hint("rebalance").select(
        *DOWNLOAD_KEY, F.explode(F.split("block", "\n")).alias("line")
    )
    return lines.where(~is_blank("line")).select(
        *DOWNLOAD_KEY, split_fields("line").alias("fields")
    )


def extract_trips(downloads: DataFrame, *extras: str) -> DataFrame:
    """Parse valid downloads into typed trip rows without writing any files.

    ``archive_name`` and the columns named in ``extras`` precede the trip columns.
    """
    return extract_csv_fields(downloads).select(
        "archive_name", *extras, *typed_trip_columns(trip_field_texts("fields"))
    )


def extract_members(downloads: DataFrame, folder: str) -> DataFrame:
    """Return one row per CSV member of the valid downloads. Evaluating it writes ``folder/<yyyyMM>/<raw_file>``.

    The month comes from the archive name's prefix. Archives without a month prefix are extracted to ``undated``.
    """
    uri = Folder(downloads.sparkSession, folder).uri

    def extract_archive(
        name: str, download_id: int, archive: unzip.Archive
    ) -> Iterable[tuple]:
        month = name[:6] if name[:6].isdecimal() else "undated"
        return unzip.land_members(archive, f"{download_id}\0{name}", f"{uri}/{month}")

    member_ddl = "member_name string, size_bytes bigint, line_count bigint, sha256 string, raw_file string"
    return _unpack(downloads, extract_archive, member_ddl)
