"""Task-level helpers for processing a zip archive. Members are streamed in chunks to limit memory use."""

from __future__ import annotations

import hashlib
import io
import lzma
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO, NamedTuple
from urllib.parse import quote

from pyarrow import fs

_CHUNK_BYTES = 2**20

# File name prefix for extracted files whose first line is blank. No other file name starts with this letter.
LEADING_BLANK_PREFIX = "n"
_LEADING_BLANK_PATTERN = re.compile(rb"(\xef\xbb\xbf)?[\x00-\x20]*?(\n|\Z)")

# Errors the standard library raises for truncated, corrupt or encrypted archives and unsupported compression.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage read failed. This does not imply a corrupt file, so the task fails and is retried."""


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


class _StoredFile(io.RawIOBase):
    """File wrapper that raises read failures as ``StorageError`` to distinguish them from archive corruption."""

    def __init__(self, file: IO[bytes]):
        self._file = file
        self.seekable = file.seekable
        self.tell = file.tell
        self.close = file.close

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # zipfile seeks before the start of very short archives and expects OSError, as from a regular file.
            raise OSError(str(error)) from error

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


class Archive(NamedTuple):
    """One task's shard of a zip archive (bytes or URI): every ``shares``-th entry, starting at index ``share``."""

    source: bytes | str
    share: int
    shares: int

    def open(self) -> IO[bytes]:
        if isinstance(self.source, bytes):
            return io.BytesIO(self.source)
        filesystem, path = locate(self.source)
        return _StoredFile(filesystem.open_input_file(path))

    def trip_members(self) -> Iterator[tuple[str, IO[bytes]]]:
        """Yield each CSV member's path and stream, skipping macOS ``._`` files. Duplicate paths use the last entry."""
        with self.open() as file, zipfile.ZipFile(file) as zip_file:
            for path in sorted(set(zip_file.namelist()))[self.share :: self.shares]:
                if path.endswith(".csv") and not path.split("/")[-1].startswith("._"):
                    with zip_file.open(path) as stream:
                        yield path, stream


def detect_corruption(archive: Archive) -> str | None:
    """Return the reason an archive is unreadable, or None if every entry in this shard passes its CRC check."""
    with archive.open() as file:
        signature = file.read(2)
        try:
            zip_file = zipfile.ZipFile(file)
        except _CORRUPT_ARCHIVE_ERRORS:
            return {b"": "empty", b"PK": "cut_off"}.get(signature, "not_a_zip")
        try:
            for entry in zip_file.infolist()[archive.share :: archive.shares]:
                with zip_file.open(entry) as stream:
                    while stream.read(_CHUNK_BYTES):
                        pass
        except _CORRUPT_ARCHIVE_ERRORS:
            return "corrupt_member"
    return None


def iter_data_blocks(archive: Archive) -> Iterator[str]:
    """Yield each trip CSV's text in line-aligned blocks, skipping the header and normalizing CRLF to LF."""
    for _, stream in archive.trip_members():
        stream.readline()
        while block := stream.read(_CHUNK_BYTES) + stream.readline():
            yield block.replace(b"\r\n", b"\n").removesuffix(b"\r").decode(
                errors="replace"
            )


def land_members(
    archive: Archive, archive_id: str, output_uri: str
) -> Iterator[tuple[str, int, int, str, str]]:
    """Extract each trip CSV unchanged to ``output_uri``; yield its path, size, line count, SHA-256 and file name.

    The output file name is a hash of ``archive_id`` and the member path, and each file is moved into place
    only once fully written. This makes task retries idempotent and prevents path traversal.
    """
    filesystem, output_dir = locate(output_uri)
    filesystem.create_dir(output_dir)
    for path, stream in archive.trip_members():
        file_name = (
            hashlib.sha256(f"{archive_id}\0{path}".encode()).hexdigest() + ".csv"
        )
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        size = 0
        newline_count = 0
        has_unterminated_line = False
        with filesystem.open_output_stream(temp_path) as target:
            while chunk := stream.read(_CHUNK_BYTES):
                if size == 0 and _LEADING_BLANK_PATTERN.match(chunk):
                    file_name = LEADING_BLANK_PREFIX + file_name
                target.write(chunk)
                digest.update(chunk)
                size += len(chunk)
                newline_count += chunk.count(b"\n")
                has_unterminated_line = not chunk.endswith(b"\n")
        filesystem.move(temp_path, f"{output_dir}/{file_name}")
        yield path, size, newline_count + has_unterminated_line, digest.hexdigest(), file_name
