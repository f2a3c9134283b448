"""Distributes this package to the executors, so it only needs to be installed on the driver."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tripmart.storage.files import Folder
from tripmart.storage.scratch import new_folder

_ARCHIVE = "tripmart-sources.zip"
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python tasks. Later calls in the same application are no-ops."""
    package_dir = Path(__file__).parent
    context = spark.sparkContext
    with _SHIPPING_LOCK:
        # If the package is not a directory, it came from a --py-files archive that the executors already have.
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in context.listFiles
        ):
            folder = Folder(spark, new_folder(spark, "sources"))
            folder.publish_bytes(_ARCHIVE, _zip_package(package_dir))
            context.addPyFile(f"{folder.uri}/{_ARCHIVE}")


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
