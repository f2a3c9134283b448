"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripmart.storage.files import Folder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# These tables consist mostly of random IDs, which Spark's default codec compresses poorly.
PARQUET_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tripmart-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch folder."""
    return f"{shared_folder(spark).rstrip('/')}/tripmart-{purpose}-{uuid.uuid4().hex}"


def _materialize_as_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse by consumers that each read a subset of its columns."""
    return _materialize_as_parquet(rows, new_folder(rows.sparkSession, purpose))


def stage_with_metrics(
    rows: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and compute named aggregate metrics in the same pass."""
    return _materialize_with_metrics(
        rows, metrics, lambda observed_df: stage(observed_df, purpose)
    )


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the staged files on exit. Consumers must finish within the block."""
    spark = rows.sparkSession
    with Folder(spark, shared_folder(spark)).temporary_child(
        f"tripmart-{purpose}"
    ) as folder:
        yield _materialize_as_parquet(rows, f"{folder}/rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for consumers that need every column."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute named aggregate metrics in the same pass."""
    return _materialize_with_metrics(rows, metrics, checkpoint)


def _materialize_with_metrics(
    rows: DataFrame, metrics: dict, materialize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get
