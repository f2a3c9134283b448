"""Evaluation and persistence of training runs: the model, its metrics and any additional tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.literals import create_small_dataframe
from tripmart.schema import Table
from tripmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_METRICS = Table("model_metrics", key=("metric",))

Model = TypeVar("Model", bound=MLReadable)


def area_under_roc(
    df: DataFrame, score_col: str, label_col: str, num_bins: int = 10_000
) -> float | None:
    """Compute the ROC AUC for scores in [0, 1], or return None if either class is absent.

    Scores are bucketed into equal-width bins to avoid a full sort, and scores in the same bin count as ties.
    The unpartitioned window therefore processes at most ``num_bins`` + 1 rows.
    """
    counts = df.groupBy(F.floor(F.col(score_col) * num_bins).alias("bin")).agg(
        F.count_if(label_col).cast("double").alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("bin")) - F.col("misses") / 2
    auc = F.expr("try_divide(sum(hits * outscored), sum(hits) * sum(misses))")
    return counts.withColumn("outscored", negatives_below).agg(auc).first()[0]


def record_run(
    warehouse: Warehouse,
    metrics: Mapping[str, float | None],
    model: MLWritable | None = None,
    tables: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Commit a run's results in a single transaction, so the metrics always match the saved model."""
    log.info("model quality: %s", dict(metrics))
    metric_rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    tables = {
        MODEL_METRICS: create_small_dataframe(
            warehouse.spark, metric_rows, "metric string, value double"
        ),
        **(tables or {}),
    }
    with warehouse.transaction() as txn:
        txn.notes["model"] = None
        if model is not None:
            txn.notes["model"] = f"model/{uuid.uuid4().hex}"
            model.save(f"{warehouse.root}/{txn.notes['model']}")
        for table, df in tables.items():
            txn.replace(table, df)


def load_model(warehouse: Warehouse, model_class: type[Model]) -> Model:
    """Load the model saved by the latest run."""
    model_path = warehouse.snapshot().notes.get("model")
    if not model_path:
        raise LookupError(f"the newest version of {warehouse.root} has no model")
    return model_class.load(f"{warehouse.root}/{model_path}")
