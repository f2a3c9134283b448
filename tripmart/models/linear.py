"""Helpers for linear Spark ML models whose features are SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_training_data(
    df: DataFrame, features: Sequence[str], label: str, *extra_cols: str
) -> DataFrame:
    """Return the ``features`` and ``label`` columns expected by Spark ML estimators, plus ``extra_cols``."""
    feature_array = F.array(*(F.expr(f"double({feature})") for feature in features))
    return df.select(
        array_to_vector(feature_array).alias("features"),
        F.expr(f"double({label}) AS label"),
        *extra_cols,
    )


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Return the model's linear predictor as a column expression.

    Unlike ``model.transform``, this avoids building a vector per row and serialising the model to executors.
    A freshly fitted classifier cannot be serialised anyway: it references the session, which Spark 4.1 fails
    to serialise once an ``Observation`` has been used.
    """
    terms = (
        f"{weight!r}D * double({feature})"
        for weight, feature in zip(model.coefficients.toArray().tolist(), features)
    )
    return F.expr(" + ".join(terms)) + model.intercept
