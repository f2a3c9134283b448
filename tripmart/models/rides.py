"""Ride-level models: duration regression and user type classification.

Both are linear models over engineered features, so training takes a few aggregations regardless of data size.
They are trained on rides that start before a cutoff and evaluated on the rest.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import HOUR, MINUTE, timestamp_literal, is_weekend
from tripmart.functions.trips import (
    CASUAL,
    MEMBER,
    duration_seconds,
    measured_distance_km,
)
from tripmart.models.linear import build_training_data, linear_score
from tripmart.models.results import area_under_roc, record_run
from tripmart.storage.scratch import checkpoint_with_metrics
from tripmart.storage.warehouse import Warehouse

SHORTEST_SECONDS = MINUTE
LONGEST_SECONDS = 3 * HOUR
MAX_DISTANCE_KM = 50

# Undocking and docking time, expressed as an equivalent riding distance. Also avoids log(0).
_OVERHEAD_KM = 0.1
# A ride that ends this close to its start is a round trip, so its distance is uninformative.
_LOOP_KM = 0.02

_SHARED_FEATURES = [
    "is_loop",
    "if(is_loop, 0, log_km)",
    "if(is_loop, 0, log_km * log_km)",
    "is_electric",
    "is_electric AND is_loop",
    "is_cargo",
    "is_dockless",
    "is_weekend",
    "NOT is_weekend AND hour IN (7, 8, 9, 16, 17, 18)",
    "hour < 6 OR hour > 21",
]

# SQL expressions over the output of prepare_ride_features. Each list excludes its model's target to avoid leakage.
DURATION_FEATURES = [*_SHARED_FEATURES, "is_customer IS TRUE", "is_customer IS NULL"]
RIDER_FEATURES = [
    *_SHARED_FEATURES,
    "if(is_loop, ln(seconds), 0)",
    "if(is_loop, 0, log_pace)",
    "if(is_loop, 0, least(log_pace * log_pace, 1))",
    "if(is_loop OR NOT is_electric, 0, log_pace)",
]


def prepare_ride_features(rides: DataFrame) -> DataFrame:
    """Filter to rides with a plausible duration and distance, and derive the base feature columns."""
    bike_type = F.lower(F.coalesce("rideable_type", F.lit("")))
    rider_code = F.col("member_casual")
    enriched = rides.withColumns(
        {"seconds": duration_seconds(), "km": measured_distance_km()}
    )
    return (
        enriched.filter(
            F.col("seconds").between(SHORTEST_SECONDS, LONGEST_SECONDS)
            & (F.col("km") <= MAX_DISTANCE_KM)
        ).select(
            F.col("ride_id").alias("trip_id"),
            "started_at",
            "seconds",
            F.when(rider_code.isin(CASUAL, MEMBER), rider_code == CASUAL).alias(
                "is_customer"
            ),
            F.ln(F.col("km") + _OVERHEAD_KM).alias("log_km"),
            F.expr(
                f"km < {_LOOP_KM} OR (start_station_id = end_station_id) IS TRUE"
            ).alias("is_loop"),
            F.expr("start_station_id IS NULL OR end_station_id IS NULL").alias(
                "is_dockless"
            ),
            bike_type.startswith("electric").alias("is_electric"),
            bike_type.startswith("cargo").alias("is_cargo"),
            is_weekend("started_at").alias("is_weekend"),
            F.hour("started_at").alias("hour"),
        )
        # Normalised so that log_pace is zero at 10 km/h.
        .withColumn("log_pace", F.ln(F.col("seconds") / (HOUR / 10)) - F.col("log_km"))
    )


def predict_durations(rides: DataFrame, cutoff: str, warehouse: Warehouse) -> DataFrame:
    """Return the actual and predicted duration, in seconds, of each holdout ride.

    Duration noise is multiplicative, so the regression is fitted on log duration. This estimates the median,
    which minimises absolute error. The baseline always predicts the training median.
    """
    is_training = F.col("started_at") < timestamp_literal(cutoff)
    # An exact median is cheap: Spark keeps a count per distinct value, and durations are bounded whole seconds.
    training_median = F.median(F.when(is_training, F.col("seconds")))
    features, training_stats = checkpoint_with_metrics(
        prepare_ride_features(rides), median=training_median
    )

    if training_stats["median"] is None:
        model = None
        estimate = F.lit(math.sqrt(SHORTEST_SECONDS * LONGEST_SECONDS))
    else:
        training = build_training_data(
            features.filter(is_training), DURATION_FEATURES, "ln(seconds)"
        )
        model = LinearRegression(solver="normal", regParam=1e-5).fit(training)
        estimate = F.exp(linear_score(model, DURATION_FEATURES))

    holdout = features.filter(~is_training)
    clipped = F.least(
        F.greatest(estimate, F.lit(SHORTEST_SECONDS)), F.lit(LONGEST_SECONDS)
    )
    predictions, metrics = checkpoint_with_metrics(
        holdout.select(
            "trip_id",
            F.col("seconds").alias("actual_seconds"),
            clipped.alias("predicted_seconds"),
        ),
        held_out_rides=F.count("*"),
        mean_absolute_error=F.expr("avg(abs(actual_seconds - predicted_seconds))"),
        baseline_mean_absolute_error=F.avg(
            F.abs(F.col("actual_seconds") - training_stats["median"])
        ),
    )
    record_run(warehouse, metrics, model)
    return predictions


def score_customers(rides: DataFrame, cutoff: str, warehouse: Warehouse) -> DataFrame:
    """Return each holdout ride's ``is_customer`` label (null if unknown) and predicted customer probability."""
    is_training = F.col("started_at") < timestamp_literal(cutoff)
    is_labelled = F.isnotnull("is_customer")
    features, training_stats = checkpoint_with_metrics(
        prepare_ride_features(rides), examples=F.count_if(is_training & is_labelled)
    )

    if training_stats["examples"] == 0:
        model, probability = None, F.lit(0.5)
    else:
        training = build_training_data(
            features.filter(is_training & is_labelled), RIDER_FEATURES, "is_customer"
        )
        model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
            training
        )
        probability = 1 / (1 + F.exp(-linear_score(model, RIDER_FEATURES)))

    scores, metrics = checkpoint_with_metrics(
        features.filter(~is_training).select(
            "trip_id", "is_customer", probability.alias("customer_score")
        ),
        labelled_rides=F.count("is_customer"),
        customer_share=F.expr("avg(double(is_customer))"),
        brier_score=F.expr("avg(pow(customer_score - double(is_customer), 2))"),
    )
    record_run(
        warehouse,
        {
            **metrics,
            "area_under_roc": area_under_roc(scores, "customer_score", "is_customer"),
        },
        model,
    )
    return scores
