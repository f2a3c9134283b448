"""Anomaly scoring for rides, based on frequency distributions fitted on all rides.

A ride's probability is modelled as a product of conditional probabilities. Each yields a *surprise*: the
ride's excess negative log-likelihood, in nats, over a typical ride in the same group. The anomaly score is
their sum, and the largest identifies the main cause. Small groups are smoothed towards the global
distribution, so a ride is not scored as typical just because it is the only one from its station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_label
from tripmart.functions.missing import fill_unknown
from tripmart.functions.rules import first_matching_rule
from tripmart.functions.trips import duration_seconds, measured_distance_km
from tripmart.operators.joins import Lookup, skew_safe_join
from tripmart.storage.scratch import checkpoint, stage
from tripmart.storage.writing import run_concurrently

# Maps each cause to the (conditioning column, feature column) of its conditional distribution.
_FREQUENCIES = {
    "origin": ("bike_type", "origin"),
    "route": ("origin", "destination"),
    "hour": ("origin", "hour"),
    "date": ("bike_type", "month"),
    "bike_type": ("month", "bike_type"),
    "distance": ("bike_type", "distance_band"),
}
_DURATION_GROUP_KEYS = ("bike_type", "distance_band")

# Lower bound on the IQR of log durations, so tiny deviations among near-identical rides do not score highly.
_MIN_SPREAD = 0.1

# Pseudo-count used to smooth each group towards the global distribution.
_PRIOR_RIDES = 20


def _extract_features(rides: DataFrame) -> DataFrame:
    # Each distance band is 25% wider than the last; -1 marks an unknown distance or hour.
    distance_band = F.floor(F.log(1.25, 1 + measured_distance_km() * 10))
    duration = duration_seconds()
    return rides.select(
        F.col("ride_id").alias("trip_id"),
        fill_unknown("start_station_id").alias("origin"),
        fill_unknown("end_station_id").alias("destination"),
        fill_unknown("rideable_type").alias("bike_type"),
        month_label("started_at").alias("month"),
        F.coalesce(F.hour("started_at"), F.lit(-1)).alias("hour"),
        F.coalesce(distance_band, F.lit(-1)).alias("distance_band"),
        # Use a signed log transform so that negative durations are supported.
        (F.signum(duration) * F.log1p(F.abs(duration))).alias("log_duration"),
    )


def _fit_frequency_model(features: DataFrame, cause: str) -> DataFrame:
    group_col, feature_col = _FREQUENCIES[cause]
    counts = checkpoint(features.groupBy(group_col, feature_col).count())
    global_counts = Lookup(
        counts.groupBy(feature_col).agg(F.sum("count").alias("overall")),
        rides=F.sum("overall"),
        typical=F.expr("sum(overall * ln(overall)) / sum(overall) - ln(sum(overall))"),
    )
    prior_probability = F.col("overall") / (global_counts.measured["rides"] or 1)
    smoothed = global_counts.join_to(counts, [feature_col]).withColumn(
        "log_count", F.ln(F.col("count") + _PRIOR_RIDES * prior_probability)
    )
    smoothed_total = F.sum("count") + _PRIOR_RIDES
    prior_term = _PRIOR_RIDES * (
        (global_counts.measured["typical"] or 0.0) + F.ln(smoothed_total)
    )
    mean_log_count = (F.expr("sum(count * log_count)") + prior_term) / smoothed_total
    group_means = smoothed.groupBy(group_col).agg(mean_log_count.alias("typical"))
    surprise = F.expr(f"greatest(typical - log_count, 0) AS {cause}_surprise")
    return skew_safe_join(smoothed, group_means, [group_col]).select(
        group_col, feature_col, surprise
    )


def _fit_duration_stats(features: DataFrame) -> DataFrame:
    """Compute each group's smoothed log-duration statistics, using the median and IQR for robustness to outliers."""
    q1, median, q3 = (
        F.percentile_approx("log_duration", [0.25, 0.5, 0.75])[index]
        for index in range(3)
    )
    stats = {
        "median": median,
        "spread": F.greatest(q3 - q1, F.lit(_MIN_SPREAD)),
        "missing_share": F.avg(F.isnull("log_duration").cast("double")),
    }
    global_stats = features.select(*stats.values()).first()
    group_weight = F.count("*") / (F.count("*") + _PRIOR_RIDES)
    smoothed_stats = (
        (group_weight * stat + (1 - group_weight) * F.lit(global_value)).alias(name)
        for (name, stat), global_value in zip(stats.items(), global_stats, strict=True)
    )
    return features.groupBy(*_DURATION_GROUP_KEYS).agg(*smoothed_stats)


def score_rides(rides: DataFrame) -> DataFrame:
    """Return each ride's ``anomaly_score``, ``main_cause`` and per-cause surprise values."""
    features = stage(_extract_features(rides), "traits")
    join_keys = {**_FREQUENCIES, "duration": _DURATION_GROUP_KEYS}

    def fit_lookup(cause: str) -> Lookup:
        return Lookup(
            _fit_frequency_model(features, cause)
            if cause in _FREQUENCIES
            else _fit_duration_stats(features)
        )

    scored = features
    for cause, lookup in run_concurrently(
        rides.sparkSession, fit_lookup, join_keys
    ).items():
        scored = lookup.join_to(scored, join_keys[cause], counted=features)

    # Use a heavy-tailed Student's t (4 degrees of freedom), since legitimate long rides are fairly common.
    duration_surprise = F.expr(
        "2.5D * ln(1 + pow((log_duration - median) / spread, 2) / 4)"
    )
    surprises = {cause: F.col(f"{cause}_surprise") for cause in join_keys}
    max_surprise = F.greatest(*surprises.values())
    return scored.withColumn(
        "duration_surprise", F.coalesce(duration_surprise, -F.ln("missing_share"))
    ).select(
        "trip_id",
        sum(surprises.values()).alias("anomaly_score"),
        first_matching_rule(
            {cause: surprise == max_surprise for cause, surprise in surprises.items()}
        ).alias("main_cause"),
        *surprises.values(),
    )
