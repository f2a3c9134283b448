"""K-means clustering of stations by their hourly departure profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.models.results import record_run
from tripmart.schema import Table
from tripmart.star.events import select_departures
from tripmart.storage.scratch import checkpoint
from tripmart.storage.warehouse import Warehouse
from tripmart.storage.writing import run_concurrently

CLUSTER_PROFILES = Table("cluster_profiles", key=("cluster", "hour"))

_CLUSTERS = 4
_BLOCK_HOURS = 24 // _CLUSTERS
# Seeds within a batch are tried concurrently. Later batches run only if no model has beaten the baseline.
_SEED_BATCHES = (range(0, 2), range(2, 8), range(8, 24))


def _argmax(values: Column) -> Column:
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def build_hourly_profiles(rides: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return ``trips``, hourly ``shares``, ``peak_hour`` and peak ``block`` per station with ``min_trips`` or more."""
    counts = F.expr(
        f"array({', '.join(f'sum(if(hour = {hour}, count, 0))' for hour in range(24))})"
    )
    block_sums = f"aggregate(slice(counts, 1 + b * {_BLOCK_HOURS}, {_BLOCK_HOURS}), 0L, (sum, n) -> sum + n)"
    return (
        select_departures(rides)
        .groupBy("station_id", F.hour("started_at").alias("hour"))
        .count()
        .groupBy("station_id")
        .agg(F.sum("count").alias("trips"), counts.alias("counts"))
        .filter(F.col("trips") >= min_trips)
        .select(
            "station_id",
            "trips",
            _argmax(F.col("counts")).alias("peak_hour"),
            _argmax(
                F.expr(f"transform(sequence(0, {_CLUSTERS - 1}), b -> {block_sums})")
            ).alias("block"),
            F.expr("transform(counts, n -> n / trips) AS shares"),
        )
    )


def _aggregate_profiles(profiles: DataFrame, group_col: str) -> DataFrame:
    """Compute ``mean_share`` and ``cost`` (the sum of squared deviations from the mean) per group and hour."""
    shares = profiles.select(group_col, F.posexplode("shares").alias("hour", "share"))
    return shares.groupBy(group_col, "hour").agg(
        F.avg("share").alias("mean_share"),
        (F.var_pop("share") * F.count("*")).alias("cost"),
    )


def _fit_best_kmeans(features: DataFrame, baseline_cost: float) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=_CLUSTERS, seed=seed, maxIter=100, predictionCol="cluster").fit(
            features
        )

    models: list[KMeansModel] = []
    for seeds in _SEED_BATCHES:
        models += run_concurrently(features.sparkSession, fit, seeds).values()
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if best_model.summary.trainingCost <= baseline_cost * (1 - 1e-9):
            break
    return best_model


def cluster_stations(rides: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign each station to one of four k-means clusters and save each cluster's mean profile.

    K-means can converge to a poor local optimum, so the best of several restarts is selected and compared
    with a baseline that groups stations by their busiest six-hour block.
    """
    profiles = checkpoint(build_hourly_profiles(rides))
    baseline_cost = _aggregate_profiles(profiles, "block").agg(F.sum("cost")).first()[0]
    if baseline_cost is None:
        clustered = profiles.withColumn("cluster", F.lit(0))
        cost = None
    else:
        features = profiles.withColumn("features", array_to_vector(F.col("shares")))
        model = _fit_best_kmeans(features, baseline_cost)
        clustered = model.transform(features)
        cost = model.summary.trainingCost

    centroids = _aggregate_profiles(clustered, "cluster").drop("cost")
    record_run(
        warehouse,
        {"cost": cost, "baseline_cost": baseline_cost},
        tables={CLUSTER_PROFILES: centroids},
    )
    return clustered.select("station_id", "trips", "peak_hour", "cluster")
