"""Entry points that train and apply the models on the landed inputs in ``data_dir``.

Functions that accept ``output`` save their model and evaluation metrics there. It defaults to a new
directory in the shared scratch space.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.trips import POINTS, ROUTE, TIMES
from tripmart.models import anomalies, demand, profiles, rides
from tripmart.star.clean import read_rides
from tripmart.star.weather import read_observations
from tripmart.storage.warehouse import Warehouse


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-03-01",
) -> DataFrame:
    """Train on rides before ``cutoff`` and predict the durations of the remaining rides.

    The model is saved with its mean absolute error and that of a baseline that always predicts the median.
    """
    return rides.predict_durations(
        read_rides(spark, data_dir), cutoff, Warehouse.at(spark, output)
    )


def classify_user_type(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-03-01",
) -> DataFrame:
    """Train a user type classifier on rides before ``cutoff`` and score the remaining rides.

    The score can be used to validate or impute a rider code. The model is saved with its holdout metrics.
    """
    return rides.score_customers(
        read_rides(spark, data_dir), cutoff, Warehouse.at(spark, output)
    )


def forecast_station_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: str = "2024-03-25",
) -> DataFrame:
    """Forecast each station's daily departures for the seven days from ``first_day``.

    Observed weather for those days is used as a proxy for a weather forecast. Each prediction includes the
    actual count and a naive baseline (the count one week earlier). The RMSE of both forecasts is saved.
    """
    departures = read_rides(spark, data_dir, "started_at", "start_station_id")
    weather = read_observations(spark, data_dir)
    return demand.forecast_week(
        departures, weather, date.fromisoformat(first_day), Warehouse.at(spark, output)
    )


def cluster_station_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group stations with at least 30 departures into four clusters by hourly departure profile.

    Stations in the same cluster can be restocked at the same time of day. Each cluster's mean profile is saved.
    """
    departures = read_rides(spark, data_dir, "started_at", "start_station_id")
    return profiles.cluster_stations(departures, Warehouse.at(spark, output))


def weather_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of temperature (per degree), precipitation (per mm) and weekends on hourly ridership.

    The regression uses log ride counts and controls for hour of day, so coefficients are relative changes.
    """
    return demand.fit_weather_effects(
        read_rides(spark, data_dir, "started_at"), read_observations(spark, data_dir)
    )


def learned_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's anomaly score and its main cause.

    The distributions are fitted on the rides themselves, which detects anomalies that fixed thresholds would miss.
    """
    return anomalies.score_rides(
        read_rides(spark, data_dir, "rideable_type", *TIMES, *ROUTE, *POINTS)
    )
