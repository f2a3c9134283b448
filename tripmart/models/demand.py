"""Demand models: a seven-day forecast of departures per station, and the effect of weather on ridership."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import truncate_to_hour, is_weekend
from tripmart.models.linear import build_training_data, linear_score
from tripmart.models.results import record_run
from tripmart.operators.literals import create_small_dataframe
from tripmart.reports.stations import daily_departures
from tripmart.storage.scratch import checkpoint, checkpoint_with_metrics
from tripmart.storage.warehouse import Warehouse

_ACTIVE_DAYS = 28
# The full history is weighted with exponential decay. Station levels change quickly, weather effects slowly.
_LEVEL_HALF_LIFE_DAYS = 14
_FACTOR_HALF_LIFE_DAYS = 365
# Prior weight, in days, for smoothing a station's weekday and weekend levels towards its overall level.
_PRIOR_DAYS = 2

WEATHER_TERMS = ("temperature_c", "precipitation_mm", "is_weekend")


def _decay_weight(first_day: date, half_life_days: int) -> Column:
    return F.pow(0.5, F.datediff(F.lit(first_day), "trip_date") / half_life_days)


def _capped_daily_departures(daily_counts: DataFrame, first_day: date) -> DataFrame:
    """Return daily departures before ``first_day``, capping outliers so they do not inflate a station's level."""
    cap = 4 * F.percentile("trips", 0.75).over(Window.partitionBy("station_id"))
    return daily_counts.filter(F.col("trip_date") < first_day).withColumn(
        "trips", F.least("trips", cap)
    )


def _fit_day_factors(
    history: DataFrame,
    forecast_dates: DataFrame,
    observations: DataFrame,
    first_day: date,
) -> DataFrame:
    """Estimate a demand multiplier per day by regressing network totals on calendar and weather features.

    Covers ``forecast_dates`` and all past days with rides. Days without rides are treated as feed outages.
    """
    weather = observations.groupBy(F.to_date("observed_at").alias("trip_date")).agg(
        F.avg("temperature_c").alias("warmth"),
        F.expr("avg(double(precipitation_mm > 0)) AS wet_share"),
    )
    totals = history.groupBy("trip_date").agg(F.ln(F.sum("trips")).alias("label"))
    totals = totals.withColumn(
        "weight", _decay_weight(first_day, _FACTOR_HALF_LIFE_DAYS)
    )
    calendar, means = checkpoint_with_metrics(
        totals.unionByName(forecast_dates, allowMissingColumns=True).join(
            weather, "trip_date", "left"
        ),
        label=F.expr("try_divide(sum(weight * label), sum(weight))"),
        warmth=F.avg("warmth"),
        wet_share=F.avg("wet_share"),
    )
    if means["label"] is None:
        return calendar.select("trip_date", F.lit(1.0).alias("factor"))

    features = ["is_weekend", "warmth", "wet_share"]
    calendar = calendar.fillna(
        {name: means[name] or 0.0 for name in ("warmth", "wet_share")}
    )
    calendar = calendar.withColumn("is_weekend", is_weekend("trip_date"))
    estimator = LinearRegression(solver="normal", regParam=0.01, weightCol="weight")
    model = estimator.fit(
        build_training_data(calendar.dropna(), features, "label", "weight")
    )
    # A short history can produce unstable coefficients, so clip the factor to [1/e, e].
    log_factor = F.least(
        F.greatest(linear_score(model, features) - means["label"], F.lit(-1.0)),
        F.lit(1.0),
    )
    return calendar.select("trip_date", F.exp(log_factor).alias("factor"))


def _fit_station_levels(
    history: DataFrame, factors: DataFrame, first_day: date
) -> DataFrame:
    """Estimate each active station's departures per unit of day factor, as ``on_weekdays`` and ``on_weekends``.

    Days without rides contribute zero to the weighted sum, so no per-station date spine is needed.
    """
    weight = _decay_weight(first_day, _LEVEL_HALF_LIFE_DAYS)
    weekend = is_weekend("trip_date")
    day_types = {"on_weekdays": ~weekend, "on_weekends": weekend}

    def weighted_sums(column: str) -> list[Column]:
        return [
            F.zeroifnull(F.sum(F.when(condition, weight * F.col(column)))).alias(name)
            for name, condition in day_types.items()
        ]

    factor_totals = (
        factors.filter(F.col("trip_date") < first_day)
        .select(weighted_sums("factor"))
        .first()
    )
    station_totals = history.groupBy("station_id").agg(
        F.max("trip_date").alias("last_used"), *weighted_sums("trips")
    )
    overall_level = F.try_divide(
        F.col("on_weekdays") + F.col("on_weekends"), F.lit(sum(factor_totals))
    )
    levels = (
        (
            (F.col(name) + _PRIOR_DAYS * overall_level)
            / (factor_totals[name] + _PRIOR_DAYS)
        ).alias(name)
        for name in day_types
    )
    return station_totals.filter(
        F.col("last_used") >= first_day - timedelta(_ACTIVE_DAYS)
    ).select("station_id", *levels)


def forecast_week(
    rides: DataFrame, observations: DataFrame, first_day: date, warehouse: Warehouse
) -> DataFrame:
    """Forecast departures for the week from ``first_day`` at each station active in the previous four weeks.

    Each prediction is the day factor times the station's weekday or weekend level, both fitted on all earlier
    rides. The result includes the actual count and a seasonal naive baseline (the count one week earlier).
    The RMSE of both forecasts is recorded.
    """
    days = [first_day + timedelta(offset) for offset in range(7)]
    daily_counts = checkpoint(daily_departures(rides))
    history = checkpoint(_capped_daily_departures(daily_counts, first_day))
    forecast_dates = create_small_dataframe(
        rides.sparkSession, zip(days), "trip_date date"
    )
    factors = _fit_day_factors(history, forecast_dates, observations, first_day)

    naive_forecast = daily_counts.selectExpr(
        "station_id", "date_add(trip_date, 7) AS trip_date", "trips AS naive"
    )
    level = F.when(is_weekend("trip_date"), F.col("on_weekends")).otherwise(
        F.col("on_weekdays")
    )
    forecast = (
        _fit_station_levels(history, factors, first_day)
        .withColumn("trip_date", F.explode(F.lit(days)))
        .join(F.broadcast(factors.filter(F.col("trip_date") >= first_day)), "trip_date")
        .join(daily_counts, ["station_id", "trip_date"], "left")
        .join(naive_forecast, ["station_id", "trip_date"], "left")
        .select(
            "station_id",
            F.col("trip_date").alias("forecast_date"),
            F.zeroifnull("trips").alias("actual_trips"),
            F.zeroifnull("naive").alias("naive_trips"),
            (F.col("factor") * level).alias("predicted_trips"),
        )
    )
    forecast, metrics = checkpoint_with_metrics(
        forecast,
        root_mean_squared_error=F.expr(
            "sqrt(avg(pow(predicted_trips - actual_trips, 2)))"
        ),
        naive_root_mean_squared_error=F.expr(
            "sqrt(avg(pow(naive_trips - actual_trips, 2)))"
        ),
    )
    record_run(warehouse, metrics)
    return forecast


def fit_weather_effects(rides: DataFrame, observations: DataFrame) -> DataFrame:
    """Fit an OLS regression of log(1 + rides per observed hour) on ``WEATHER_TERMS``, controlling for hour of day.

    Hour-of-day fixed effects are equivalent to demeaning each variable within its hour (Frisch-Waugh-Lovell).
    Spark aggregates the covariances, leaving three normal equations to solve on the driver. Coefficients are
    null if there is no unique solution, for example when it never rained.
    """
    weather = observations.groupBy("hour_start").agg(
        *(F.avg(name).alias(name) for name in WEATHER_TERMS[:2])
    )
    demand = rides.groupBy(truncate_to_hour("started_at").alias("hour_start")).count()
    hourly = weather.join(demand, "hour_start", "left").withColumns(
        {
            "is_weekend": is_weekend("hour_start").cast("double"),
            "target": F.log1p(F.zeroifnull("count")),
        }
    )
    pairs = [
        (term, other) for term in WEATHER_TERMS for other in (*WEATHER_TERMS, "target")
    ]
    covariances_by_hour = hourly.groupBy(F.hour("hour_start")).agg(
        F.count("*").alias("hours"),
        F.array(*(F.covar_pop(*pair) for pair in pairs)).alias("covariances"),
    )
    cross_products = (
        F.expr(f"zeroifnull(sum(hours * covariances[{index}]))")
        for index in range(len(pairs))
    )
    count, *sums = covariances_by_hour.agg(
        F.zeroifnull(F.sum("hours")), *cross_products
    ).first()

    coefficients = _solve_normal_equations(
        np.reshape(sums, (len(WEATHER_TERMS), -1)) / max(count, 1)
    )
    rows = [
        (term, coefficient, count)
        for term, coefficient in zip(WEATHER_TERMS, coefficients)
    ]
    return create_small_dataframe(
        rides.sparkSession, rows, "term string, coefficient double, observations bigint"
    )


def _solve_normal_equations(covariances: np.ndarray) -> list[float | None]:
    """Solve the normal equations (target in the last column); all None if any feature is constant or collinear."""
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    stddev = np.sqrt(cov_xx.diagonal())
    if not np.isfinite(covariances).all() or stddev.min() < 1e-10:
        return [None] * len(stddev)
    correlations = cov_xx / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlations).min() < 1e-12:
        return [None] * len(stddev)
    return (np.linalg.solve(correlations, cov_xy / stddev) / stddev).tolist()
