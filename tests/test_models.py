import math
import statistics
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, sql_rows
from tests.support.rows import (
    at,
    make_dataframe,
    make_trip_record,
    make_weather_response,
)
from tripmart.models import anomalies, demand, queries, rides
from tripmart.models.linear import linear_score
from tripmart.models.profiles import CLUSTER_PROFILES
from tripmart.models.results import MODEL_METRICS, load_model
from tripmart.star.clean import read_rides
from tripmart.star.sql import DURATION, MEASURED_KM, RIDES, WEATHER
from tripmart.star.weather import read_observations, select_valid_observations

CUTOFF = "2024-03-01"
FIRST_DAY = date(2024, 3, 25)


def get_eligible_rides(data_dir, columns, held_out=True):
    predicate = f"{DURATION} BETWEEN 60 AND 10800 AND {MEASURED_KM} <= 50 AND (started_at >= '{CUTOFF}') = {held_out}"
    return sql_rows(
        f"WITH {RIDES} SELECT {columns} FROM rides WHERE {predicate}", data_dir
    )


def read_model_metrics(warehouse):
    return dict(warehouse.read(MODEL_METRICS).collect())


def test_predicts_positive_duration_for_every_held_out_ride(spark, any_dir):
    predictions = queries.predict_trip_duration(spark, any_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        get_eligible_rides(any_dir, f"ride_id, {DURATION}"),
    )
    assert all(0 < row.predicted_seconds < math.inf for row in predictions)


def test_duration_model_beats_median_baseline_and_reproduces_predictions_after_reload(
    spark, sample_dir, warehouse
):
    predictions = queries.predict_trip_duration(
        spark, sample_dir, warehouse.root
    ).collect()
    median = statistics.median(
        seconds
        for (seconds,) in get_eligible_rides(sample_dir, DURATION, held_out=False)
    )
    mae = statistics.mean(
        abs(actual - predicted) for _, actual, predicted in predictions
    )
    baseline_mae = statistics.mean(abs(actual - median) for _, actual, _ in predictions)

    assert mae <= 0.7 * baseline_mae
    assert read_model_metrics(warehouse)["mean_absolute_error"] == pytest.approx(mae)
    assert read_model_metrics(warehouse)[
        "baseline_mean_absolute_error"
    ] == pytest.approx(baseline_mae, rel=0.01)
    prediction_col = F.exp(
        linear_score(
            load_model(warehouse, LinearRegressionModel), rides.DURATION_FEATURES
        )
    )
    rescored = dict(
        rides.prepare_ride_features(read_rides(spark, sample_dir))
        .select("trip_id", prediction_col)
        .collect()
    )
    assert all(
        predicted == pytest.approx(np.clip(rescored[trip_id], 60, 10_800))
        for trip_id, _, predicted in predictions
    )


def test_predicted_durations_ignore_held_out_end_times(spark, sample_dir, warehouse):
    def predict(input_df):
        return dict(
            rides.predict_durations(input_df, CUTOFF, warehouse)
            .drop("actual_seconds")
            .collect()
        )

    rides_df = read_rides(spark, sample_dir)
    expected = predict(rides_df)
    masked_end_time = F.expr(
        f"if(started_at < '{CUTOFF}', ended_at, started_at + INTERVAL 1 HOUR)"
    )
    masked_predictions = predict(rides_df.withColumn("ended_at", masked_end_time))
    assert {
        trip_id: masked_predictions[trip_id] for trip_id in expected
    } == pytest.approx(expected)


def test_every_held_out_ride_gets_a_customer_score(spark, any_dir):
    scores = queries.classify_user_type(spark, any_dir).collect()
    label = "CASE member_casual WHEN 'casual' THEN true WHEN 'member' THEN false END"
    assert_same_rows(
        [row[:2] for row in scores], get_eligible_rides(any_dir, f"ride_id, {label}")
    )
    assert all(0 <= row.customer_score <= 1 for row in scores)


def test_user_type_classifier_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, warehouse
):
    scores = queries.classify_user_type(spark, sample_dir, warehouse.root).collect()
    customer_scores, member_scores = (
        np.array([score for _, label, score in scores if label is target])
        for target in (True, False)
    )
    auc = np.greater.outer(customer_scores, member_scores).mean()
    assert auc >= 0.75
    assert read_model_metrics(warehouse)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )

    masked_label = F.expr(f"if(started_at < '{CUTOFF}', member_casual, NULL)")
    masked_scores_df = rides.score_customers(
        read_rides(spark, sample_dir).withColumn("member_casual", masked_label),
        CUTOFF,
        warehouse,
    )
    assert dict(masked_scores_df.drop("is_customer").collect()) == pytest.approx(
        {trip_id: score for trip_id, _, score in scores}
    )


@pytest.mark.parametrize("training_codes", [[], ["member"], ["casual", "casual"]])
def test_predictions_stay_in_range_with_insufficient_training_data(
    spark, warehouse, training_codes
):
    held_out_ride = make_trip_record(
        "later",
        started_at="2024-03-05 10:00",
        ended_at="2024-03-05 10:20",
        end_lat=40.8,
    )
    rides_df = make_dataframe(
        spark,
        [
            held_out_ride,
            *(
                make_trip_record("earlier", member_casual=code)
                for code in training_codes
            ),
        ],
    )
    assert [
        60 <= row[2] <= 10_800
        for row in rides.predict_durations(rides_df, CUTOFF, warehouse).collect()
    ] == [True]
    assert [
        0 <= row[2] <= 1
        for row in rides.score_customers(rides_df, CUTOFF, warehouse).collect()
    ] == [True]


def test_forecasts_seven_days_per_active_station(spark, any_dir):
    starts = sql_rows(
        f"WITH {RIDES} SELECT start_station_id, started_at::DATE FROM rides", any_dir
    )
    counts = Counter(start for start in starts if None not in start)
    expected = [
        (station, day, counts[station, day], counts[station, day - timedelta(7)])
        for station in {
            station for station, day in counts if 1 <= (FIRST_DAY - day).days <= 28
        }
        for day in (FIRST_DAY + timedelta(offset) for offset in range(7))
    ]
    forecast = queries.forecast_station_demand(spark, any_dir).collect()
    assert_same_rows([row[:4] for row in forecast], expected)
    assert all(0 <= row.predicted_trips < math.inf for row in forecast)


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir, warehouse):
    forecast = queries.forecast_station_demand(
        spark, large_sample_dir, warehouse.root
    ).toPandas()
    errors = forecast[["predicted_trips", "naive_trips"]].sub(
        forecast.actual_trips, axis=0
    )
    rmse, naive_rmse = np.sqrt((errors**2).mean())
    assert rmse < naive_rmse
    expected = {
        "root_mean_squared_error": rmse,
        "naive_root_mean_squared_error": naive_rmse,
    }
    assert read_model_metrics(warehouse) == pytest.approx(expected)


def test_forecast_ignores_rides_in_forecast_week(spark, sample_dir, warehouse):
    observations_df = read_observations(spark, sample_dir)

    def predict(input_df):
        return demand.forecast_week(
            input_df, observations_df, FIRST_DAY, warehouse
        ).drop("actual_trips")

    rides_df = read_rides(spark, sample_dir)
    assert_same_rows(
        predict(rides_df.where(F.to_date("started_at") < FIRST_DAY)), predict(rides_df)
    )


def test_clustering_beats_baseline_inertia_and_stores_centroids(
    spark, any_dir, warehouse
):
    hourly_counts_sql = ", ".join(
        f"count(*) FILTER (hour(started_at) = {hour})" for hour in range(24)
    )
    eligible_stations_sql = "FROM rides WHERE start_station_id IS NOT NULL GROUP BY 1 HAVING count(started_at) >= 30"
    counts = dict(
        sql_rows(
            f"WITH {RIDES} SELECT start_station_id, [{hourly_counts_sql}] {eligible_stations_sql}",
            any_dir,
        )
    )
    stations = queries.cluster_station_profiles(
        spark, any_dir, warehouse.root
    ).collect()
    assert_same_rows(
        [row[:3] for row in stations],
        [(station_id, sum(n), n.index(max(n))) for station_id, n in counts.items()],
    )
    if not stations:
        return

    hourly_counts = np.array([counts[row.station_id] for row in stations])
    shares = pd.DataFrame(hourly_counts / hourly_counts.sum(axis=1, keepdims=True))
    clusters = np.array([row.cluster for row in stations])
    centroids = shares.groupby(clusters).mean()

    def compute_inertia(labels):
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    nearest_clusters = shares.apply(
        lambda profile: ((centroids - profile) ** 2).sum(axis=1).idxmin(), axis=1
    )
    assert set(clusters) <= {0, 1, 2, 3}
    assert compute_inertia(clusters) < compute_inertia(
        hourly_counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert np.mean(nearest_clusters == clusters) >= 0.95
    assert_same_rows(
        warehouse.read(CLUSTER_PROFILES),
        [(*key, share) for key, share in centroids.stack().items()],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_weather_effects_match_least_squares_with_hour_dummies(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    hourly_sql = f"""
        SELECT avg(temperature_c), avg(precipitation_mm), isodow(hour_start) >= 6, hour(hour_start),
               ln(1 + (SELECT count(*) FROM rides WHERE date_trunc('hour', started_at) = hour_start))
        FROM usable GROUP BY hour_start"""
    observations = np.array(
        sql_rows(f"WITH {RIDES}, {WEATHER} {hourly_sql}", data_dir), dtype=float
    )
    design_matrix = np.hstack(
        [observations[:, :3], pd.get_dummies(observations[:, 3]).to_numpy(float)]
    )
    coefficients = np.linalg.lstsq(design_matrix, observations[:, 4], rcond=None)[0]
    expected = [
        (term, float(value), len(observations))
        for term, value in zip(demand.WEATHER_TERMS, coefficients)
    ]
    assert_same_rows(queries.weather_demand_regression(spark, data_dir), expected)


@pytest.mark.parametrize("days, rain_per_degree", [(0, 0), (14, 0), (14, 0.1)])
def test_weather_effects_are_null_when_design_matrix_is_rank_deficient(
    spark, days, rain_per_degree
):
    times = [at("2024-01-01 10:00") + timedelta(day) for day in range(days)]
    responses = [
        make_weather_response(day, time, kelvin=270.3 + day, rain=day * rain_per_degree)
        for day, time in enumerate(times)
    ]
    observations_df = select_valid_observations(
        make_dataframe(spark, responses, "weather_responses")
    )
    effects_df = demand.fit_weather_effects(
        make_dataframe(spark, [make_trip_record("a")]), observations_df
    )
    assert_same_rows(effects_df, [(term, None, days) for term in demand.WEATHER_TERMS])


def test_every_ride_gets_a_finite_anomaly_score(spark, any_dir):
    scores = queries.learned_trip_anomalies(spark, any_dir).collect()
    assert_same_rows(
        [row[:1] for row in scores],
        sql_rows(f"WITH {RIDES} SELECT ride_id FROM rides", any_dir),
    )
    assert all(0 <= row.anomaly_score < math.inf and row.main_cause for row in scores)


def test_outliers_passing_rule_checks_score_highest_with_correct_cause(spark):
    normal_rides = [
        make_trip_record(
            f"usual{n}", ended_at=at("2024-01-08 10:08") + timedelta(seconds=n % 240)
        )
        for n in range(1000)
    ]
    outliers = [
        make_trip_record("route", end_station_id="Z"),
        make_trip_record(
            "hour", started_at="2024-01-08 03:00", ended_at="2024-01-08 03:10"
        ),
        make_trip_record(
            "date", started_at="2014-01-08 10:00", ended_at="2014-01-08 10:10"
        ),
        make_trip_record("bike_type", rideable_type="tandem"),
        make_trip_record("distance", end_lat=40.76),
        make_trip_record("duration", ended_at="2024-01-08 12:00"),
    ]
    top_anomalies = (
        anomalies.score_rides(make_dataframe(spark, normal_rides + outliers))
        .orderBy(F.desc("anomaly_score"))
        .take(len(outliers))
    )
    assert {row.trip_id: row.main_cause for row in top_anomalies} == {
        row["ride_id"]: row["ride_id"] for row in outliers
    }


def test_only_ride_from_a_station_is_scored_as_anomalous(spark):
    outlier = make_trip_record(
        "stray",
        start_station_id="??",
        end_station_id="!!",
        started_at="2024-01-08 03:00",
    )
    records = [
        *(make_trip_record(f"usual{n}") for n in range(1000)),
        outlier | {"ended_at": at("2024-01-08 03:10")},
    ]
    top_anomaly = (
        anomalies.score_rides(make_dataframe(spark, records))
        .orderBy(F.desc("anomaly_score"))
        .first()
    )
    assert top_anomaly.trip_id == "stray"
    assert (
        min(
            top_anomaly.origin_surprise,
            top_anomaly.route_surprise,
            top_anomaly.hour_surprise,
        )
        > 2
    )


def test_forecast_uses_rides_from_earlier_months(spark, warehouse):
    first_day = at("2024-03-25")
    daily_rides = [
        make_trip_record(f"r{days_ago}", started_at=first_day - timedelta(days_ago))
        for days_ago in range(1, 100)
    ]
    older_rides = [
        make_trip_record(f"o{n}", started_at=first_day - timedelta(80))
        for n in range(3)
    ]
    empty_weather_df = select_valid_observations(
        make_dataframe(spark, [], "weather_responses")
    )

    def predict_total_trips(records):
        forecast_df = demand.forecast_week(
            make_dataframe(spark, records),
            empty_weather_df,
            first_day.date(),
            warehouse,
        )
        return sum(row.predicted_trips for row in forecast_df.collect())

    assert (
        predict_total_trips(daily_rides) == pytest.approx(7)
        and predict_total_trips(daily_rides + older_rides) > 7.001
    )
