"""Report entry points that read the landed input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.trips import POINTS, ROUTE, TIMES
from tripmart.reports import (
    durations,
    places,
    ridership,
    routes,
    sketches,
    stations,
    weather,
)
from tripmart.sources.tables import read_table
from tripmart.star.clean import read_rides
from tripmart.star.fact import build_fact
from tripmart.star.weather import (
    START_COLUMNS,
    read_observations,
    read_weather_lookup,
    weather_by_slot,
)
from tripmart.storage.scratch import stage
from tripmart.storage.warehouse import Warehouse


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by number of departures.

    Dockless starts are grouped under the station ``Unknown``.
    """
    return stations.busiest_start_stations(
        read_rides(spark, data_dir, "start_station_id")
    )


def avg_minutes_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average ride duration for subscribers and customers.

    Outliers in the fact table are included; see ``duration_percentiles`` for a robust alternative.
    """
    return durations.mean_minutes(build_fact(read_rides(spark, data_dir)), "user_type")


def trips_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, weekend and subscriber rides per hour, day, month and year.

    All four grains are returned in one table, so a dashboard can drill down without rescanning the rides.
    """
    return ridership.trips_per_period(
        read_rides(spark, data_dir, "started_at", "member_casual")
    )


def weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each user type's rides by hour of the week.

    Hours with no rides are included, so commuter and leisure patterns can be plotted side by side.
    """
    return ridership.weekly_profile(
        read_rides(spark, data_dir, "started_at", "member_casual")
    )


def daily_ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily rides per user type, with a moving average and week-over-week change.

    The seven-day average removes weekly seasonality, and the month-to-date total tracks a monthly target.
    """
    return ridership.daily_trend(
        read_rides(spark, data_dir, "started_at", "member_casual")
    )


def ridership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute totals for any dashboard filter on month, user type and bike type.

    Rolled-up dimensions show ``ALL``, and ``level`` identifies which of the eight grouping sets a row belongs to.
    """
    return ridership.cube_with_subtotals(
        read_rides(spark, data_dir, "rideable_type", *TIMES, "member_casual")
    )


def hourly_fleet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and peak concurrent number of bikes in use per hour.

    The peak includes rides that started in earlier hours and gives the fleet size required for that hour.
    """
    return ridership.fleet_usage(read_rides(spark, data_dir, *TIMES))


def sample_trips_per_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five rides per month and user type.

    Small strata get the same sample size as large ones, which suits previews and spot checks.
    """
    return ridership.stratified_sample(
        read_rides(spark, data_dir, *TIMES, *ROUTE, "member_casual")
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ride duration percentiles per month and user type.

    Each percentile is an observed duration and, unlike the mean, is robust to a few multi-day outliers.
    """
    return durations.monthly_percentiles(
        read_rides(spark, data_dir, *TIMES, "member_casual")
    )


def distance_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate duration and speed by bike type and 1 km distance band.

    Rides with an invalid start or end point get a separate band, so distances to (0, 0) are not counted.
    """
    return durations.distance_bands(
        read_rides(spark, data_dir, "rideable_type", *TIMES, *POINTS)
    )


def monthly_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank start stations by departures in each month.

    Each row has the station's departures, share, rank and month-over-month rank gain.
    """
    return stations.monthly_ranking(
        read_rides(spark, data_dir, "started_at", "start_station_id")
    )


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of bikes and docks each station needs per day.

    These come from the minimum and maximum of its running balance, which daily net flow alone would hide.
    """
    return stations.rebalancing_need(read_rides(spark, data_dir, *TIMES, *ROUTE))


def station_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of two days or more with no departures from a station.

    At a busy station, such a gap indicates a closure or missing source data.
    """
    return stations.idle_gaps(
        read_rides(spark, data_dir, "started_at", "start_station_id")
    )


def station_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with unusually high or low station demand relative to the preceding four weeks.

    A day is flagged if it is more than three standard deviations from the mean of those weeks.
    """
    return stations.demand_anomalies(
        read_rides(spark, data_dir, "started_at", "start_station_id")
    )


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ride count and median duration for each observed origin-destination pair.

    Each route also includes the ride count in the reverse direction, to highlight imbalanced flows.
    """
    return routes.origin_destination_matrix(
        read_rides(spark, data_dir, *TIMES, *ROUTE, "member_casual")
    )


def top_destinations_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations for each start station.

    Round trips and dockless ends are excluded, and shares are relative to the remaining rides.
    """
    return routes.top_destinations(read_rides(spark, data_dir, *ROUTE))


def station_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's most frequent position and the spread of its reported coordinates.

    Many distant starts at a few points suggest a relocated dock; a few at many points suggest GPS errors.
    """
    return places.coordinate_drift(
        read_rides(spark, data_dir, "start_station_id", "start_lat", "start_lng")
    )


def snap_dockless_to_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each dockless end point to the nearest station within 500 metres.

    These rides can then be attributed to a station instead of ``Unknown``. The station is null if none is in range.
    """
    return places.snap_to_stations(
        stage(read_rides(spark, data_dir, *ROUTE, *POINTS), "rides")
    )


def trip_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starts and ends per heat map cell at three zoom levels.

    All valid points are included, docked or dockless, and each coarse cell is the sum of the finer cells it contains.
    """
    return places.density_grid(read_rides(spark, data_dir, *POINTS))


def ridership_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ridership by weather condition, for weekdays and weekends.

    Counts are normalised by the hours and grid cells observed, so rare and common conditions are comparable.
    """
    rides = read_rides(spark, data_dir, *START_COLUMNS, "member_casual")
    return weather.trips_by_condition(
        rides, weather_by_slot(read_observations(spark, data_dir))
    )


def daily_trips_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily ride counts with the temperature and precipitation at ride start.

    Rides without weather data are counted, but their default values are excluded from the mean.
    """
    return weather.daily_weather(
        read_rides(spark, data_dir, *START_COLUMNS),
        read_weather_lookup(spark, data_dir),
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail ride durations per start station.

    Uses a compact quantile sketch per station to avoid sorting its rides.
    """
    return sketches.duration_quantiles(
        read_rides(spark, data_dir, *TIMES, "start_station_id")
    )


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct rides and routes for any period.

    Daily distinct counts are not additive, but their sketches can be merged without rescanning the trips.
    """
    daily_sketches = sketches.build_daily_sketches(
        read_table(spark, data_dir, "trip_records")
    )
    published_tables = Warehouse.at(spark, output).publish(
        {sketches.DAILY_SKETCHES: daily_sketches}
    )
    return sketches.estimate_distinct_counts(published_tables[sketches.DAILY_SKETCHES])


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes (at least 0.1% of raw records) in a single pass.

    Memory use is independent of the number of routes, and no trip rows are shuffled.
    """
    return sketches.find_frequent_routes(read_table(spark, data_dir, "trip_records"))
