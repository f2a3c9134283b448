"""Compare each query that can be expressed in SQL against its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.plans import FORCE_LARGE_TABLE_CONF
from tripmart.network import queries as network
from tripmart.network import sql as network_sql
from tripmart.plans import queries as plans
from tripmart.plans import sql as plans_sql
from tripmart.quality import queries as quality
from tripmart.quality import sql as quality_sql
from tripmart.reports import queries as reports
from tripmart.reports import sql as reports_sql
from tripmart.sources import queries as sources
from tripmart.sources import sql as sources_sql
from tripmart.star import queries as star
from tripmart.star import sql as star_sql
from tripmart.streaming import queries as streaming
from tripmart.streaming import sql as streaming_sql

EXPECTED = {
    sources.read_trip_csv: sources_sql.TYPED_CSV_LINES,
    star.clean_trips: star_sql.CLEANED_TRIPS,
    star.trips_fact: star_sql.FACT_ROWS,
    star.stations_dim: star_sql.STATION_DESCRIPTIONS,
    star.stations_dim_conformed: star_sql.CONFORMED_STATIONS,
    star.time_dim: star_sql.START_TIMES,
    star.time_dim_conformed: star_sql.CONFORMED_TIMES,
    star.users_dim: star_sql.PLACEHOLDER_USERS,
    star.bikes_dim: star_sql.PLACEHOLDER_BIKES,
    star.weather_dim: star_sql.WEATHER_PER_START_TIME,
    star.time_with_weather: star_sql.TIMES_WITH_WEATHER,
    star.trips_star_wide: star_sql.FLATTENED_STAR,
    star.station_name_history: star_sql.NAME_VERSIONS,
    star.trips_with_station_name_of_day: star_sql.EFFECTIVE_STATION_NAMES,
    star.parse_weather_responses: star_sql.PARSED_RESPONSES,
    star.weather_lookup_backlog: star_sql.PENDING_WEATHER_LOOKUPS,
    star.trips_with_latest_weather: star_sql.LATEST_WEATHER_PER_RIDE,
    plans.transform_csv_to_star: plans_sql.FACT_FROM_CSV,
    plans.load_star_to_warehouse: plans_sql.LOAD_COUNTS,
    plans.conform_trips_to_warehouse: plans_sql.CONSTRAINT_VIOLATIONS,
    plans.incremental_monthly_load: plans_sql.FACT_AFTER_MONTHLY_RUNS,
    plans.resume_from_bookmarks: plans_sql.PENDING_RIDES,
    plans.upsert_stations_dim: plans_sql.MERGED_STATIONS,
    plans.upsert_trip_corrections: plans_sql.CORRECTED_FACT,
    plans.backfill_fact_month: plans_sql.BACKFILLED_FACT,
    plans.fact_time_layout: plans_sql.STORED_MONTHS,
    plans.maintain_one_warehouse: plans_sql.FACT_HEALTH_PER_STEP,
    quality.csv_row_quarantine: quality_sql.REJECTED_LINES,
    quality.csv_header_check: quality_sql.HEADER_STATUS,
    quality.read_trip_csv_by_header: quality_sql.LINES_PARSED_BY_HEADER,
    quality.duplicate_ride_report: quality_sql.DUPLICATE_RIDES,
    quality.null_profile: quality_sql.MISSING_VALUES,
    quality.stage_row_counts: quality_sql.ROWS_PER_STAGE,
    quality.primary_key_violations: quality_sql.PRIMARY_KEY_VIOLATIONS,
    quality.foreign_key_orphans: quality_sql.ORPHAN_COUNTS,
    quality.station_key_violations: quality_sql.DUPLICATE_STATION_KEYS,
    quality.implausible_trips: quality_sql.IMPLAUSIBILITY_FLAGS,
    quality.repaired_trip_points: quality_sql.IMPUTED_COORDINATES,
    quality.lookalike_rides: quality_sql.NEAR_DUPLICATE_PAIRS,
    quality.file_reconciliation: quality_sql.FILE_RECONCILIATION,
    quality.file_drift_report: quality_sql.DRIFT_BY_FILE,
    quality.late_arrival_report: quality_sql.COMPLETENESS_BY_DELIVERY,
    reports.top_start_stations: reports_sql.BUSIEST_START_STATIONS,
    reports.avg_minutes_by_user_type: reports_sql.MINUTES_BY_USER_TYPE,
    reports.trips_over_time: reports_sql.TRIPS_PER_PERIOD,
    reports.weekly_hour_profile: reports_sql.WEEKLY_PROFILE,
    reports.daily_ridership_trend: reports_sql.DAILY_TREND,
    reports.ridership_cube: reports_sql.CUBE_WITH_SUBTOTALS,
    reports.hourly_fleet_usage: reports_sql.FLEET_USAGE,
    reports.sample_trips_per_stratum: reports_sql.STRATIFIED_SAMPLE,
    reports.duration_percentiles: reports_sql.MONTHLY_PERCENTILES,
    reports.distance_speed_bands: reports_sql.DISTANCE_BANDS,
    reports.monthly_station_ranking: reports_sql.MONTHLY_RANKING,
    reports.station_rebalancing_need: reports_sql.REBALANCING_NEED,
    reports.station_idle_gaps: reports_sql.IDLE_GAPS,
    reports.station_demand_anomalies: reports_sql.DEMAND_ANOMALIES,
    reports.route_matrix: reports_sql.ORIGIN_DESTINATION_MATRIX,
    reports.top_destinations_per_station: reports_sql.TOP_DESTINATIONS,
    reports.station_coordinate_drift: reports_sql.COORDINATE_DRIFT,
    reports.snap_dockless_to_station: reports_sql.NEAREST_STATIONS,
    reports.trip_density_grid: reports_sql.DENSITY_GRID,
    reports.ridership_by_weather: reports_sql.TRIPS_BY_CONDITION,
    reports.daily_trips_and_weather: reports_sql.DAILY_WEATHER,
    network.station_network_components: network_sql.SERVICE_AREAS,
    network.station_communities: network_sql.ZONES,
    network.station_alias_groups: network_sql.ALIAS_GROUPS,
    network.dockless_hotspots: network_sql.HOTSPOTS,
    streaming.stream_csv_to_fact: streaming_sql.FIRST_LANDED_FACT,
    streaming.stream_dedup_rides: streaming_sql.FIRST_ARRIVALS,
    streaming.stream_user_type_report: streaming_sql.DAILY_MINUTES_BY_USER_TYPE,
    streaming.stream_weather_enrichment: streaming_sql.WEATHER_PER_RIDE,
    streaming.stream_hourly_departures: streaming_sql.HOURLY_DEPARTURES,
    streaming.stream_station_state: streaming_sql.STATION_STATUS,
    streaming.stream_departure_bursts: streaming_sql.DEPARTURE_BURSTS,
}

SIZE_DEPENDENT_JOIN_QUERIES = [
    star.weather_dim,
    star.trips_star_wide,
    star.trips_with_latest_weather,
    star.trips_with_station_name_of_day,
    plans.load_star_to_warehouse,
    plans.incremental_monthly_load,
    plans.resume_from_bookmarks,
    plans.upsert_trip_corrections,
    quality.read_trip_csv_by_header,
    quality.duplicate_ride_report,
    quality.repaired_trip_points,
    quality.lookalike_rides,
    reports.station_coordinate_drift,
    reports.snap_dockless_to_station,
    reports.daily_trips_and_weather,
    network.station_alias_groups,
    network.station_communities,
    streaming.stream_weather_enrichment,
]

# Scenario name -> (input directory fixture, session config, queries).
SCENARIOS = {
    "sample_tables": ("sample_dir", {}, EXPECTED),
    "odd_rows_with_daylight_saving": (
        "odd_dir",
        {"spark.sql.session.timeZone": "America/New_York"},
        EXPECTED,
    ),
    "empty_tables": ("empty_dir", {}, EXPECTED),
    "no_broadcasts_and_hot_keys_split": (
        "odd_dir",
        FORCE_LARGE_TABLE_CONF,
        SIZE_DEPENDENT_JOIN_QUERIES,
    ),
}
CASES = [
    (query, scenario)
    for query in EXPECTED
    for scenario, (*_, queries) in SCENARIOS.items()
    if query in queries
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, each in its own session, since serial runs leave most cores idle."""
    data_dirs = {"sample_dir": sample_dir, "odd_dir": odd_dir, "empty_dir": empty_dir}

    def run_comparison(query, scenario):
        dir_fixture, conf, _ = SCENARIOS[scenario]
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return assert_matches_sql(
            query(session, data_dirs[dir_fixture]),
            EXPECTED[query],
            data_dirs[dir_fixture],
        )

    # Warm up first: PySpark initializes its streaming callbacks on first use, which is not thread-safe.
    streaming.stream_hourly_departures(spark, empty_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["scenario"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, scenario", CASES)
def test_query_matches_reference_sql(comparisons, query, scenario):
    row_count = comparisons[query, scenario].result()
    if SCENARIOS[scenario][0] == "odd_dir":
        assert row_count > 0
