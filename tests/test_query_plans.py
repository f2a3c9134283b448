"""Tests for physical plan properties that matter at scale but are not visible in results on small tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.plans import get_executed_plan
from tripmart.functions.clock import in_months
from tripmart.operators.joins import BROADCAST_BYTES_SETTING
from tripmart.quality import queries as quality
from tripmart.reports import queries as reports
from tripmart.sources.tables import read_table
from tripmart.star import queries as star

EXPECTED_SHUFFLES = {
    star.parse_weather_responses: 0,
    star.clean_trips: 1,
    star.trips_fact: 1,
    star.users_dim: 1,
    star.stations_dim: 2,
    star.time_dim: 2,
    quality.null_profile: 1,
    quality.implausible_trips: 1,
    reports.top_start_stations: 2,
    reports.avg_minutes_by_user_type: 2,
    reports.route_matrix: 3,
}


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        EXPECTED_SHUFFLES[query],
    )
    assert not re.search("Python|Arrow", plan)


def test_rides_are_partially_deduplicated_before_shuffle(spark, odd_dir):
    _, before_shuffle = get_executed_plan(star.trips_fact(spark, odd_dir)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert "PushedFilters: [IsNotNull(ride_id)]" in before_shuffle


def test_scan_prunes_unused_columns(spark, odd_dir):
    def get_scanned_columns(query):
        (schema,) = re.findall(
            "ReadSchema: struct<(.*)>", get_executed_plan(query(spark, odd_dir))
        )
        return re.findall(r"(\w+):", schema)

    assert get_scanned_columns(star.users_dim) == ["ride_id"]
    assert get_scanned_columns(star.time_dim) == [
        "ride_id",
        "rideable_type",
        "started_at",
    ]


def test_top_start_stations_avoids_global_sort(spark, odd_dir):
    assert "TakeOrderedAndProject(limit=10" in get_executed_plan(
        reports.top_start_stations(spark, odd_dir)
    )


def test_wide_table_shuffles_fact_users_and_bikes_once_each(
    spark, sample_dir, settings
):
    # The broadcast threshold is far below the size of the time dimension.
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_BYTES_SETTING: "200000",
        }
    )
    plan = get_executed_plan(star.trips_star_wide(spark, sample_dir))
    assert re.findall(r"Exchange.* hashpartitioning\((\w+)", plan) == ["trip_id"] * 3


def test_month_filter_is_pushed_down_to_scan(spark, odd_dir):
    filtered_df = read_table(spark, odd_dir, "trip_records").filter(
        in_months("started_at", ["2024-01", "Unknown"])
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)]", get_executed_plan(filtered_df)
    )
    assert (
        "LessThan(started_at,2024-02-01" in pushed_filters
        and "IsNull(started_at)" in pushed_filters
    )


def test_outcome_filter_does_not_reparse_payloads(spark, odd_dir):
    valid_df = star.parse_weather_responses(spark, odd_dir).filter(
        F.col("outcome") == "ok"
    )
    assert get_executed_plan(valid_df).count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        star.trips_with_latest_weather,
        quality.lookalike_rides,
        reports.snap_dockless_to_station,
    ],
)
def test_temporal_and_spatial_joins_are_equi_joins(spark, odd_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(query(spark, odd_dir))
    )
