"""Tests that check reports on small inputs against hand-calculated results."""

from datetime import timedelta

from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_trip_record, write_tables
from tripmart.reports import queries


def make_ride(route, start, end, **overrides):
    times = {"started_at": f"2024-01-08 {start}", "ended_at": f"2024-01-08 {end}"}
    return make_trip_record(
        f"{route} {start}",
        start_station_id=route[0],
        end_station_id=route[1],
        **times,
        **overrides,
    )


def test_fleet_usage_splits_rides_by_hour_and_treats_adjacent_rides_as_non_overlapping(
    spark, tmp_path
):
    rides = [
        make_ride("AB", "10:30", "11:30"),
        make_ride("AB", "10:40", "10:50"),
        make_ride("AB", "11:30", "12:00"),
    ]
    usage_df = queries.hourly_fleet_usage(
        spark, write_tables(tmp_path, trip_records=rides)
    )
    assert_same_rows(
        usage_df,
        [
            (at("2024-01-08 10:00"), 2, 1800 + 600, 2),
            (at("2024-01-08 11:00"), 2, 3600, 1),
        ],
    )


def test_rebalancing_uses_running_balance_and_nets_simultaneous_events(spark, tmp_path):
    rides = [
        make_ride("AB", "08:00", "08:10"),
        make_ride("AB", "08:05", "08:20"),
        make_ride("BA", "08:20", "08:30"),
    ]
    rebalancing_df = queries.station_rebalancing_need(
        spark, write_tables(tmp_path, trip_records=rides)
    )
    day = at("2024-01-08")
    assert_same_rows(
        rebalancing_df,
        [("A", day.date(), 2, 1, -1, 2, 0), ("B", day.date(), 1, 2, 1, 0, 1)],
    )


def test_route_matrix_reports_lower_median_and_reverse_flow(spark, tmp_path):
    outbound_rides = [
        make_ride("AB", "08:00", "08:05"),
        make_ride("AB", "09:00", "09:20", member_casual="casual"),
    ]
    rides = [
        *outbound_rides,
        make_ride("BA", "10:00", "09:00"),
        make_ride("AA", "11:00", "11:01"),
    ]
    matrix_df = queries.route_matrix(spark, write_tables(tmp_path, trip_records=rides))
    assert_same_rows(
        matrix_df,
        [("A", "B", 2, 1, 1, 300), ("B", "A", 1, 1, 2, None), ("A", "A", 1, 1, 1, 60)],
    )


def test_daily_demand_is_anomalous_only_beyond_three_standard_deviations(
    spark, tmp_path
):
    # Two rides on every other day give a mean of 1 and a standard deviation of 1.
    rides = [
        make_trip_record(
            f"{station} {day} {index}",
            start_station_id=station,
            started_at=at("2024-01-01") + timedelta(day),
        )
        for station, last_day_count in {"at the limit": 4, "beyond it": 5}.items()
        for day, count in enumerate([0, 2] * 14 + [last_day_count])
        for index in range(count)
    ]
    anomalies_df = queries.station_demand_anomalies(
        spark, write_tables(tmp_path, trip_records=rides)
    )
    assert_same_rows(
        anomalies_df, [("beyond it", at("2024-01-29").date(), 5, 1.0, 1.0, 4.0)]
    )
