import math
import random

import pytest

from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.odd_rows import make_edge_case_records
from tests.support.rows import (
    at,
    make_dataframe,
    make_trip_record,
    make_weather_response,
)
from tripmart.quality.constraints import validate_schema
from tripmart.quality.keys import count_orphans
from tripmart.star.assemble import build_conformed_star
from tripmart.star.clean import clean, read_rides, unique_trips
from tripmart.star.dimensions import build_times
from tripmart.star.fact import build_fact
from tripmart.star.weather import (
    parse_responses,
    read_weather_lookup,
    select_valid_observations,
    with_latest_weather,
)


def collect_cleaned_values(spark, column, *overrides, **options):
    """Clean one default trip record per override and return the values of the given column."""
    trips = make_dataframe(
        spark,
        [
            make_trip_record(f"{i:02}", **override)
            for i, override in enumerate(overrides)
        ],
    )
    return [row[column] for row in clean(trips, **options).orderBy("ride_id").collect()]


def between(*coordinates):
    return dict(zip(("start_lat", "start_lng", "end_lat", "end_lng"), coordinates))


def test_only_exact_member_code_maps_to_subscriber(spark):
    codes = (
        {"member_casual": code}
        for code in ("member", "Member", "member ", "casual", None)
    )
    assert (
        collect_cleaned_values(spark, "user_type", *codes)
        == ["Subscriber"] + ["Customer"] * 4
    )


def test_duration_floors_timestamps_before_subtracting(spark):
    assert collect_cleaned_values(
        spark,
        "trip_duration_seconds",
        {
            "started_at": "2024-01-08 10:00:00.750",
            "ended_at": "2024-01-08 10:00:01.250",
        },
        {
            "started_at": "1969-12-31 23:59:59.750",
            "ended_at": "1970-01-01 00:00:00.250",
        },
        {"ended_at": "2024-01-08 09:59:00"},
        {"ended_at": None},
    ) == [1, 1, -60, None]


def test_distances_between_known_points(spark):
    cases = [
        between(40.7, -74.0, 40.7, -74.0),
        between(40.7, -74.0, None, math.nan),
        between(0.0, 0.0, 0.0, 180.0),
    ]
    assert collect_cleaned_values(spark, "trip_distance_km", *cases) == pytest.approx(
        [0, 8666.309, 20015.087], abs=0.001
    )
    assert collect_cleaned_values(
        spark, "trip_distance_km", *cases, missing_points="null"
    ) == [0, None, None]


def test_distance_is_finite_and_symmetric_for_any_points(spark):
    rng = random.Random(5)
    starts = [(rng.uniform(-90, 90), rng.uniform(-180, 0)) for _ in range(300)]
    pairs = [
        (lat, lng, end_lat, lng + 180)
        for lat, lng in starts
        for end_lat in (-lat, 180 - lat)
    ]
    pairs += [(415.0, 1.0, -700.0, 2.0), (math.inf, 1.0, 2.0, 3.0)]
    forward_km = collect_cleaned_values(
        spark, "trip_distance_km", *(between(*pair) for pair in pairs)
    )
    reverse_km = collect_cleaned_values(
        spark, "trip_distance_km", *(between(*pair[2:], *pair[:2]) for pair in pairs)
    )
    assert all(0 <= km <= 20015.09 for km in forward_km)
    assert forward_km == reverse_km


def test_deduplicates_before_filling_nulls(spark):
    named = make_trip_record("a", start_station_name="Alder")
    unnamed = make_trip_record("a", start_station_name=None, end_lat=None)
    records = make_dataframe(spark, [named, unnamed])
    assert sorted_rows(
        clean(unique_trips(records)).select("start_station_name", "end_lat")
    ) == [("Unknown", 0.0)]


def test_deduplication_is_independent_of_row_order_and_selected_columns(spark):
    records = make_edge_case_records(seed=7, rides=150)
    expected_df = unique_trips(make_dataframe(spark, records))
    reordered_df = make_dataframe(spark, records[::-1] + records[::3]).repartition(5)
    columns = ("ended_at", "start_station_id")
    assert_same_rows(
        unique_trips(reordered_df, *columns), expected_df.select("ride_id", *columns)
    )
    assert_same_rows(unique_trips(reordered_df), expected_df)


def test_null_ids_deduplicate_to_one_trip_excluded_from_fact(spark):
    trips = unique_trips(
        make_dataframe(
            spark,
            [
                make_trip_record(None),
                make_trip_record(None, end_lat=1.0),
                make_trip_record("far", ended_at="2099-12-31"),
            ],
        )
    )
    assert trips.count() == 2
    assert sorted_rows(
        build_fact(trips).select("trip_id", "trip_duration_seconds")
    ) == [("far", None)]


def test_day_of_week_starts_on_monday(spark):
    days = {
        "2024-01-06": (6, True),
        "2024-01-07": (7, True),
        "2024-01-08": (1, False),
        None: (None, False),
    }
    times = build_times(
        make_dataframe(spark, [make_trip_record("a", started_at=day) for day in days])
    )
    assert_same_rows(
        times["time_id", "day_of_week", "is_weekend"],
        [(at(day), *expected) for day, expected in days.items()],
    )


def test_response_outcomes_and_defaults(spark):
    responses = [
        make_weather_response(1, kelvin=283.15, rain=2, condition="Rain"),
        make_weather_response(2, payload='{"main": {"temp": 274.15}, "weather": []}'),
        make_weather_response(3, rain=2, http_status=503),
        make_weather_response(4, kelvin="283", rain=2),
        make_weather_response(5, payload='{"main": {"temp": 274.15}'),
    ]
    parsed = parse_responses(
        make_dataframe(spark, responses, "weather_responses")
    ).drop("observed_at", "latitude", "longitude")
    invalid_rows = [
        (*outcome, 0.0, 0.0, "Unknown")
        for outcome in [(3, "failed"), (4, "malformed"), (5, "malformed")]
    ]
    assert_same_rows(
        parsed,
        [(1, "ok", 10.0, 2.0, "Rain"), (2, "ok", 1.0, 0.0, "Unknown"), *invalid_rows],
    )


def test_latest_weather_lookback_bounds_are_inclusive(spark):
    expected = {
        "06:59:59.999999": None,
        "07:00:00": 1,
        "10:00:00": 1,
        "10:00:00.000001": None,
    }
    rides = make_dataframe(
        spark,
        [make_trip_record(time, started_at=f"2024-01-08 {time}") for time in expected],
    )
    responses = make_dataframe(
        spark,
        [
            make_weather_response(response_id, "2024-01-08 07:00:00")
            for response_id in (2, 1)
        ],
        "weather_responses",
    )
    matched = with_latest_weather(rides, select_valid_observations(responses))
    assert dict(matched["trip_id", "response_id"].collect()) == expected


def test_conformed_star_satisfies_schema_and_key_constraints(spark, odd_dir):
    star = build_conformed_star(
        read_rides(spark, odd_dir), read_weather_lookup(spark, odd_dir)
    )
    for table, df in star.items():
        validate_schema(table, df)
        assert df.select(*table.key).dropna().distinct().count() == df.count()
    assert [
        (row.checked_rows > 0, row.orphan_rows) for row in count_orphans(star).collect()
    ] == [(True, 0)] * 7


def test_payload_parsing_accepts_duplicate_keys_and_rejects_trailing_data(spark):
    valid_payload = '{"main":{"temp":280},"id":1,"id":2}'
    # The non-empty suffixes deliberately corrupt the payload.
    payloads = [
        valid_payload + suffix
        for suffix in ("", ',"end of the stored payload"', ',"0"]', "]", " x")
    ]
    responses = [
        make_weather_response(response_id, payload=payload)
        for response_id, payload in enumerate(payloads)
    ]
    parsed = parse_responses(
        make_dataframe(spark.newSession(), responses, "weather_responses")
    ).orderBy("response_id")
    assert [row.outcome for row in parsed.collect()] == ["ok", *["malformed"] * 4]
