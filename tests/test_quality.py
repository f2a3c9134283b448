import math

import pytest

from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.rows import (
    csv_line,
    make_dataframe,
    make_landed_lines,
    make_trip_record,
)
from tripmart.quality.deliveries import reconcile_files
from tripmart.quality.drift import drift_by_file
from tripmart.quality.records import (
    flag_implausible,
    find_near_duplicate_pairs,
    find_duplicate_rides,
)
from tripmart.quality.repairs import (
    parse_by_header,
    impute_coordinates,
    get_modal_positions,
)
from tripmart.schema import TRIP_FIELDS
from tripmart.sources.csv_files import HEADER


def test_reordered_renamed_and_missing_headers_parse_to_same_ride(spark):
    ride = make_trip_record("a")
    reversed_fields = list(reversed(TRIP_FIELDS))
    lines = [
        *make_landed_lines(
            "reordered",
            [
                ",".join(reversed_fields),
                ",".join(str(ride[name]) for name in reversed_fields),
            ],
        ),
        *make_landed_lines(
            "renamed", [HEADER.replace("member_casual", "rider"), csv_line(ride)]
        ),
        *make_landed_lines("headless", [csv_line(ride)]),
    ]
    expected = [
        (name, *map(ride.get, TRIP_FIELDS))
        for name in ("reordered", "renamed", "headless")
    ]
    assert_same_rows(
        parse_by_header(make_dataframe(spark, lines, "trip_csv_lines")), expected
    )


def test_missing_column_is_null_when_another_column_occupies_its_position(spark):
    lines_df = make_dataframe(
        spark,
        make_landed_lines("short", ["ride_id,member_casual", "a,member"]),
        "trip_csv_lines",
    )
    assert sorted_rows(parse_by_header(lines_df)["rideable_type", "member_casual"]) == [
        (None, "member")
    ]


def test_imputes_missing_coordinates_when_station_is_known(spark):
    records = [
        make_trip_record("sound"),
        make_trip_record("no fix", start_lat=0.0, start_lng=0.0),
        make_trip_record("dockless", end_station_id=None, end_lat=math.nan),
    ]
    rides_df = make_dataframe(spark, records)
    assert sorted_rows(impute_coordinates(rides_df, get_modal_positions(rides_df))) == [
        ("dockless", 40.71, -74.01, None, None, "reported", "missing", None),
        (
            "no fix",
            40.71,
            -74.01,
            40.72,
            -74.02,
            "station",
            "reported",
            pytest.approx(1.395, abs=0.001),
        ),
    ]


def test_rider_code_spelling_change_causes_drift_only_in_that_feature(spark):
    records = [
        make_trip_record("a"),
        make_trip_record("b"),
        make_trip_record("c", source_file="new.csv"),
    ]
    records += [
        make_trip_record("d", source_file="new.csv", member_casual="MEMBER")
    ] * 3
    drifted_df = drift_by_file(make_dataframe(spark, records)).filter(
        "source_file = 'new.csv' AND drift > 0"
    )
    assert sorted_rows(drifted_df) == [("new.csv", "rider_code", 4, 0.75, "MEMBER")]
    assert {
        row.drift for row in drift_by_file(make_dataframe(spark, records[:2])).collect()
    } == {None}


def test_reconciliation_assigns_each_row_exactly_one_outcome(spark):
    records = [
        make_trip_record("a"),
        make_trip_record(None),
        make_trip_record("x" * 256),
        make_trip_record("a", source_file="resent.csv"),
    ]
    assert sorted_rows(reconcile_files(make_dataframe(spark, records))) == [
        ("january.csv", 3, 1, 0, 1, 1),
        ("resent.csv", 1, 0, 1, 0, 0),
    ]


def test_version_count_treats_nans_as_equal_and_distinct_from_null(spark):
    records = [make_trip_record("same", end_lat=math.nan)] * 2 + [
        make_trip_record("other", end_lat=value) for value in (None, math.nan)
    ]
    assert dict(
        find_duplicate_rides(make_dataframe(spark, records))[
            "ride_id", "versions"
        ].collect()
    ) == {"same": 1, "other": 2}


def test_duration_flags_change_exactly_at_thresholds(spark):
    flag_by_end_time = {
        "2024-01-08 09:59:59": "negative_duration",
        "2024-01-08 10:00:00": "false_start",
        "2024-01-08 10:00:59.999": "false_start",
        "2024-01-08 10:01:00": None,
        "2024-01-09 10:00:00": None,
        "2024-01-09 10:00:01": "over_one_day",
    }
    round_trips_df = make_dataframe(
        spark,
        [
            make_trip_record(end, ended_at=end, end_lat=40.71, end_lng=-74.01)
            for end in flag_by_end_time
        ],
    )
    assert sorted_rows(flag_implausible(round_trips_df)["trip_id", "flag"]) == [
        case for case in flag_by_end_time.items() if case[1]
    ]


def test_near_duplicate_matching_is_not_transitive(spark):
    start_times = {"a": "09:59:57", "b": "10:00:02", "c": "10:00:02.000001"}
    rides_df = make_dataframe(
        spark,
        [
            make_trip_record(ride_id, started_at=f"2024-01-08 {time}")
            for ride_id, time in start_times.items()
        ],
    )
    assert sorted_rows(find_near_duplicate_pairs(rides_df)) == [
        ("a", "b", 5_000_000, 0),
        ("b", "c", 1, 0),
    ]


def test_imputes_coordinates_for_destination_only_station(spark):
    rides_df = make_dataframe(
        spark, [make_trip_record("placed"), make_trip_record("unplaced", end_lat=None)]
    )
    (imputed_row,) = impute_coordinates(
        rides_df, get_modal_positions(rides_df)
    ).collect()
    assert (imputed_row.end_source, imputed_row.end_lat, imputed_row.end_lng) == (
        "station",
        40.72,
        -74.02,
    )
