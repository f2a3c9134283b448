import pytest

from tests.support.compare import sorted_rows
from tests.support.plans import FORCE_LARGE_TABLE_CONF
from tests.support.rows import make_dataframe, make_trip_record, make_weather_response
from tests.support.traffic import (
    NUM_RIDES,
    generate_records,
    measure_rows_read,
    write_clustered_by_file,
)
from tripmart.plans import incremental
from tripmart.plans.incremental import run_monthly_schedule
from tripmart.schema import BIKES_DIM, TRIPS_FACT, USERS_DIM
from tripmart.star.dimensions import build_users

COPIES = 5_000


def test_each_monthly_run_reads_only_its_own_files(spark, warehouse, tmp_path):
    def load_months(*months):
        rows = [
            make_trip_record(month, source_file=f"{month}.csv", landed_at=f"{month}-01")
            for month in months
        ]
        records_df = write_clustered_by_file(spark, tmp_path / "records", rows, COPIES)
        runs, rows_read = measure_rows_read(
            spark, lambda: run_monthly_schedule(warehouse, records_df, responses_df)
        )
        return len(runs), rows_read // COPIES

    responses_df = make_dataframe(
        spark, [make_weather_response(1)], "weather_responses"
    )
    # Every file is scanned once for listing. A pending file is also scanned to plan its run, count its IDs and load it.
    assert load_months("2024-02", "2024-03") == (2, 2 + 2 * 3)
    assert load_months("2024-04") == (1, 3 + 1 * 3)
    assert warehouse.read(TRIPS_FACT).count() == 3


def test_redelivered_file_is_split_across_runs_by_arrival_time(
    spark, warehouse, tmp_path
):
    # Synthetic edge cases: records with a missing ride ID, source file or arrival time.
    rows = [
        make_trip_record("first", source_file="a.csv", landed_at="2024-02-01"),
        make_trip_record(
            "first", source_file="a.csv", landed_at="2024-03-01", end_station_id="A"
        ),
        make_trip_record("second", source_file="a.csv", landed_at="2024-03-01"),
        make_trip_record("blank name", source_file="", landed_at="2024-03-01"),
        make_trip_record(None, source_file="a.csv", landed_at="2024-03-01"),
        make_trip_record("no file", source_file=None, landed_at="2024-03-01"),
        make_trip_record("no arrival", source_file="b.csv", landed_at=None),
    ]
    records_df = write_clustered_by_file(spark, tmp_path / "records", rows, copies=2)
    run_monthly_schedule(
        warehouse, records_df, make_dataframe(spark, [], "weather_responses")
    )
    fact_df = warehouse.read(TRIPS_FACT, lineage=["loaded_at"]).selectExpr(
        "trip_id", "end_station_id", "month(loaded_at)"
    )
    assert sorted_rows(fact_df) == [
        ("blank name", "B", 3),
        ("first", "B", 2),
        ("second", "B", 3),
    ]


def test_later_run_does_not_rescan_previously_loaded_users_and_bikes(
    spark, warehouse, monkeypatch
):
    append_rides = incremental._append_rides
    rows_read_per_run = []

    def append_rides_spy(*args):
        rows_read_per_run.append(
            measure_rows_read(spark, lambda: append_rides(*args))[1]
        )

    monkeypatch.setattr(incremental, "_append_rides", append_rides_spy)
    late_ride = make_trip_record(
        "late",
        started_at="2024-02-01",
        ended_at="2024-02-02",
        source_file="b.csv",
        landed_at="2024-03-01",
    )
    records_df = generate_records(spark).union(make_dataframe(spark, [late_ride]))
    run_monthly_schedule(
        warehouse, records_df, make_dataframe(spark, [], "weather_responses")
    )
    assert NUM_RIDES <= rows_read_per_run[1] < 1.1 * NUM_RIDES
    assert [
        warehouse.read(table).count() for table in (TRIPS_FACT, USERS_DIM, BIKES_DIM)
    ] == [NUM_RIDES + 1] * 3


@pytest.mark.parametrize("limits", [{}, FORCE_LARGE_TABLE_CONF], ids=["small", "huge"])
def test_consecutive_runs_do_not_duplicate_users_or_bikes(
    spark, warehouse, settings, limits
):
    # Synthetic edge cases: a user loaded before its ride, a redelivered ride, and a record with a null ID.
    warehouse.publish(
        {USERS_DIM: build_users(make_dataframe(spark, [make_trip_record("known")]))}
    )
    second_batch = [
        make_trip_record(ride_id, landed_at="2024-03-01")
        for ride_id in ("resent", "known", "new", "new", None)
    ]
    settings(limits)
    run_monthly_schedule(
        warehouse,
        make_dataframe(spark, [make_trip_record("resent"), *second_batch]),
        make_dataframe(spark, [], "weather_responses"),
    )
    for table in (TRIPS_FACT, USERS_DIM, BIKES_DIM):
        assert sorted_rows(warehouse.read(table).select(*table.key)) == [
            ("known",),
            ("new",),
            ("resent",),
        ]
