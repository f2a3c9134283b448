from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.compare import sorted_rows
from tests.support.plans import FORCE_LARGE_TABLE_CONF
from tests.support.rows import make_dataframe, make_trip_record
from tests.support.traffic import NUM_RIDES, generate_records, measure_rows_read
from tripmart.functions.source_files import collect_file_names, in_files
from tripmart.plans.incremental import run_once
from tripmart.plans.maintenance import rebuild_fact
from tripmart.plans.upkeep import compute_fact_health
from tripmart.schema import BIKES_DIM, STATIONS_DIM, TIME_DIM, TRIPS_FACT, USERS_DIM
from tripmart.star.dimensions import build_users
from tripmart.star.fact import build_fact


def test_health_report_scans_fact_at_most_three_times_and_each_dimension_once(
    spark, warehouse
):
    rebuild_fact(warehouse, generate_records(spark))
    health, rows_read = measure_rows_read(
        spark, lambda: sorted_rows(compute_fact_health(warehouse.snapshot()))
    )
    dimension_row_count = sum(
        warehouse.read(table).count()
        for table in (USERS_DIM, BIKES_DIM, STATIONS_DIM, TIME_DIM)
    )
    assert health == [("2024-01", NUM_RIDES, 600 * NUM_RIDES, 0)]
    assert NUM_RIDES < rows_read <= 3 * NUM_RIDES + dimension_row_count


@pytest.mark.parametrize("limits", [{}, FORCE_LARGE_TABLE_CONF], ids=["small", "huge"])
def test_counts_each_orphan_once_and_ignores_null_or_duplicate_keys(
    spark, warehouse, settings, limits
):
    # Synthetic data: keys that are missing, null, duplicated, or present only in the wrong dimension.
    fact = spark.sql("""
        SELECT trip_id, user_id, bike_id, start_station_id, to_timestamp_ntz(day) start_time_id, trip_duration_seconds
        FROM VALUES
            ('whole', 'u', 'b', 'A', '2024-01-01', 1),
            ('no user', 'b', 'b', 'A', '2024-01-01', 2),
            ('no bike', 'u', 'u', 'A', '2024-01-01', -4),
            ('no station', 'u', 'b', 'Z', '2024-01-01', NULL),
            ('no time', 'u', 'b', NULL, '2024-02-01', 8),
            ('nothing', 'x', 'x', 'Z', '2024-02-01', 16),
            ('nulls', NULL, NULL, NULL, NULL, NULL)
            AS rides (trip_id, user_id, bike_id, start_station_id, day, trip_duration_seconds)
        """)
    keys = {
        USERS_DIM: "'u'",
        BIKES_DIM: "'b'",
        STATIONS_DIM: "'A'",
        TIME_DIM: "TIMESTAMP_NTZ '2024-01-01'",
    }
    dimensions = {
        table: spark.sql(f"VALUES ({key}), ({key}), (NULL)").toDF(*table.key)
        for table, key in keys.items()
    }
    warehouse.publish({TRIPS_FACT: fact, **dimensions})
    settings(limits)
    expected = [("2024-01", 4, -1, 3), ("2024-02", 2, 24, 2), ("Unknown", 1, 0, 0)]
    assert sorted_rows(compute_fact_health(warehouse.snapshot())) == expected


def test_orphan_check_scans_only_rides_written_since_valid_baseline(spark, warehouse):
    rebuild_fact(warehouse, generate_records(spark))
    # Synthetic data: a duplicated ride and a ride with a null ID.
    times = {"started_at": "2024-02-01 10:00", "ended_at": "2024-02-01 10:01"}
    february_df = make_dataframe(
        spark, [make_trip_record(ride_id, **times) for ride_id in ("new", "new", None)]
    )
    for should_rebuild in (True, True, False):
        baseline = warehouse.snapshot()
        if should_rebuild:
            rebuild_fact(warehouse, february_df, "2024-02")
        health, rows_read = measure_rows_read(
            spark,
            lambda baseline=baseline: sorted_rows(
                compute_fact_health(warehouse.snapshot(), baseline)
            ),
        )
        assert health == [
            ("2024-01", NUM_RIDES, 600 * NUM_RIDES, 0),
            ("2024-02", 1, 60, 0),
        ]
        assert NUM_RIDES < rows_read < 1.01 * NUM_RIDES


def test_detects_orphans_introduced_after_valid_baseline(spark, warehouse):
    rebuild_fact(
        warehouse,
        make_dataframe(
            spark,
            [make_trip_record("old"), make_trip_record("undated", started_at=None)],
        ),
    )
    baseline = warehouse.snapshot()
    # Synthetic data: a duplicate ride, one with no matching user or bike, and one with no matching start time.
    new_records = [
        make_trip_record("old"),
        make_trip_record("stranger"),
        make_trip_record("old", started_at="2024-02-01", ended_at=None),
    ]
    with warehouse.transaction() as txn:
        txn.append(TRIPS_FACT, build_fact(make_dataframe(spark, new_records)))
    expected = [("2024-01", 3, 1800, 1), ("2024-02", 1, 0, 1), ("Unknown", 1, 0, 0)]
    assert sorted_rows(compute_fact_health(warehouse.snapshot(), baseline)) == expected

    warehouse.publish(
        {BIKES_DIM: warehouse.read(BIKES_DIM).replace("undated", "stranger", "bike_id")}
    )
    with warehouse.transaction() as txn:
        txn.append(
            USERS_DIM,
            build_users(make_dataframe(spark, [make_trip_record("stranger")])),
        )
    expected = [("2024-01", 3, 1800, 0), ("2024-02", 1, 0, 1), ("Unknown", 1, 0, 1)]
    assert sorted_rows(compute_fact_health(warehouse.snapshot(), baseline)) == expected


def test_run_once_reads_processed_files_only_to_list_them(spark, warehouse, tmp_path):
    records_dir = str(tmp_path / "records")
    generate_records(spark).write.parquet(records_dir)
    late_records = [
        make_trip_record(ride_id, source_file="late.csv", landed_at="2024-03-01")
        for ride_id in ("new", "new", None)
    ]
    make_dataframe(spark, late_records).write.parquet(records_dir, mode="append")
    records = spark.read.parquet(records_dir)
    run_once(warehouse, records, None, datetime(2023, 1, 1, 12))
    assert warehouse.read(TRIPS_FACT).count() == 0

    run_once(warehouse, records, None, datetime(2024, 2, 15, 12))
    _, rows_read = measure_rows_read(
        spark, lambda: run_once(warehouse, records, None, datetime(2024, 3, 1, 12))
    )
    assert warehouse.read(TRIPS_FACT).count() == NUM_RIDES + 1
    stored_row_count = sum(
        warehouse.read(table).count()
        for table in (TRIPS_FACT, USERS_DIM, BIKES_DIM, TIME_DIM)
    )
    assert NUM_RIDES < rows_read - stored_row_count < 1.1 * NUM_RIDES


# The invalid UTF-8 bytes are synthetic test data.
@pytest.mark.parametrize(
    "name",
    ["if(id = 0, NULL, 'a.csv')", "if(id = 0, string(X'FF'), 'a.csv')", "string(id)"],
)
def test_file_filter_keeps_all_records_when_file_names_cannot_be_collected(spark, name):
    records = spark.range(NUM_RIDES).select(F.expr(name).alias("source_file"))
    file_names = records.agg(collect_file_names()).first()[0]
    assert (
        file_names is None and records.filter(in_files(file_names)).count() == NUM_RIDES
    )
