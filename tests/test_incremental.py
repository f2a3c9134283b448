import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows, sorted_rows
from tests.support.rows import (
    at,
    make_dataframe,
    make_trip_record,
    make_weather_response,
)
from tripmart.functions.clock import in_month
from tripmart.plans import incremental, maintenance, queries, sql
from tripmart.plans.load import load_star
from tripmart.plans.transform import transform
from tripmart.quality.keys import count_orphans
from tripmart.schema import (
    FOREIGN_KEYS,
    STAR_TABLES,
    STATIONS_DIM,
    TRIPS_FACT,
    WEATHER_DIM,
)
from tripmart.sources.tables import read_table

FEBRUARY_RUN = at("2024-02-01 12:00")
MARCH_RUN = at("2024-03-01 12:00")
FIRST_FILE = [make_trip_record("a"), make_trip_record("b")]
LATE_ARRIVAL = {"source_file": "late.csv", "landed_at": "2024-02-01 12:01"}
SECOND_FILE = [
    make_trip_record(
        ride_id, end_station_id="C", ended_at="2024-01-08 10:05", **LATE_ARRIVAL
    )
    for ride_id in "bc"
]


@pytest.fixture
def run_schedule(spark, odd_dir, warehouse):
    responses = read_table(spark, odd_dir, "weather_responses")
    return lambda records: incremental.run_monthly_schedule(
        warehouse, make_dataframe(spark, records), responses
    )


def test_monthly_runs_recover_from_interruption_without_duplicates(
    run_schedule, warehouse, stop_before_publishing
):
    assert run_schedule(FIRST_FILE) == [FEBRUARY_RUN]
    with stop_before_publishing():
        run_schedule(FIRST_FILE + SECOND_FILE)
    assert run_schedule(FIRST_FILE + SECOND_FILE) == [MARCH_RUN]

    snapshot = warehouse.snapshot()
    assert sorted_rows(
        snapshot.read(TRIPS_FACT, lineage=["loaded_at"])[
            "trip_id", "end_station_id", "loaded_at"
        ]
    ) == [
        ("a", "B", FEBRUARY_RUN),
        ("b", "B", FEBRUARY_RUN),
        ("c", "C", MARCH_RUN),
    ]
    star = {table: snapshot.read(table) for table in STAR_TABLES}
    assert [df.count() for df in star.values()] == [3, 3, 3, 3, 1, 3]
    assert {row.orphan_rows for row in count_orphans(star).collect()} == {0}


def test_skips_processed_files_and_loads_late_arriving_files(run_schedule, warehouse):
    run_schedule(FIRST_FILE)
    version = warehouse.snapshot().version
    assert run_schedule([*FIRST_FILE, make_trip_record("in the finished file")]) == []
    assert warehouse.snapshot().version == version

    assert run_schedule(
        [
            make_trip_record("in the finished file"),
            make_trip_record("d", source_file="overlooked.csv"),
        ]
    ) == [FEBRUARY_RUN]
    assert sorted_rows(warehouse.read(TRIPS_FACT).select("trip_id")) == [
        ("a",),
        ("b",),
        ("d",),
    ]


def test_late_arriving_ride_uses_weather_from_its_start_month(spark, warehouse):
    records = make_dataframe(
        spark,
        [
            make_trip_record("late", started_at="2023-11-08 10:30"),
            make_trip_record("on time"),
        ],
    )
    responses = make_dataframe(
        spark,
        [
            make_weather_response(1, "2023-11-08 10:00", condition="Fog"),
            make_weather_response(2),
        ],
        "weather_responses",
    )
    incremental.run_monthly_schedule(warehouse, records, responses)
    assert sorted_rows(warehouse.read(WEATHER_DIM).select("weather_condition")) == [
        ("Clear",),
        ("Fog",),
    ]


def test_bookmarks_are_committed_atomically_with_rides(
    spark, odd_dir, warehouse, stop_before_publishing
):
    bookmarks, records = (
        read_table(spark, odd_dir, name) for name in ("job_bookmarks", "trip_records")
    )
    incremental.import_bookmarks(warehouse, bookmarks)
    with stop_before_publishing():
        incremental.resume(warehouse, records)
    assert_same_rows(warehouse.read(incremental.BOOKMARKS), bookmarks)

    assert incremental.resume(warehouse, records).count() > 0
    assert queries.resume_from_bookmarks(spark, odd_dir, warehouse.root).count() == 0
    assert (
        incremental.get_pending_deliveries(warehouse.snapshot(), records).count() == 0
    )
    assert {row.run_id for row in warehouse.read(incremental.BOOKMARKS).collect()} == {
        7,
        8,
        9,
        10,
    }
    assert_matches_sql(
        warehouse.read(TRIPS_FACT, lineage=["source_file"]), sql.PENDING_RIDES, odd_dir
    )


def test_station_upsert_is_idempotent(spark, odd_dir, warehouse):
    first_run = queries.upsert_stations_dim(spark, odd_dir, warehouse.root)
    stations = warehouse.read(STATIONS_DIM, lineage=["loaded_at"])
    assert_same_rows(stations.drop("loaded_at"), first_run.drop("action"))

    second_run = queries.upsert_stations_dim(spark, odd_dir, warehouse.root)
    assert {row.action for row in second_run.collect()} == {"kept", "unchanged"}
    assert_same_rows(warehouse.read(STATIONS_DIM, lineage=["loaded_at"]), stations)


def test_merge_corrections_is_order_independent_and_idempotent(
    spark, odd_dir, warehouse
):
    records = read_table(spark, odd_dir, "trip_records")
    for month in ("2024-04", "2024-02", "2024-03", "2024-02"):
        maintenance.merge_corrections(
            warehouse, records.filter(in_month("landed_at", month))
        )
    corrected = warehouse.read(
        TRIPS_FACT, lineage=["first_landed_at", "last_landed_at"]
    )
    assert_matches_sql(corrected, sql.CORRECTED_FACT, odd_dir)


def test_correction_rewrites_only_affected_day_partition(spark, warehouse):
    maintenance.merge_corrections(
        warehouse,
        make_dataframe(
            spark, [make_trip_record(d, started_at=f"2024-01-1{d}") for d in "123"]
        ),
    )
    before = warehouse.snapshot()
    late_arrival = {"started_at": "2024-01-12", "landed_at": "2024-03-01"}
    maintenance.merge_corrections(
        warehouse,
        make_dataframe(
            spark,
            [
                make_trip_record("1", **late_arrival),
                make_trip_record("4", **late_arrival),
            ],
        ),
    )

    rewritten_files = set(before.read(TRIPS_FACT).inputFiles()) - set(
        warehouse.read(TRIPS_FACT).inputFiles()
    )
    assert rewritten_files == set(before.read(TRIPS_FACT, ["2024-01-11"]).inputFiles())
    assert sorted_rows(
        warehouse.read(TRIPS_FACT, ["2024-01-12"]).select("trip_id")
    ) == [("1",), ("2",), ("4",)]


def test_all_jobs_preserve_schema_and_key_integrity_after_initial_load(
    spark, warehouse, tmp_path
):
    responses = make_dataframe(spark, [make_weather_response(1)], "weather_responses")
    delivered_records = []

    def add_delivery(ride_id):
        day = len(delivered_records) + 10
        station = f"S{len(delivered_records)}"
        timestamps = {
            "started_at": f"2024-01-{day}",
            "ended_at": f"2024-02-{day}",
            "landed_at": f"2024-03-{day}",
        }
        delivered_records.append(
            make_trip_record(
                ride_id, start_station_id=station, source_file=station, **timestamps
            )
        )
        return make_dataframe(spark, delivered_records)

    transform(add_delivery("loaded"), responses, str(tmp_path / "star"), conformed=True)
    steps = [
        lambda: load_star(warehouse, str(tmp_path / "star")),
        lambda: incremental.run_monthly_schedule(
            warehouse, add_delivery("monthly"), responses
        ),
        lambda: incremental.resume(warehouse, add_delivery("resumed")),
        lambda: maintenance.merge_corrections(warehouse, add_delivery("loaded")),
        lambda: maintenance.rebuild_fact(
            warehouse, add_delivery("backfilled"), "2024-01"
        ),
        lambda: maintenance.merge_stations(
            warehouse, make_dataframe(spark, delivered_records)
        ),
        lambda: load_star(warehouse, str(tmp_path / "star")),
    ]
    for step in steps:
        step()
        star = {table: warehouse.read(table) for table in STAR_TABLES}
        assert all(
            df.dtypes == list(table.spark_types.items()) for table, df in star.items()
        )
        rows_by_table = {table: df.collect() for table, df in star.items()}
        primary_keys = {
            table: {row[0] for row in rows} for table, rows in rows_by_table.items()
        }
        assert all(
            len(primary_keys[table]) == len(rows)
            for table, rows in rows_by_table.items()
        )
        assert all(
            row[fk.column] in primary_keys[fk.target]
            for fk in FOREIGN_KEYS
            for row in rows_by_table[fk.table]
        )
        assert primary_keys[TRIPS_FACT] == {row["ride_id"] for row in delivered_records}


def test_backfill_rewrites_only_target_month_and_is_idempotent(
    spark, odd_dir, warehouse
):
    for _ in range(2):
        assert_matches_sql(
            queries.backfill_fact_month(spark, odd_dir, warehouse.root),
            sql.BACKFILLED_FACT,
            odd_dir,
        )
    files_before, files_after = (
        set(warehouse.snapshot(version).read(TRIPS_FACT).inputFiles())
        for version in (1, 3)
    )
    assert files_before & files_after and all(
        "=2024-01-" in path for path in files_before ^ files_after
    )


def test_backfill_handles_unknown_month_and_clears_month_without_records(
    spark, warehouse
):
    maintenance.rebuild_fact(
        warehouse,
        make_dataframe(
            spark,
            [
                make_trip_record("january"),
                make_trip_record("february", started_at="2024-02-01"),
            ],
        ),
    )
    for month in ("Unknown", "2024-01"):
        maintenance.rebuild_fact(
            warehouse,
            make_dataframe(spark, [make_trip_record("undated", started_at=None)]),
            month,
        )
    assert sorted_rows(warehouse.read(TRIPS_FACT).select("trip_id")) == [
        ("february",),
        ("undated",),
    ]
