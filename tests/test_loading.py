import re

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, assert_same_rows, sorted_rows
from tests.support.plans import get_executed_plan
from tests.support.rows import make_dataframe, make_trip_record
from tripmart.plans import end_to_end, layout, queries
from tripmart.plans.load import (
    LoadFailed,
    conform_trips,
    load_star,
    publish_star,
    quarantine_of,
    count_visible_rows,
)
from tripmart.plans.monitoring import StageFailed, read_history
from tripmart.plans.transform import read_output, transform
from tripmart.quality.constraints import validate_schema, cast_to_schema
from tripmart.quality.records import count_rows_per_stage
from tripmart.schema import (
    BIKES_DIM,
    STAR_TABLES,
    STATIONS_DIM,
    TIME_DIM,
    TRIPS_FACT,
    USERS_DIM,
    WEATHER_DIM,
    create_statement,
)
from tripmart.sources.queries import scan_trip_archives
from tripmart.sources.tables import read_table
from tripmart.star import sql
from tripmart.star.assemble import build_conformed_star
from tripmart.star.clean import read_trips
from tripmart.star.fact import build_fact
from tripmart.star.weather import build_weather_lookup
from tripmart.storage.warehouse import Warehouse

OUTPUT_SQL = {
    STATIONS_DIM: sql.STATION_DESCRIPTIONS,
    USERS_DIM: sql.PLACEHOLDER_USERS,
    TIME_DIM: sql.START_TIMES,
    BIKES_DIM: sql.PLACEHOLDER_BIKES,
    WEATHER_DIM: sql.WEATHER_PER_START_TIME,
    TRIPS_FACT: sql.FACT_ROWS,
}


@pytest.fixture(scope="module")
def responses(spark, odd_dir):
    return read_table(spark, odd_dir, "weather_responses")


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, responses, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loaded")
    transform(
        read_table(spark, odd_dir, "trip_records"), responses, str(base_dir / "star")
    )
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    counts = load_star(warehouse, str(base_dir / "star"))
    return warehouse.snapshot(), counts


def test_second_transform_overwrites_all_six_outputs(
    spark, odd_dir, responses, tmp_path
):
    stale_records = make_dataframe(
        spark,
        [make_trip_record("stale", start_station_id="stale", started_at="2001-01-01")],
    )
    transform(stale_records, responses, str(tmp_path))
    row_counts = transform(
        read_table(spark, odd_dir, "trip_records"), responses, str(tmp_path)
    )
    for table, expected_sql in OUTPUT_SQL.items():
        assert row_counts[table.name] == assert_matches_sql(
            read_output(spark, str(tmp_path), table), expected_sql, odd_dir
        )


@pytest.mark.parametrize("table", STAR_TABLES, ids=lambda table: table.name)
def test_loaded_tables_satisfy_schema_and_constraints(loaded, table):
    snapshot, counts = loaded
    validate_schema(table, snapshot.read(table))
    rows = snapshot.read(table).collect()
    assert (
        len({row[table.key[0]] for row in rows} - {None})
        == len(rows)
        == counts[table].loaded
    )
    assert all(
        len(row[name]) <= limit
        for row in rows
        for name, limit in table.max_lengths.items()
    )
    assert (
        snapshot.read(quarantine_of(table)).filter("reason IS NOT NULL").count()
        == counts[table].rejected
    )


def test_loaded_tables_are_queryable_with_sql(spark, loaded):
    snapshot, counts = loaded
    snapshot.create_views()
    trips_by_hour_sql = "SELECT hour, count(*) FROM trips_fact LEFT JOIN time_dim ON time_id = start_time_id GROUP BY 1"
    assert (
        sum(trip_count for _, trip_count in spark.sql(trips_by_hour_sql).collect())
        == counts[TRIPS_FACT].loaded
    )


def test_conformed_transform_satisfies_duckdb_key_constraints(
    spark, odd_dir, responses, tmp_path
):
    row_counts = transform(
        read_table(spark, odd_dir, "trip_records"),
        responses,
        str(tmp_path),
        conformed=True,
    )
    conn = duckdb.connect()
    for table in STAR_TABLES:
        conn.execute(create_statement(table))
        scan_sql = f"read_parquet('{tmp_path / table.name}/**/*.parquet', hive_partitioning = false)"
        insert_result = conn.execute(f"INSERT INTO {table.name} FROM {scan_sql}")
        assert insert_result.fetchone() == (row_counts[table.name],)
    with pytest.raises(duckdb.ConstraintException):
        conn.execute(
            "INSERT INTO trips_fact (trip_id, end_station_id) VALUES ('new', 'no such station')"
        )


def test_quarantine_accumulates_rejected_rows_without_duplicates(
    spark, responses, warehouse, tmp_path
):
    oversized_ids = ["a" * 256, "b" * 256]
    for ride_id in oversized_ids:
        transform(
            make_dataframe(spark, [make_trip_record(ride_id)]), responses, str(tmp_path)
        )
        load_star(warehouse, str(tmp_path))
    assert load_star(warehouse, str(tmp_path))[TRIPS_FACT] == (1, 1, 0)
    rejected = warehouse.read(quarantine_of(TRIPS_FACT))
    assert sorted_rows(rejected["trip_id", "reason"]) == [
        (ride_id, "long_trip_id") for ride_id in oversized_ids
    ]


def test_schema_mismatch_fails_entire_load(spark, responses, warehouse, tmp_path):
    records = make_dataframe(spark, [make_trip_record("a")])
    transform(records, responses, str(tmp_path))
    reordered = build_fact(records).select(sorted(TRIPS_FACT.columns))
    reordered.write.mode("overwrite").parquet(str(tmp_path / TRIPS_FACT.name))

    with pytest.raises(LoadFailed, match="trips_fact"):
        load_star(warehouse, str(tmp_path))
    assert not any(table in warehouse.snapshot() for table in STAR_TABLES)


def test_cast_to_schema_orders_and_casts_columns(spark):
    source = spark.sql(
        "SELECT 'x' AS gender, 'extra', 7 AS user_id, explode(array(1990L, 4000000000L)) AS birth_year"
    )
    validate_schema(USERS_DIM, cast_to_schema(USERS_DIM, source))
    assert sorted_rows(cast_to_schema(USERS_DIM, source)) == [
        ("7", 1990, "x"),
        ("7", None, "x"),
    ]


def test_publish_failure_on_last_table_preserves_previous_version(
    spark, responses, warehouse
):
    weather = build_weather_lookup(responses)

    def make_star(days):
        rides = [
            make_trip_record(day, start_station_id=day, started_at=f"2024-01-{day}")
            for day in days
        ]
        return build_conformed_star(
            make_dataframe(spark, rides), weather, sides=["start"]
        )

    def get_visible_row_counts():
        return [
            count for _, count in count_visible_rows(warehouse.snapshot()).collect()
        ]

    publish_star(warehouse, make_star(["11"]))
    star = make_star(["12", "13"])
    failing_fact = star[TRIPS_FACT].withColumn(
        "user_type", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(LoadFailed, match="trips_fact"):
        publish_star(warehouse, {**star, TRIPS_FACT: failing_fact})
    assert get_visible_row_counts() == [1] * 6

    publish_star(warehouse, star)
    assert get_visible_row_counts() == [2] * 6


def test_each_trip_is_either_accepted_or_quarantined(spark, odd_dir, warehouse):
    trips = read_trips(spark, odd_dir)
    rejected = conform_trips(warehouse, trips).select("ride_id").distinct()
    validate_schema(TRIPS_FACT, warehouse.read(TRIPS_FACT))
    assert_same_rows(
        rejected.union(warehouse.read(TRIPS_FACT).select("trip_id")),
        trips.select("ride_id"),
    )


def test_pipeline_stops_at_failed_stage_and_completes_on_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_pipeline(dir_name):
        queries.run_archives_to_report(spark, odd_dir, str(tmp_path / dir_name))
        return Warehouse(spark, str(tmp_path / dir_name / "warehouse")).snapshot()

    def transform_then_fail(*args):
        transform(*args)
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(StageFailed) as exc_info:
        patch.setattr(end_to_end, "transform", transform_then_fail)
        run_pipeline("stopped")
    assert exc_info.value.stage == "transform"
    assert not (tmp_path / "stopped" / "warehouse").exists()

    baseline = run_pipeline("undisturbed")
    restarted = run_pipeline("stopped")
    rerun = run_pipeline("stopped")
    for table in STAR_TABLES:
        assert (
            sorted_rows(baseline.read(table))
            == sorted_rows(restarted.read(table))
            == sorted_rows(rerun.read(table))
        )

    history = read_history(
        end_to_end.get_history_warehouse(spark, str(tmp_path / "stopped"))
    )
    stages = {(row.run_no, row.stage): row for row in history.collect()}
    assert [stages[1, name].status for name in ("ingest", "transform", "load")] == [
        "succeeded",
        "failed",
        "skipped",
    ]
    assert (
        stages[1, "transform"].error == "OSError: lost the connection"
        and stages[1, "transform"].seconds > 0
    )
    assert {(row.run_no, row.alarm) for row in stages.values()} == {
        (1, True),
        (2, False),
        (3, False),
    }
    records = scan_trip_archives(spark, odd_dir).drop("archive_name")
    assert stages[2, "transform"].counts == dict(
        count_rows_per_stage(records).collect()
    )
    assert stages[2, "ingest"].counts["damaged_downloads"] == 4
    assert [stages[run_no, "load"].rows_out for run_no in (2, 3)] == [
        restarted.read(TRIPS_FACT).count(),
        0,
    ]


def test_reading_one_fact_month_uses_partition_pruning(spark, responses, tmp_path):
    transform(
        make_dataframe(
            spark,
            [
                make_trip_record("january"),
                make_trip_record("february", started_at="2024-02-01"),
            ],
        ),
        responses,
        str(tmp_path),
    )
    february_trips = read_output(spark, str(tmp_path), TRIPS_FACT, "2024-02")
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2024-02", get_executed_plan(february_trips)
    )
    assert sorted_rows(february_trips.select("trip_id")) == [("february",)]


@pytest.mark.parametrize(
    "job, folder",
    [
        (queries.fact_time_layout, ""),
        (queries.backfill_fact_month, ""),
        (queries.load_star_to_warehouse, "warehouse"),
    ],
)
def test_fact_files_are_sorted_with_non_overlapping_time_ranges(
    spark, sample_dir, tmp_path, settings, job, folder
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    job(spark, sample_dir, str(tmp_path))

    january_files = (
        Warehouse(spark, str(tmp_path / folder))
        .read(TRIPS_FACT, ["2024-01"])
        .inputFiles()
    )
    times_per_file = sorted(
        pq.read_table(path, columns=["start_time_id"])[0].to_pylist()
        for path in january_files
    )
    start_times = [
        timestamp for file_times in times_per_file for timestamp in file_times
    ]
    assert len(times_per_file) > 1 and start_times == sorted(start_times)
    assert {f"{timestamp:%Y-%m}" for timestamp in start_times} == {"2024-01"}


def test_bucketed_tables_join_without_a_shuffle(spark, loaded, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    snapshot, counts = loaded
    layout.save_bucketed_by_time(snapshot, str(tmp_path), buckets=4)

    joined = spark.sql(
        "SELECT * FROM bucketed_trips_fact LEFT JOIN bucketed_time_dim ON time_id = start_time_id"
    )
    assert "Exchange" not in get_executed_plan(joined)
    assert joined.count() == counts[TRIPS_FACT].loaded
