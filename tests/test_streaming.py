import random
import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.compare import assert_matches_sql, sorted_rows
from tests.support.rows import (
    at,
    csv_text,
    make_trip_record,
    make_weather_response,
    write_tables,
)
from tripmart.sources.csv_files import stream_trip_files
from tripmart.sources.tables import stream_table
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming import queries, rides, sql, stations

ORDER_INDEPENDENT_QUERIES = {
    queries.stream_user_type_report: sql.DAILY_MINUTES_BY_USER_TYPE,
    queries.stream_weather_enrichment: sql.WEATHER_PER_RIDE,
    queries.stream_hourly_departures: sql.HOURLY_DEPARTURES,
    queries.stream_station_state: sql.STATION_STATUS,
    queries.stream_departure_bursts: sql.DEPARTURE_BURSTS,
}
ORDER_DEPENDENT_QUERIES = {
    queries.stream_dedup_rides: ("trip_records", sql.FIRST_ARRIVALS),
    queries.stream_csv_to_fact: ("trip_csv_lines", sql.FIRST_LANDED_FACT),
}


@pytest.fixture
def inputs(tmp_path):
    return tmp_path / "inputs"


@pytest.mark.parametrize("query", ORDER_INDEPENDENT_QUERIES)
def test_unordered_micro_batches_match_batch_result_after_restart(
    spark, odd_dir, inputs, warehouse, stop_before_publishing, query
):
    tables = {
        name: plain.read_table_rows(odd_dir, name)
        for name in ("trip_records", "weather_responses")
    }
    random.Random(8).shuffle(tables["trip_records"])

    def run_batch(batch_index):
        input_dir = write_tables(
            inputs, **{name: rows[batch_index::3] for name, rows in tables.items()}
        )
        return query(spark, input_dir, warehouse.root)

    assert_matches_sql(run_batch(0), ORDER_INDEPENDENT_QUERIES[query], inputs)
    with stop_before_publishing():
        run_batch(1)
    assert_matches_sql(run_batch(2), ORDER_INDEPENDENT_QUERIES[query], odd_dir)
    assert warehouse.snapshot().version == 3


@pytest.mark.parametrize("query", ORDER_DEPENDENT_QUERIES)
def test_ordered_micro_batches_match_batch_result_after_restart(
    spark, odd_dir, inputs, warehouse, stop_before_publishing, query
):
    table, expected_sql = ORDER_DEPENDENT_QUERIES[query]
    rows = plain.read_table_rows(odd_dir, table)

    def run_batch(landed_at):
        input_dir = write_tables(
            inputs, **{table: [row for row in rows if row["landed_at"] == landed_at]}
        )
        return query(spark, input_dir, warehouse.root)

    first, second, *remaining = sorted({row["landed_at"] for row in rows})
    run_batch(first)
    with stop_before_publishing():
        run_batch(second)
    results = [run_batch(landed_at) for landed_at in remaining]
    assert_matches_sql(results[-1], expected_sql, odd_dir)


def test_batch_committed_before_crash_is_not_reapplied(
    spark, inputs, warehouse, stop_after_publishing
):
    input_dir = write_tables(
        inputs, trip_records=[make_trip_record("a"), make_trip_record(None)]
    )
    with stop_after_publishing():
        queries.stream_dedup_rides(spark, input_dir, warehouse.root)
    assert queries.stream_dedup_rides(spark, input_dir, warehouse.root).count() == 1
    assert (
        warehouse.snapshot().version,
        warehouse.read(rides.QUARANTINED_RECORDS).count(),
    ) == (1, 1)


def test_resume_fails_when_warehouse_is_copied_without_checkpoint(
    spark, inputs, warehouse, tmp_path
):
    stream = stream_table(
        spark,
        write_tables(inputs, trip_records=[make_trip_record("a")]),
        "trip_records",
    )
    rides.append_to_fact(stream, warehouse)
    copy_dir = shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        rides.append_to_fact(stream, Warehouse(spark, str(copy_dir)))


def test_backlog_is_processed_in_bounded_batches(spark, inputs, warehouse):
    for ride_id in "aab":
        input_dir = write_tables(inputs, trip_records=[make_trip_record(ride_id)])
    counts = stations.count_hourly_departures(
        stream_table(spark, input_dir, "trip_records", batch_bytes=1), warehouse
    )
    assert sorted_rows(counts) == [("A", at("2024-01-08 10:00"), 2)]
    assert warehouse.snapshot().version == 3


def test_file_stream_appends_only_new_rides_from_new_files(spark, inputs, warehouse):
    def process_new_files():
        records = stream_trip_files(
            spark, str(inputs), landed_at=F.col("_metadata.file_modification_time")
        )
        return sorted_rows(
            rides.append_to_fact(records, warehouse)["trip_id", "end_station_id"]
        )

    inputs.mkdir()
    assert process_new_files() == []
    (inputs / "one.csv").write_text(csv_text(make_trip_record("a")))
    assert process_new_files() == [("a", "B")]
    (inputs / "two.csv").write_text(
        csv_text(make_trip_record("a", end_station_id="A"), make_trip_record("b"))
    )
    assert process_new_files() == process_new_files() == [("a", "B"), ("b", "B")]
    assert warehouse.snapshot().version == 3


def test_dedup_evicts_expired_keys_and_quarantines_unverifiable_records(
    spark, inputs, warehouse
):
    def run_batch(*records):
        deduped_df = queries.stream_dedup_rides(
            spark, write_tables(inputs, trip_records=records), warehouse.root
        )
        return [
            sorted(row.ride_id for row in df.collect())
            for df in (deduped_df, warehouse.read(rides.RECENT_KEYS))
        ]

    old_ride = make_trip_record("old")
    future_ride = make_trip_record("ahead", started_at="2099-01-01")
    landed_in_june = {"landed_at": at("2024-06-01")}
    assert run_batch(old_ride, future_ride) == [["ahead", "old"], ["ahead", "old"]]
    assert run_batch(
        old_ride | landed_in_june,
        future_ride | landed_in_june,
        make_trip_record("undated", started_at=None) | landed_in_june,
    ) == [["ahead", "old"], ["ahead"]]
    assert run_batch(old_ride) == [["ahead", "old"], ["ahead"]]
    assert sorted_rows(
        warehouse.read(rides.QUARANTINED_RECORDS)["ride_id", "reason"]
    ) == [
        ("old", "out_of_order"),
        ("old", "too_late"),
        ("undated", "null_started_at"),
    ]


def test_correction_retracts_daily_aggregate_with_no_remaining_rides(
    spark, inputs, warehouse
):
    queries.stream_user_type_report(
        spark,
        write_tables(inputs, trip_records=[make_trip_record("a")]),
        warehouse.root,
    )
    corrected = make_trip_record(
        "a",
        started_at="2023-12-31",
        ended_at=None,
        member_casual="casual",
        landed_at="2024-03-01",
    )
    report = queries.stream_user_type_report(
        spark, write_tables(inputs, trip_records=[corrected]), warehouse.root
    )
    assert sorted_rows(report) == [(at("2023-12-31").date(), "Customer", 1, None)]


def test_late_arriving_weather_enriches_existing_ride(spark, inputs, warehouse):
    def run_batch(records, responses):
        input_dir = write_tables(
            inputs, trip_records=records, weather_responses=responses
        )
        return sorted_rows(
            queries.stream_weather_enrichment(spark, input_dir, warehouse.root)[
                "trip_id", "response_id"
            ]
        )

    assert run_batch([make_trip_record("a")], []) == [("a", None)]
    assert run_batch([], [make_weather_response(1, "2024-01-08 10:30")]) == [("a", 1)]
    assert run_batch([], [make_weather_response(2, "2024-01-08 10:20")]) == [("a", 2)]


def test_late_departure_merges_sessions_across_month_boundary(spark, inputs, warehouse):
    def run_batch(*minute_offsets):
        records = [
            make_trip_record(
                str(offset), started_at=at("2024-02-01") + timedelta(minutes=offset)
            )
            for offset in minute_offsets
        ]
        input_dir = write_tables(inputs, trip_records=records)
        return sorted_rows(
            queries.stream_departure_bursts(spark, input_dir, warehouse.root)
        )

    assert run_batch(-15, -5, 15) == []
    assert run_batch(5) == [("A", at("2024-01-31 23:45"), at("2024-02-01 00:15"), 4)]


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.stream_departure_bursts, stations.DEPARTURE_SESSIONS),
        (queries.stream_weather_enrichment, rides.RIDE_WEATHER),
    ],
)
def test_unrelated_rows_do_not_rewrite_existing_files(
    spark, inputs, warehouse, query, table
):
    def run_batch(records, responses):
        query(
            spark,
            write_tables(inputs, trip_records=records, weather_responses=responses),
            warehouse.root,
        )
        return set(warehouse.read(table).inputFiles())

    initial_files = run_batch(
        [make_trip_record("a"), make_trip_record("b", started_at="2024-01-20")], []
    )
    unrelated = [
        make_trip_record("old", started_at="1970-01-01"),
        make_trip_record("elsewhere", start_station_id="Z"),
    ]
    assert initial_files < run_batch(
        unrelated, [make_weather_response(1, latitude=10.0)]
    )
    (rewritten_file,) = initial_files - run_batch(
        [make_trip_record("c", started_at="2024-01-08 10:05")],
        [make_weather_response(2)],
    )
    assert "=2024-01-08/" in rewritten_file


def test_state_store_drops_exact_duplicates_across_restarts(spark, inputs, tmp_path):
    def run_batch(*records):
        input_dir = write_tables(inputs, trip_records=records)
        stream = rides.drop_exact_duplicates(
            stream_table(spark, input_dir, "trip_records")
        )
        writer = stream.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", str(tmp_path / "state")
        )
        writer.start(str(tmp_path / "out")).awaitTermination()
        return sorted_rows(
            spark.read.parquet(str(tmp_path / "out"))["ride_id", "end_station_id"]
        )

    assert run_batch(make_trip_record("a"), make_trip_record("a")) == [("a", "B")]
    redelivered = make_trip_record("a", landed_at="2024-03-01")
    assert run_batch(redelivered, redelivered | {"end_station_id": "C"}) == [
        ("a", "B"),
        ("a", "C"),
    ]
