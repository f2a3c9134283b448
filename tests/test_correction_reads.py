from tests.support.compare import sorted_rows
from tests.support.rows import make_dataframe, make_trip_record
from tests.support.traffic import measure_rows_read, write_clustered_by_file
from tripmart.plans.maintenance import merge_monthly_deliveries
from tripmart.schema import TIME_DIM, TRIPS_FACT

COPIES = 5_000


def test_each_monthly_merge_reads_only_its_own_files(spark, warehouse, tmp_path):
    rows = [
        make_trip_record(month, source_file=f"{month}.csv", landed_at=f"{month}-01")
        for month in ("2024-02", "2024-03")
    ]
    records = write_clustered_by_file(spark, tmp_path / "records", rows, COPIES)
    _, rows_read = measure_rows_read(
        spark, lambda: merge_monthly_deliveries(warehouse, records)
    )
    # Each file is scanned three times: to list it, to count its IDs and to merge it.
    assert rows_read // COPIES == 2 * 3
    assert warehouse.read(TRIPS_FACT).count() == 2


def test_merges_records_with_null_source_file_or_landed_at(spark, warehouse):
    # Synthetic data: a file that lands twice, and records with a null ride_id, source_file, started_at or landed_at.
    overnight = {"started_at": "2024-01-31 23:50", "ended_at": "2024-02-01 00:10"}
    rows = [
        make_trip_record("corrected", **overnight),
        make_trip_record(
            "corrected", **overnight, end_station_id="C", landed_at="2024-03-01"
        ),
        make_trip_record("corrected", end_station_id="D", landed_at=None),
        make_trip_record("no file", source_file=None, started_at=None),
        make_trip_record("no arrival", landed_at=None),
        make_trip_record(None),
    ]
    merge_monthly_deliveries(warehouse, make_dataframe(spark, rows * 2))
    fact = warehouse.read(TRIPS_FACT, lineage=["first_landed_at", "last_landed_at"])
    merged = fact.selectExpr(
        "trip_id", "end_station_id", "month(first_landed_at)", "month(last_landed_at)"
    )
    assert sorted_rows(merged) == [
        ("corrected", "C", 2, 3),
        ("no arrival", "B", None, None),
        ("no file", "B", 2, 2),
    ]
    assert warehouse.read(TIME_DIM).count() == 4


def test_empty_input_produces_empty_fact_table(spark, warehouse):
    merge_monthly_deliveries(warehouse, make_dataframe(spark, []))
    assert warehouse.read(TRIPS_FACT).count() == 0
