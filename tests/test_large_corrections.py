from collections import Counter

import pyarrow.parquet as pq

from tests.support.traffic import (
    LARGE_TABLE_CONF,
    NUM_RIDES,
    generate_records,
    measure_shuffle_bytes,
)
from tripmart.plans.maintenance import merge_corrections, rebuild_fact
from tripmart.schema import TRIPS_FACT

CORRECTED = {"end_station_id": "C", "landed_at": "2024-03-01"}


def count_ride_versions(warehouse):
    """Count rides by end station and month of first_landed_at, asserting that trip IDs are unique."""
    rides = warehouse.read(TRIPS_FACT, lineage=["first_landed_at"])
    rows = rides.selectExpr(
        "trip_id", "end_station_id", "month(first_landed_at)"
    ).collect()
    assert len({row.trip_id for row in rows}) == len(rows)
    return Counter(row[1:] for row in rows)


def test_unchanged_rides_in_corrected_partition_are_not_shuffled(
    spark, warehouse, settings
):
    settings(LARGE_TABLE_CONF)
    merge_corrections(warehouse, generate_records(spark))
    corrections = generate_records(
        spark, range(0, NUM_RIDES, NUM_RIDES // 40), **CORRECTED
    )
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merge_corrections(warehouse, corrections)
    )
    assert count_ride_versions(warehouse) == {("B", 2): NUM_RIDES - 40, ("C", 2): 40}
    assert 0 < shuffle_bytes / NUM_RIDES < 20
    for path in warehouse.read(TRIPS_FACT).inputFiles():
        start_times = pq.read_table(path, columns=["start_time_id"])[0].to_pylist()
        assert start_times == sorted(start_times)


def test_only_fully_redelivered_day_partitions_are_dropped(spark, warehouse, settings):
    settings(LARGE_TABLE_CONF)
    rebuild_fact(warehouse, generate_records(spark))
    merge_corrections(
        warehouse, generate_records(spark, range(NUM_RIDES - 5), **CORRECTED)
    )
    assert count_ride_versions(warehouse) == {("B", None): 5, ("C", 3): NUM_RIDES - 5}
    merge_corrections(warehouse, generate_records(spark))
    assert count_ride_versions(warehouse) == {("B", 2): 5, ("C", 2): NUM_RIDES - 5}
