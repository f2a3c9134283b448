from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.rows import at
from tests.support.traffic import (
    LARGE_TABLE_CONF,
    NUM_RIDES,
    generate_records,
    measure_shuffle_bytes,
)
from tripmart.operators.absent import find_missing_timestamps
from tripmart.operators.literals import create_small_dataframe
from tripmart.plans.maintenance import rebuild_fact
from tripmart.plans.upkeep import compute_fact_health
from tripmart.schema import BIKES_DIM, TIME_DIM, TRIPS_FACT, USERS_DIM


def test_orphans_are_counted_without_shuffling_fact_rows(spark, warehouse, settings):
    rebuild_fact(warehouse, generate_records(spark))
    settings(LARGE_TABLE_CONF)
    health, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: sorted_rows(compute_fact_health(warehouse.snapshot()))
    )
    assert health == [("2024-01", NUM_RIDES, 600 * NUM_RIDES, 0)]
    assert 0 < shuffle_bytes / NUM_RIDES < 30

    trip_a, trip_b, trip_c = warehouse.read(TRIPS_FACT).take(3)
    incomplete_dims = {
        USERS_DIM: warehouse.read(USERS_DIM).replace(trip_a.user_id, "somebody else"),
        BIKES_DIM: warehouse.read(BIKES_DIM).filter(
            ~F.col("bike_id").isin(trip_a.bike_id, trip_b.bike_id)
        ),
        TIME_DIM: warehouse.read(TIME_DIM).filter(
            f"time_id <> TIMESTAMP_NTZ '{trip_c.start_time_id}'"
        ),
    }
    warehouse.publish(incomplete_dims)
    assert sorted_rows(compute_fact_health(warehouse.snapshot())) == [
        ("2024-01", NUM_RIDES, 600 * NUM_RIDES, 3)
    ]


def test_finds_missing_timestamps_with_microsecond_precision(spark, settings):
    def make_timestamps(*values):
        return create_small_dataframe(
            spark, [(at(value),) for value in values], "time timestamp_ntz"
        )

    settings({"spark.sql.session.timeZone": "America/New_York"})
    missing = [
        "0001-01-01",
        "1969-12-31 23:59:59.999999",
        "2024-03-10 02:30:00.000001",
        "9999-12-31 23:59:59.999999",
    ]
    required = make_timestamps(*missing, *missing, "2024-03-10 02:30", None)
    existing = make_timestamps("2024-03-10 02:30", "2025-01-01", None)
    assert_same_rows(
        find_missing_timestamps(required, existing), make_timestamps(*missing)
    )
