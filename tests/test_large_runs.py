from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.rows import make_dataframe, make_weather_response
from tests.support.traffic import (
    LARGE_TABLE_CONF,
    NUM_RIDES,
    generate_records,
    measure_shuffle_bytes,
)
from tripmart.plans.incremental import run_monthly_schedule
from tripmart.schema import BIKES_DIM, TIME_DIM, TRIPS_FACT, USERS_DIM, WEATHER_DIM
from tripmart.star.dimensions import build_conformed_times


def test_large_run_does_not_shuffle_existing_ids_or_full_records(
    spark, warehouse, settings
):
    settings(LARGE_TABLE_CONF)
    first_batch = generate_records(spark)
    responses = make_dataframe(spark, [make_weather_response(1)], "weather_responses")
    second_batch = generate_records(
        spark,
        range(NUM_RIDES - 50, 2 * NUM_RIDES),
        end_station_id="A",
        landed_at="2024-03-01",
    )
    all_records = first_batch.union(second_batch)
    run_monthly_schedule(warehouse, first_batch, responses)
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_monthly_schedule(warehouse, all_records, responses)
    )

    assert sorted_rows(
        warehouse.read(TRIPS_FACT).groupBy("end_station_id").count()
    ) == [("A", NUM_RIDES), ("B", NUM_RIDES)]
    for table, source_column in {
        USERS_DIM: "ride_id",
        BIKES_DIM: "ride_id",
        WEATHER_DIM: "started_at",
    }.items():
        assert_same_rows(
            warehouse.read(table).select(*table.key).toDF(source_column),
            all_records.select(source_column).distinct(),
        )
    assert (
        warehouse.read(TIME_DIM).count() == build_conformed_times(all_records).count()
    )
    assert 0 < shuffle_bytes / NUM_RIDES < 170
