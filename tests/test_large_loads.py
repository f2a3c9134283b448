from tests.support.compare import assert_same_rows
from tests.support.rows import make_dataframe, make_trip_record, make_weather_response
from tests.support.traffic import (
    LARGE_TABLE_CONF,
    NUM_RIDES,
    generate_records,
    measure_shuffle_bytes,
)
from tripmart.plans.load import load_star
from tripmart.plans.transform import transform
from tripmart.schema import TRIPS_FACT, USERS_DIM
from tripmart.star.clean import unique_trips
from tripmart.star.fact import build_fact


def test_large_load_shuffles_full_rows_only_for_write_layout(
    spark, warehouse, settings, tmp_path
):
    def load_twice():
        transform(
            records,
            make_dataframe(spark, [make_weather_response(1)], "weather_responses"),
            str(tmp_path / "star"),
        )
        return [load_star(warehouse, str(tmp_path / "star")) for _ in range(2)]

    settings(LARGE_TABLE_CONF)
    edge_cases = [
        make_trip_record(None),
        make_trip_record(None, end_station_id="C"),
        make_trip_record("twice"),
        make_trip_record("twice", end_station_id="A"),
    ]
    records = generate_records(spark).union(make_dataframe(spark, edge_cases))
    (first_load, second_load), shuffle_bytes = measure_shuffle_bytes(spark, load_twice)
    assert first_load[USERS_DIM] == (NUM_RIDES + 2, 1, NUM_RIDES + 1) and {
        counts.loaded for counts in second_load.values()
    } == {0}
    assert_same_rows(warehouse.read(TRIPS_FACT), build_fact(unique_trips(records)))
    assert 0 < shuffle_bytes / NUM_RIDES < 410
