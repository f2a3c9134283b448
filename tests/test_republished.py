from tests.support import plain
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.rows import (
    csv_text,
    make_download,
    make_dataframe,
    make_trip_record,
    make_zip,
)
from tripmart.plans.queries import sync_republished_archives
from tripmart.plans.republished import WITHDRAWN_RIDES, sync_downloads
from tripmart.schema import BIKES_DIM, TRIPS_FACT, USERS_DIM


def test_sync_matches_latest_download_of_each_archive(spark, any_dir):
    all_ride_ids, current_rows = set(), []
    for downloads in plain.read_valid_downloads(any_dir).values():
        for download_id, members in downloads.items():
            rows = [
                (*plain.parse_trip_fields(fields), download_id)
                for fields in plain.parse_member_fields(members)
                if fields[0]
            ]
            all_ride_ids.update(row[0] for row in rows)
            current_rows += rows if download_id == max(downloads) else []

    expected = {ride_id: (True, None, None, None, None) for ride_id in all_ride_ids}
    for ride_id, _, start, end, *_, rider_code, download_id in sorted(
        current_rows, key=plain.nulls_first, reverse=True
    ):
        expected[ride_id] = (
            False,
            download_id,
            start,
            end,
            "Subscriber" if rider_code == "member" else "Customer",
        )
    assert_same_rows(
        sync_republished_archives(spark, any_dir),
        [(key, *values) for key, values in expected.items()],
    )


def test_ride_is_withdrawn_only_when_no_current_archive_contains_it(
    spark, warehouse, stop_before_publishing
):
    def sync(*downloads):
        sync_downloads(warehouse, make_dataframe(spark, downloads, "trip_archives"))
        fact_rows = sorted_rows(warehouse.read(TRIPS_FACT)["trip_id", "end_station_id"])
        for table in (USERS_DIM, BIKES_DIM):
            assert sorted_rows(warehouse.read(table).select(*table.key)) == [
                row[:1] for row in fact_rows
            ]
        return ["".join(row) for row in fact_rows], [
            ride_id for (ride_id,) in sorted_rows(warehouse.read(WITHDRAWN_RIDES))
        ]

    def make_archive(download_id, name, *rides):
        records = (
            make_trip_record(ride_id, end_station_id=station)
            for ride_id, station in rides
        )
        return make_download(
            download_id, name, make_zip(("rides.csv", csv_text(*records)))
        )

    assert sync(make_archive(2, "x", "aA", "bA", "cA"), make_archive(3, "y", "bB")) == (
        ["aA", "bA", "cA"],
        [],
    )
    with stop_before_publishing():
        sync(make_archive(4, "x", "aZ"))
    assert sync(
        make_archive(4, "x", "aZ"), make_download(5, "y", b"an error page")
    ) == (["aZ", "bB"], ["c"])
    assert sync(
        make_archive(1, "x", "cA", "dA"), make_archive(2, "x", "aA", "bA", "cA")
    ) == (["aZ", "bB"], ["c", "d"])
    assert sync(make_archive(6, "y", "cC")) == (["aZ", "cC"], ["b", "d"])
