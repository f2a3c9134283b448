import hashlib
import io
import math
import statistics
from collections import defaultdict
from datetime import timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.rows import (
    csv_text,
    make_download,
    make_dataframe,
    make_trip_record,
    make_zip,
)
from tripmart.plans import queries as plans
from tripmart.plans.ingest import QUARANTINED_DOWNLOADS, RawZone
from tripmart.quality.queries import archive_revision_diff
from tripmart.sources import unzip
from tripmart.sources.archives import (
    extract_trips,
    check_downloads,
    extract_members,
    read_downloads,
)
from tripmart.sources.queries import scan_trip_archives
from tripmart.sources.tables import read_table


def snapshot_landed_files(raw_dir):
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in raw_dir.glob("files/*/*")
    }


def test_ingest_lists_member_size_line_count_and_checksum(spark, any_dir):
    expected = [
        (
            name,
            max(downloads),
            path,
            len(content),
            len(content.splitlines()),
            hashlib.sha256(content).hexdigest(),
        )
        for name, downloads in plain.read_valid_downloads(any_dir).items()
        for path, content in downloads[max(downloads)].items()
    ]
    assert_same_rows(plans.ingest_trip_archives(spark, any_dir), expected)


def test_ingest_one_month_returns_typed_rows(spark, any_dir):
    expected = [
        row
        for row in plain.read_archive_records(any_dir)
        if row[0].startswith("202401")
    ]
    assert_same_rows(plans.ingest_one_month(spark, any_dir), expected)


def test_direct_archive_scan_matches_reference(spark, any_dir):
    assert_same_rows(
        scan_trip_archives(spark, any_dir), plain.read_archive_records(any_dir)
    )


def test_revision_diff_compares_distinct_records_per_ride(spark, any_dir):
    def group_records_by_ride(members):
        by_ride = defaultdict(set)
        for fields in plain.parse_member_fields(members):
            by_ride[fields[0]].add(tuple(fields))
        return by_ride

    expected = []
    for name, downloads in plain.read_valid_downloads(any_dir).items():
        first_id, last_id = min(downloads), max(downloads)
        old = group_records_by_ride(downloads[first_id])
        new = group_records_by_ride(downloads[last_id])
        for ride_id in {*old, *new} - {""}:
            if old[ride_id] != new[ride_id]:
                change_type = (
                    "added"
                    if not old[ride_id]
                    else "removed" if not new[ride_id] else "changed"
                )
                expected.append((name, ride_id, change_type, first_id, last_id))
    assert_same_rows(archive_revision_diff(spark, any_dir), expected)


def test_end_to_end_report_matches_archive_contents(spark, any_dir):
    def epoch_seconds(timestamp):
        return math.floor(timestamp.replace(tzinfo=timezone.utc).timestamp())

    records = [
        row[1:] for row in plain.read_archive_records(any_dir) if row[1] is not None
    ]
    records.sort(
        key=lambda row: [(value is not None, value) for value in row], reverse=True
    )
    groups = defaultdict(list)
    for ride_id, _, start, end, _, origin, _, destination, *_, member_casual in {
        row[0]: row for row in records
    }.values():
        if max(len(text or "") for text in (ride_id, origin, destination)) <= 255:
            duration = (
                epoch_seconds(end) - epoch_seconds(start) if start and end else math.inf
            )
            groups[
                origin or "Unknown",
                "Subscriber" if member_casual == "member" else "Customer",
            ].append(duration)

    expected = []
    for group_key, durations in groups.items():
        valid_durations = [
            duration for duration in durations if -(2**31) <= duration < 2**31
        ]
        expected.append(
            (
                *group_key,
                len(durations),
                statistics.mean(valid_durations) / 60 if valid_durations else None,
            )
        )
    assert_same_rows(plans.run_archives_to_report(spark, any_dir), expected)


def test_landed_files_match_member_checksums(spark, sample_dir, tmp_path):
    members = plans.ingest_trip_archives(spark, sample_dir, str(tmp_path)).collect()
    digests = [
        hashlib.sha256(content).hexdigest()
        for _, content in snapshot_landed_files(tmp_path).values()
    ]
    assert members and sorted(digests) == sorted(member.sha256 for member in members)


def test_ingest_quarantines_corrupt_downloads_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    raw_zone = RawZone(spark, str(tmp_path / "raw zone"))
    downloads = read_table(spark, odd_dir, "trip_archives")
    members = sorted_rows(raw_zone.ingest(downloads))
    files = snapshot_landed_files(tmp_path / "raw zone")

    assert sorted_rows(raw_zone.ingest(downloads)) == members
    assert snapshot_landed_files(tmp_path / "raw zone") == files
    assert set(tmp_path.rglob("*.csv")) == set(files)
    assert sorted_rows(
        raw_zone.ledger.read(QUARANTINED_DOWNLOADS).drop("archive_name")
    ) == sorted_rows(
        [(4, "cut_off"), (6, "corrupt_member"), (9, "not_a_zip"), (10, "empty")]
    )


def test_only_newer_valid_download_supersedes_landed_members(spark, tmp_path):
    def ingest(*downloads):
        raw_zone.ingest(make_dataframe(spark, downloads, "trip_archives"))
        return sorted(row.ride_id for row in raw_zone.read_records().collect())

    def make_archive(ride_id):
        return make_zip((f"{ride_id}.csv", csv_text(make_trip_record(ride_id))))

    raw_zone = RawZone(spark, str(tmp_path))
    assert ingest(
        make_download(2, "202401.zip", make_archive("a")),
        make_download(3, "202402.zip", make_archive("b")),
    ) == ["a", "b"]
    assert ingest(
        make_download(4, "202401.zip", b"cut"),
        make_download(1, "202401.zip", make_archive("older")),
    ) == ["a", "b"]
    assert ingest(make_download(5, "202401.zip", make_archive("c"))) == ["b", "c"]


def test_month_without_valid_archive_has_no_rows(spark, odd_dir):
    assert plans.ingest_one_month(spark, odd_dir, month="202403").count() == 0
    with pytest.raises(ValueError, match="yyyyMM"):
        plans.ingest_one_month(spark, odd_dir, month="2024-03")


def test_reads_zip_files_in_directory_as_downloads(spark, tmp_path):
    zip_bytes = make_zip(
        ("a.csv", csv_text(make_trip_record("a"))),
        ("b.csv", csv_text(make_trip_record("b"))),
    )
    (tmp_path / "202401 rides.zip").write_bytes(zip_bytes)
    (tmp_path / "notes.txt").write_text("not an archive")
    trips = extract_trips(read_downloads(spark, str(tmp_path)))
    assert sorted_rows(trips.select("archive_name", "ride_id")) == [
        ("202401 rides.zip", "a"),
        ("202401 rides.zip", "b"),
    ]


def test_sharded_file_extraction_matches_in_memory_extraction(spark, odd_dir, tmp_path):
    (tmp_path / "zips").mkdir()
    rows = [
        row | {"archive_name": f"{row['download_id']}.zip"}
        for row in plain.read_table_rows(odd_dir, "trip_archives")
    ]
    rows = [row for row in rows if row["zip_bytes"]]
    for row in rows:
        (tmp_path / "zips" / row["archive_name"]).write_bytes(row["zip_bytes"])
    in_memory_downloads = make_dataframe(spark, rows, "trip_archives")
    file_downloads = read_downloads(spark, str(tmp_path / "zips"), share_bytes=4_000)
    assert file_downloads.count() > 2 * len(rows)

    def ingest_and_check(downloads, dir_name):
        members = RawZone(spark, str(tmp_path / dir_name)).ingest(downloads)
        return [
            sorted_rows(result.drop("download_id", "raw_file"))
            for result in (check_downloads(downloads), members)
        ]

    assert ingest_and_check(file_downloads, "from files") == ingest_and_check(
        in_memory_downloads, "from bodies"
    )


def test_storage_error_is_raised_instead_of_reported_as_corruption(monkeypatch):
    class FailingStream(io.BytesIO):
        def read(self, size=None):
            if self.tell():
                raise OSError("simulated connection reset")
            return super().read(size)

    fake_fs = SimpleNamespace(
        open_input_file=lambda path: FailingStream(
            make_zip(("a.csv", csv_text(make_trip_record("a"))))
        )
    )
    monkeypatch.setattr(unzip, "locate", lambda uri: (fake_fs, uri))
    with pytest.raises(unzip.StorageError):
        unzip.detect_corruption(unzip.Archive("somewhere.zip", share=0, shares=1))


def test_corruption_check_handles_byte_flips_and_truncation(tmp_path):
    text = csv_text(make_trip_record("a"))
    zip_bytes = make_zip(("a.csv", text))
    # Deliberately corrupted copies: each byte inverted in turn, and every possible truncation.
    flipped = [
        zip_bytes[:offset] + bytes([zip_bytes[offset] ^ 0xFF]) + zip_bytes[offset + 1 :]
        for offset in range(len(zip_bytes))
    ]
    for corrupted in [
        *flipped,
        *(zip_bytes[:length] for length in range(len(zip_bytes))),
    ]:
        (tmp_path / "damaged.zip").write_bytes(corrupted)
        for source in (corrupted, f"file:{tmp_path}/damaged.zip"):
            archive = unzip.Archive(source, share=0, shares=1)
            if unzip.detect_corruption(archive) is None:
                assert [
                    content.read().decode() for _, content in archive.trip_members()
                ] == [text]


def test_large_member_is_split_across_partitions_on_line_boundaries(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rides = [make_trip_record(f"r{i}", member_casual="é" * 200) for i in range(8_000)]
    zip_bytes = make_zip(("rides.csv", csv_text(*rides, line_end="\r\n")))
    trips = extract_trips(
        make_dataframe(
            spark, [make_download(1, "202401.zip", zip_bytes)], "trip_archives"
        )
    )

    rows = trips.select("ride_id", "member_casual", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(ride["ride_id"], ride["member_casual"]) for ride in rides],
    )
    assert len({partition_id for *_, partition_id in rows}) > 2


def test_member_extraction_is_idempotent(spark, tmp_path):
    zip_bytes = make_zip(
        ("a.csv", csv_text(make_trip_record("a"))),
        ("sub/a.csv", csv_text(make_trip_record("b"))),
    )
    downloads = make_dataframe(
        spark, [make_download(1, "202401.zip", zip_bytes)], "trip_archives"
    )
    first, second = (
        extract_members(downloads, str(tmp_path)).collect() for _ in range(2)
    )
    assert first == second
    assert sorted(path.name for path in tmp_path.glob("*/*")) == sorted(
        {member.raw_file for member in first}
    )
