import csv
import io
import random

from pyspark.sql import functions as F

from tests.support import plain
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.odd_rows import make_malformed_lines
from tests.support.rows import (
    csv_line,
    csv_text,
    make_download,
    make_dataframe,
    make_landed_lines,
    make_trip_record,
    write_tables,
    make_zip,
)
from tripmart.functions.csv_fields import split_fields
from tripmart.plans.queries import ingest_one_month
from tripmart.quality.csv_lines import ACCEPTED_LINES, check_headers, quarantine_lines
from tripmart.sources.csv_files import (
    HEADER,
    export_trip_files,
    read_exported_files,
    read_trip_files,
)
from tripmart.sources.queries import read_trip_csv, scan_trip_archives
from tripmart.sources.tables import read_table


def test_split_fields_round_trips_arbitrary_fields(spark):
    rng = random.Random(3)
    cases = [["x" * 100_000, 'a"' * 50_000, ""]]
    for _ in range(500):
        cases.append(
            [
                "".join(rng.choices('a,"\\ é', k=rng.randrange(5)))
                for _ in range(rng.randint(1, 5))
            ]
        )

    def serialize_fields(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue()

    lines = spark.createDataFrame(
        [(serialize_fields(fields),) for fields in cases], "line string"
    )
    assert [
        fields for (fields,) in lines.select(split_fields("line")).collect()
    ] == cases


def test_reader_matches_python_csv_on_malformed_lines(spark, tmp_path):
    (tmp_path / "rides.csv").write_text("\r\n".join([HEADER, *make_malformed_lines()]))
    expected = [
        plain.parse_trip_fields(next(csv.reader([line])))
        for line in make_malformed_lines()
        if line.strip()
    ]
    assert_same_rows(read_trip_files(spark, str(tmp_path)), expected)


def test_first_line_is_always_skipped_as_header(spark, tmp_path):
    (tmp_path / "202401-a.csv").write_text(
        "other,names\n" + csv_line(make_trip_record("a"))
    )
    (tmp_path / "202401-b.csv").write_text(
        csv_line(make_trip_record("lost")) + "\n" + csv_line(make_trip_record("b"))
    )
    (tmp_path / "202402-c.csv").write_text(csv_text(make_trip_record("c")))
    january_trips = read_trip_files(
        spark, str(tmp_path / "202401*.csv"), file_name=F.col("_metadata.file_name")
    )
    assert sorted_rows(january_trips.select("file_name", "ride_id")) == [
        ("202401-a.csv", "a"),
        ("202401-b.csv", "b"),
    ]


def test_large_file_is_exported_in_chunks_without_data_loss(spark, tmp_path):
    ids = [f"r{i}" for i in range(25)]
    lines = make_dataframe(
        spark,
        make_landed_lines(
            "long.csv",
            [HEADER, *(csv_line(make_trip_record(ride_id)) for ride_id in ids)],
        ),
        "trip_csv_lines",
    )
    export_trip_files(lines.repartition(3), str(tmp_path), lines_per_piece=10)

    assert len(list(tmp_path.glob("*/part-*"))) == 3
    exported = read_exported_files(lines, str(tmp_path))
    assert_same_rows(
        exported.select("file_name", "ride_id"),
        [("long.csv", ride_id) for ride_id in ids],
    )


def test_all_readers_return_same_rows_for_edge_case_files(spark, tmp_path):
    # These files are deliberately malformed.
    lines_by_file = {
        "return.csv": [
            HEADER,
            csv_line(
                make_trip_record("a", start_station_name="Ash\rSt"), csv.QUOTE_ALL
            ),
        ],
        "mark.csv": ["\ufeff", csv_line(make_trip_record("b"))],
        "wide.csv": [HEADER, csv_line(make_trip_record("c")) + ",x" * 21_000],
        "駅" * 200 + ".csv": [" ", csv_line(make_trip_record("d"))],
    }
    members = {
        name: "".join(f"{line}\r\n" for line in lines).encode()
        for name, lines in lines_by_file.items()
    }
    data_dir = write_tables(
        tmp_path,
        trip_csv_lines=[
            line
            for name, lines in lines_by_file.items()
            for line in make_landed_lines(name, lines)
        ],
        trip_archives=[make_download(1, "202401.zip", make_zip(*members.items()))],
    )
    expected = [
        (name, *plain.parse_trip_fields(next(csv.reader(lines[1:]))))
        for name, lines in lines_by_file.items()
    ]
    assert_same_rows(read_trip_csv(spark, data_dir), expected)
    for archive_trips in (
        scan_trip_archives(spark, data_dir),
        ingest_one_month(spark, data_dir, str(tmp_path / "raw")),
    ):
        assert_same_rows(
            archive_trips.drop("archive_name"), [row[1:] for row in expected]
        )
    assert sorted(
        path.read_bytes() for path in (tmp_path / "raw").rglob("*.csv")
    ) == sorted(members.values())


def test_second_export_adds_only_new_files(spark, tmp_path):
    def export(*file_names):
        lines = [
            line
            for name in file_names
            for line in make_landed_lines(
                name, [HEADER, csv_line(make_trip_record("a"))]
            )
        ]
        export_trip_files(make_dataframe(spark, lines, "trip_csv_lines"), str(tmp_path))
        return set(tmp_path.glob("*/part-*"))

    first = export("100% é*~.csv")
    second = export("100% é*~.csv", "new.csv")
    assert first < second and len(second) == 2


def test_every_data_line_is_either_accepted_or_quarantined(spark, odd_dir, warehouse):
    rejected = quarantine_lines(warehouse, read_table(spark, odd_dir, "trip_csv_lines"))
    rejected_keys = set(sorted_rows(rejected.select("file_name", "line_no")))
    expected = [
        (
            row["file_name"],
            row["line_no"],
            *plain.parse_trip_fields(next(csv.reader([row["line_text"]]))),
        )
        for row in plain.read_table_rows(odd_dir, "trip_csv_lines")
        if row["line_no"] > 1
        and row["line_text"].strip()
        and (row["file_name"], row["line_no"]) not in rejected_keys
    ]
    assert_same_rows(warehouse.read(ACCEPTED_LINES), expected)
    reasons = {row.reason for row in rejected.collect()}
    assert reasons == {
        "too_few_fields",
        "too_many_fields",
        "bad_timestamp",
        "bad_number",
    }


def test_header_statuses(spark, odd_dir):
    header_checks = check_headers(read_table(spark, odd_dir, "trip_csv_lines"))
    statuses = {
        row.file_name: (row.status, row.missing_columns)
        for row in header_checks.collect()
    }
    assert statuses["marked.csv"] == ("ok", "")
    assert statuses["reordered.csv"] == ("reordered", "")
    assert statuses["only header.csv"] == ("different", "end_lat")
    assert (
        statuses["no line one.csv"]
        == statuses["blank top.csv"]
        == ("no_header", HEADER)
    )
